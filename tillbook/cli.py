"""Command-line interface with one subcommand per scheduled or manually run job.

Exit codes report the outcome to the scheduler: 0 for success or a no-op, and a distinct code for
each failure type.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillbook import errors
from tillbook.catalog import all_queries
from tillbook.functions.dates import TRADING_WEEKDAYS
from tillbook.plans.loading import repairs
from tillbook.plans.loading.deployment import deploy
from tillbook.plans.loading.production import (
    ProductionTable,
    initial_load,
    lay_out,
    quarantine_table,
)
from tillbook.plans.loading.promotion import Promotion, promote
from tillbook.plans.loading.warehouse import Cycle, Warehouse
from tillbook.plans.model import dimensions, views
from tillbook.plans.model.refresh import refresh_model
from tillbook.plans.model.star import SalesModel
from tillbook.plans.quality.health import HealthCheck, check_health
from tillbook.plans.reports.refresh import refresh_report
from tillbook.plans.reports.territories import drill_through
from tillbook.plans.security.sql_access import SqlAccess
from tillbook.plans.security.teams import apply_hierarchy_policy
from tillbook.session import build_session
from tillbook.sources.exports import conform_to_schema
from tillbook.sources.inputs import Inputs, adopt, read_tier
from tillbook.sources.schemas import SALE_SCHEMA, SCHEMAS
from tillbook.sources.stored import StoredTable
from tillbook.streaming import health, loading, reports
from tillbook.streaming.feed import SaleFeed

Arguments = argparse.Namespace

EXIT_CODES = {
    errors.GateFailed: 3,
    errors.KeyViolation: 4,
    errors.CountMismatch: 5,
    errors.AuditFailed: 6,
    errors.SchemaMismatch: 7,
    errors.ConcurrentPublish: 8,
}
FORMATS = ("parquet", "csv", "json")
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
# Options of the `query` command that are forwarded to the named queries that accept them.
QUERY_OPTIONS = ("user", "login", "territory", "state", "trading_weekdays")
LOCATION_HELP = {
    "data": "the folder of input tables, each under <name>.parquet",
    "sales": "sales in Parquet or in a stored table",
    "export": "the exported files",
    "source": "the source tier",
    "staging": "the staging table",
    "production": "the production table",
    "quarantine": "the table for refused rows",
    "model": "the folder of the stored star schema",
    "output": "the table to keep",
    "checkpoint": "the stream's own folder; use the same one to resume",
}


def _show(df: DataFrame, limit: int = 50) -> None:
    df.show(limit, truncate=60)


def _report_health(check: HealthCheck) -> None:
    _show(check.profile)
    _show(check.verdict)
    if not check.passed:
        raise errors.GateFailed("the health check failed")


def _report_promotion(result: Promotion) -> None:
    months = ", ".join(f"{month:%Y-%m}" for month in result.pending) or "no new month"
    counts = f"{result.rows_before} + {result.rows_inserted} = {result.rows_after} rows"
    print(
        f"{result.status}: {months}; {counts}; {result.undated_rows} undated rows left behind"
    )
    if result.failure:
        raise result.failure


def _report_cycles(cycles: Sequence[Cycle]) -> None:
    for cycle in cycles:
        _report_promotion(cycle.promotion)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.partition("=")[::2] for assignment in assignments)


def _open_production_table(spark: SparkSession, args: Arguments) -> ProductionTable:
    table = ProductionTable(spark, args.production)
    if not table.exists():
        raise errors.TillbookError(
            f"no table at {args.production}; see adopt and initial-load"
        )
    return table


def _weekdays(names: str) -> list[int]:
    return [WEEKDAYS.index(name) for name in names.lower().split(",")]


def _build_warehouse(
    spark: SparkSession, args: Arguments, existing: bool = True
) -> Warehouse:
    production = (
        _open_production_table(spark, args).root.uri if existing else args.production
    )
    weekdays = args.trading_weekdays or TRADING_WEEKDAYS
    return Warehouse(spark, args.source, args.staging, production, weekdays)


def _build_sale_feed(spark: SparkSession, args: Arguments, location: str) -> SaleFeed:
    return SaleFeed(
        spark, location, args.checkpoint, args.files_per_batch, args.interval
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        _show(df, args.show)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query and preview the result or write it in full to a new directory."""
    query_fn = all_queries()[args.name].run
    options = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := options.keys() - inspect.signature(query_fn).parameters.keys():
        raise errors.TillbookError(
            f"{args.name} takes no {' or '.join(sorted(unsupported))}"
        )
    _write_or_show(query_fn(spark, args.data, **options), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL as the given user against the production objects granted to them."""
    access = SqlAccess(spark, args.data, args.production, policy_on=args.policy == "on")
    _write_or_show(access.sql(args.user, args.statement), args)


def _drill_through(spark: SparkSession, args: Arguments) -> None:
    """Show a territory's sales by state and city, applying row-level security for the login."""
    model = SalesModel.over_inputs(spark, args.data, args.production)
    secured_model = apply_hierarchy_policy(model, args.login)
    _write_or_show(drill_through(secured_model, args.territory, args.state), args)


def _health(spark: SparkSession, args: Arguments) -> None:
    """Run a read-only health check on any tier."""
    _report_health(check_health(spark, args.sales, args.sales))


def _import(spark: SparkSession, args: Arguments) -> None:
    """Append a database export to an input table."""
    location = Inputs(spark, args.data).location(args.table)
    if StoredTable(spark, location).exists():
        raise errors.TillbookError(
            f"{location} is a stored table, which only its jobs may change"
        )
    export_df = spark.read.load(args.export, args.format, header=True, escape='"')
    df = conform_to_schema(
        export_df.withColumnsRenamed(_parse_assignments(args.rename)),
        SCHEMAS[args.table],
    )
    df.write.parquet(location, mode="append")


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize production from existing Parquet sales files without copying them."""
    adopt(ProductionTable(spark, args.production), args.sales)


def _lay_out(spark: SparkSession, args: Arguments) -> None:
    """Compact production, including adopted files, into large files optimized for lookups."""
    lay_out(_open_production_table(spark, args))


def _initial_load(spark: SparkSession, args: Arguments) -> None:
    """Load the full source into production and quarantine rejected rows."""
    tables = ProductionTable(spark, args.production), quarantine_table(
        spark, args.quarantine
    )
    _report_health(initial_load(read_tier(spark, args.source), *tables))


def _deploy(spark: SparkSession, args: Arguments) -> None:
    """Store the input tiers, publish their catalog views, load one month and verify the result."""
    input_paths = map(Inputs(spark, args.data).location, ("staging_sale", "prod_sale"))
    deployment = deploy(
        _build_warehouse(spark, args, existing=False), *input_paths, args.database
    )
    _show(deployment.verification)
    _report_cycles([deployment.cycle])


def _stage(spark: SparkSession, args: Arguments) -> None:
    """Overwrite staging with the latest month missing from production."""
    staged = _build_warehouse(spark, args).stage_latest_month(args.hold_unfinished)
    print(f"{staged.status}: {staged.rows} rows of {staged.month or 'no month'}")


def _promote(spark: SparkSession, args: Arguments) -> None:
    """Atomically append new months from staging to production."""
    _report_promotion(
        promote(read_tier(spark, args.staging), _open_production_table(spark, args))
    )


def _cycle(spark: SparkSession, args: Arguments) -> None:
    """Stage and promote one month."""
    _report_cycles([_build_warehouse(spark, args).run_cycle(args.hold_unfinished)])


def _drain(spark: SparkSession, args: Arguments) -> None:
    """Run load cycles until production is up to date or a cycle fails."""
    _report_cycles(_build_warehouse(spark, args).drain_backlog(args.hold_unfinished))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill all missing months in one run, skipping rejected months."""
    source = read_tier(spark, args.source)
    production = _open_production_table(spark, args)
    for outcome in repairs.backfill(source, production):
        print(
            f"{outcome.month:%Y-%m} {outcome.status}: {outcome.source_rows} source rows"
        )


def _merge_late(spark: SparkSession, args: Arguments) -> None:
    """Upsert late-arriving and corrected sales into closed months."""
    source = read_tier(spark, args.source)
    production = _open_production_table(spark, args)
    _show(repairs.merge_late_rows(source, production).groupBy("Action").count())


def _restate(spark: SparkSession, args: Arguments) -> None:
    """Reload the closed months that differ from the source."""
    source = read_tier(spark, args.source)
    production = _open_production_table(spark, args)
    for month, status in repairs.restate_months(source, production).items():
        print(f"{month:%Y-%m} {status}")


def _merge_customers(spark: SparkSession, args: Arguments) -> None:
    """Upsert the customer export into the dimension, seeded from the input table on first run."""
    inputs = Inputs(spark, args.data)
    table = dimensions.customer_table(spark, args.output)
    if not table.exists():
        adopt(table, inputs.location("dim_customer"))
    changes_df = dimensions.upsert_customers(table, inputs.table("customer_extract"))
    _show(changes_df.groupBy("Action").count())


def _refresh_kpi(spark: SparkSession, args: Arguments) -> None:
    """Refresh the salesperson KPI table for the given years, or all years by default."""
    month_filter = args.years and (
        lambda month: month is not None and month.year in args.years
    )
    production = read_tier(spark, args.production, month_filter)
    views.refresh_kpi(
        views.kpi_table(spark, args.output), production, args.years, keyed=True
    )


def _refresh_model(spark: SparkSession, args: Arguments) -> None:
    """Materialize the star schema from production and the other input tables."""
    refresh_model(spark, args.data, args.model, args.production)


def _refresh_report(spark: SparkSession, args: Arguments) -> None:
    """Materialize all report pages for every viewer from the stored star schema."""
    refresh_report(SalesModel.stored(spark, args.model), args.output)


def _stream_load(spark: SparkSession, args: Arguments) -> None:
    """Stream new months from the source into production."""
    tables = _open_production_table(spark, args), quarantine_table(
        spark, args.quarantine
    )
    loading.load_new_months(
        _build_sale_feed(spark, args, args.source), *tables
    ).awaitTermination()


def _stream_health(spark: SparkSession, args: Arguments) -> None:
    """Update monthly quality gate metrics from the source stream."""
    table = health.month_health_table(spark, args.output)
    health.track_month_health(
        _build_sale_feed(spark, args, args.source), table
    ).awaitTermination()


def _stream_late(spark: SparkSession, args: Arguments) -> None:
    """Capture late-arriving sales for closed months from the source stream."""
    feed = _build_sale_feed(spark, args, args.source)
    table = StoredTable(spark, args.output, SALE_SCHEMA)
    loading.monitor_late_rows(
        feed, read_tier(spark, args.production), table
    ).awaitTermination()


def _stream_bridge(spark: SparkSession, args: Arguments) -> None:
    """Extend the territory bridge table from the source stream."""
    feed = _build_sale_feed(spark, args, args.source)
    bridge = loading.bridge_table(spark, args.output)
    loading.extend_bridge(
        feed, read_tier(spark, args.production), bridge
    ).awaitTermination()


def _stream_totals(spark: SparkSession, args: Arguments) -> None:
    """Update monthly territory totals from the production stream."""
    feed = _build_sale_feed(spark, args, args.production)
    model = SalesModel.over_inputs(spark, args.data)
    table = reports.territory_totals_table(spark, args.output)
    reports.track_territory_totals(feed, model, table).awaitTermination()


def _stream_targets(spark: SparkSession, args: Arguments) -> None:
    """Update salesperson target cards from the production stream."""
    feed = _build_sale_feed(spark, args, args.production)
    model = SalesModel.over_inputs(spark, args.data)
    table = reports.target_cards_table(spark, args.output)
    reports.track_target_attainment(feed, model, table).awaitTermination()


# Maps each command to its handler and required location arguments.
COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "query": (_query, "data"),
    "sql": (_sql, "data"),
    "drill-through": (_drill_through, "data"),
    "health": (_health, "sales"),
    "import": (_import, "export data"),
    "adopt": (_adopt, "sales production"),
    "lay-out": (_lay_out, "production"),
    "initial-load": (_initial_load, "source production quarantine"),
    "deploy": (_deploy, "data source staging production"),
    "stage": (_stage, "source staging production"),
    "promote": (_promote, "staging production"),
    "cycle": (_cycle, "source staging production"),
    "drain": (_drain, "source staging production"),
    "backfill": (_backfill, "source production"),
    "merge-late": (_merge_late, "source production"),
    "restate": (_restate, "source production"),
    "merge-customers": (_merge_customers, "data output"),
    "refresh-kpi": (_refresh_kpi, "production output"),
    "refresh-model": (_refresh_model, "data production model"),
    "refresh-report": (_refresh_report, "model output"),
    "stream-load": (_stream_load, "source production quarantine checkpoint"),
    "stream-health": (_stream_health, "source output checkpoint"),
    "stream-late": (_stream_late, "source production output checkpoint"),
    "stream-bridge": (_stream_bridge, "source production output checkpoint"),
    "stream-totals": (_stream_totals, "data production output checkpoint"),
    "stream-targets": (_stream_targets, "data production output checkpoint"),
}


def _add_options(command: str, add_arg: Callable[..., object]) -> None:
    if command == "query":
        add_arg("name", choices=all_queries(), metavar="name")
        for option in ("user", "login", "territory", "state"):
            add_arg(f"--{option}", help="for the queries that take one")
    if command == "sql":
        add_arg("statement")
        add_arg("--user", required=True)
        add_arg(
            "--policy",
            choices=("on", "off"),
            default="off",
            help="the territory policy",
        )
    if command == "drill-through":
        add_arg("--login", required=True)
        add_arg("--territory", required=True)
        add_arg("--state")
    if command in ("sql", "drill-through"):
        add_arg(
            "--production",
            help="the production table, if it is not among the input tables",
        )
    if command in ("query", "sql", "drill-through"):
        add_arg("--output", help="a new folder for the whole result")
        add_arg("--format", choices=FORMATS, default="parquet")
        add_arg("--show", type=int, default=20, help="the rows to print")
    if command in ("query", "deploy", "stage", "cycle", "drain"):
        add_arg(
            "--trading-weekdays",
            type=_weekdays,
            help="by default mon,tue,wed,thu,fri,sat",
        )
    if command in ("stage", "cycle", "drain"):
        add_arg(
            "--hold-unfinished",
            action="store_true",
            help="leave unfinished months open",
        )
    if command == "deploy":
        add_arg(
            "--database",
            default="default",
            help="the database of the catalog for the views",
        )
    if command == "import":
        add_arg("table", choices=SCHEMAS)
        add_arg("--format", choices=FORMATS, default="csv")
        add_arg("--rename", action="append", default=[], metavar="HEADER=COLUMN")
    if command == "refresh-kpi":
        add_arg("--years", type=int, nargs="+", help="the years that changed")
    if command.startswith("stream-"):
        add_arg("--files-per-batch", type=int)
        add_arg("--interval", help="keep running, with a batch this often")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillbook", description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, locations) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for location in locations.split():
            subparser.add_argument(
                f"--{location}", required=True, help=LOCATION_HELP[location]
            )
        _add_options(name, subparser.add_argument)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for query in all_queries().values():
            print(f"{query.name:30} {query.purpose}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        handler(build_session(args.master, _parse_assignments(args.conf)), args)
    except errors.TillbookError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return EXIT_CODES.get(type(error), 1)
    except StreamingQueryException as error:
        # Spark propagates micro-batch errors only as text, so match on the exception class name.
        print(error, file=sys.stderr)
        codes = (
            code
            for cls, code in EXIT_CODES.items()
            if f".{cls.__name__}: " in str(error)
        )
        return next(codes, 1)
    return 0
