"""Repair jobs for what the monthly cycle misses: blocked months, late-arriving rows and drift.

Each job is idempotent, publishes in a single atomic step, and rewrites only the months that it
changes.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import GateFailed, KeyViolation
from tillbook.functions.dates import in_months, outside_months
from tillbook.operators.joins import upsert
from tillbook.operators.keysets import (
    BLOCK,
    flag_key_membership,
    build_key_bitmaps,
    combine_bitmaps,
    split_by_key_ranges,
)
from tillbook.plans.loading.production import (
    ProductionTable,
    closed_months,
    repartition_by_month,
    read_months,
)
from tillbook.plans.months import filter_to_months, exclude_months, with_month
from tillbook.plans.quality import gate
from tillbook.plans.quality.drift import (
    FINGERPRINT_COLUMNS,
    KEY_RANGE_BITS,
    find_drifted_months,
    find_drifted_key_ranges,
    with_fingerprint,
)
from tillbook.session import run_concurrently
from tillbook.sources.schemas import INVOICE_DATE, SALE_COLUMNS, SALE_KEY
from tillbook.sources.scratch import Scratch, materialize
from tillbook.sources.stored import DEFAULT_PARTITION, Snapshot

LOADED = "LOADED"
UNCHANGED = "UNCHANGED"
REFUSED = "REFUSED"
RESTATED = "RESTATED"


@dataclass(frozen=True)
class MonthOutcome:
    """The backfill result for one source month."""

    month: date
    status: str
    source_rows: int


def _find_conflicting_keys(source: DataFrame, production: DataFrame) -> DataFrame:
    """Return each source month's key blocks that contain a sale key also used in another month.

    `Shared` is a bitmap of the keys found in other source months, and `Taken` of those in other
    production months. The window processes one row per block and month, regardless of sale count.
    """
    bitmaps_df = build_key_bitmaps(
        SALE_KEY, ["MonthStart"], Sent=with_month(source), Held=with_month(production)
    )

    def other_months_bitmap_sql(bitmap_column: str) -> str:
        return " | ".join(
            f"coalesce(bit_or({bitmap_column}) OVER (PARTITION BY {BLOCK} ORDER BY MonthStart {direction}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
            for direction in ("ASC", "DESC")
        )

    return bitmaps_df.selectExpr(
        BLOCK,
        "MonthStart",
        f"Sent & ({other_months_bitmap_sql('Sent')}) AS Shared",
        f"Sent & ({other_months_bitmap_sql('Held')}) AS Taken",
    ).filter("Shared != 0 OR Taken != 0")


def _select_conflict_free_months(
    source: DataFrame, production: DataFrame, candidates: Collection[date]
) -> list[date]:
    """Select candidates, newest first, that share no keys with production or an accepted month."""
    conflicts_df = materialize(
        _find_conflicting_keys(filter_to_months(source, candidates), production)
    )
    prod_conflicts = dict(
        conflicts_df.groupBy("MonthStart").agg(F.expr("bool_or(Taken != 0)")).collect()
    )
    accepted: list[date] = []

    def conflicts_with_accepted(month: date) -> bool:
        blocks_df = conflicts_df.groupBy(BLOCK).agg(
            F.bit_or(F.when(in_months("MonthStart", [month]), F.col("Shared"))).alias(
                "Own"
            ),
            F.bit_or(F.when(in_months("MonthStart", accepted), F.col("Shared"))).alias(
                "Newer"
            ),
        )
        return not blocks_df.filter("Own & Newer != 0").isEmpty()

    for month in sorted(candidates, reverse=True):
        if month not in prod_conflicts or not (
            prod_conflicts[month] or conflicts_with_accepted(month)
        ):
            accepted.append(month)
    return accepted


def backfill(source: DataFrame, production: ProductionTable) -> list[MonthOutcome]:
    """Load every missing month that passes the quality gate and key check, skipping the rest.

    All months are validated in the same scans and written in one job. If two months share a sale
    key, the newer month takes precedence.
    """
    before = production.snapshot()
    production_df = before.read()
    missing_df = with_month(exclude_months(source, closed_months(before)))
    monthly_metrics, rows_before = run_concurrently(
        production.spark,
        gate.compute_gate_metrics(missing_df, ["MonthStart"]).collect,
        production_df.count,
    )
    valid_months = [
        month.MonthStart
        for month in monthly_metrics
        if month.Passed and not month.NullSaleKeys
    ]
    months_to_load = (
        _select_conflict_free_months(source, production_df, valid_months)
        if valid_months
        else []
    )
    if months_to_load:
        expected_rows = sum(
            month.Rows
            for month in monthly_metrics
            if month.MonthStart in months_to_load
        )
        with before.draft(
            repartition_by_month(filter_to_months(source, months_to_load))
        ) as after:
            gate.reconcile_counts(rows_before, expected_rows, after.read().count())
    outcomes = []
    for month in sorted(
        monthly_metrics, key=lambda month: month.MonthStart, reverse=True
    ):
        rejection_status = KeyViolation.status if month.Passed else GateFailed.status
        status = LOADED if month.MonthStart in months_to_load else rejection_status
        outcomes.append(MonthOutcome(month.MonthStart, status, month.Rows))
    return outcomes


def _find_late_changes(
    source: DataFrame, production: Snapshot, scratch: Scratch
) -> DataFrame:
    """Return valid new or changed source rows, with `Action` and their `FormerDate` in production.

    Only the mismatched key ranges in drifted months are compared row by row. In any other closed
    month, every production row is also a source row, so its key counts as a conflict if it also
    appears in a drifted month.
    """
    drifted_months = find_drifted_months(
        source, production.read(), closed_months(production)
    )
    existing_df = production.read([*map(str, drifted_months), DEFAULT_PARTITION])
    key_ranges_df = scratch.spill(
        find_drifted_key_ranges(source, existing_df, drifted_months)
    )
    incoming_df, existing_df = (
        with_fingerprint(
            split_by_key_ranges(df, SALE_KEY, key_ranges_df, KEY_RANGE_BITS)[0]
        )
        for df in (filter_to_months(source, drifted_months), existing_df)
    )
    other_source_df = source.filter(
        F.isnull(INVOICE_DATE) | outside_months(INVOICE_DATE, drifted_months)
    )
    conflicts_df = combine_bitmaps(
        build_key_bitmaps(SALE_KEY, Here=incoming_df, There=other_source_df),
        "Here & There",
    )
    fingerprint = f"struct({', '.join(FINGERPRINT_COLUMNS)})"
    single_version_sql = " AND ".join(
        f"min({column}) = max({column})" for column in FINGERPRINT_COLUMNS
    )
    changes_df = (
        incoming_df.groupBy(SALE_KEY)
        .agg(
            *(
                F.first(name).alias(name)
                for name in incoming_df.columns
                if name != SALE_KEY
            ),
            F.expr(single_version_sql).alias("OneVersion"),
        )
        .filter("OneVersion")
        .join(
            existing_df.selectExpr(
                SALE_KEY, f"{fingerprint} AS Held", f"{INVOICE_DATE} AS HeldDate"
            ),
            SALE_KEY,
            "left",
        )
        .filter(f"NOT ({fingerprint} <=> Held)")
        .selectExpr(
            *SALE_COLUMNS,
            "if(Held IS NULL, 'INSERTED', 'UPDATED') AS Action",
            f"if(Held IS NULL, {INVOICE_DATE}, HeldDate) AS FormerDate",
        )
        .filter(F.isnull(gate.row_rejection_reason()))
    )
    flagged_df = flag_key_membership(
        changes_df, SALE_KEY, conflicts_df, "Disputed", distinct=True
    )
    return scratch.spill(flagged_df.filter("NOT Disputed"))


def merge_late_rows(source: DataFrame, production: ProductionTable) -> DataFrame:
    """Upsert valid source rows into closed months; return each change's `sale_key` and `Action`.

    Keys with conflicting source rows are skipped, and nothing is deleted. The unchanged rows of a
    rewritten month are copied without a shuffle.
    """
    before = production.snapshot()
    changes_df = _find_late_changes(source, before, Scratch(production.spark))
    dates_df = changes_df.selectExpr(
        f"explode(array({INVOICE_DATE}, FormerDate)) AS {INVOICE_DATE}"
    )
    affected_partitions, rows_inserted, rows_before = run_concurrently(
        production.spark,
        lambda: before.partitions_of(dates_df),
        changes_df.filter("Action = 'INSERTED'").count,
        before.read().count,
    )
    if affected_partitions:
        in_range_df, unchanged_df = split_by_key_ranges(
            before.read(affected_partitions), SALE_KEY, changes_df.select(SALE_KEY)
        )
        merged_df = repartition_by_month(upsert(in_range_df, changes_df, [SALE_KEY]))
        with before.draft(
            unchanged_df.union(merged_df), replacing=affected_partitions
        ) as after:
            gate.reconcile_counts(rows_before, rows_inserted, after.read().count())
    return changes_df.select(SALE_KEY, "Action")


def restate_months(
    source: DataFrame, production: ProductionTable, only: Collection[date] | None = None
) -> dict[date, str]:
    """Overwrite each closed month that differs from the source; return each month's status.

    A month is REFUSED and left unchanged if its source rows fail the quality gate, or if any of
    their keys is null, duplicated in the source or present in another production month. `only`
    limits the job to the given months.
    """
    before = production.snapshot()
    production_df = before.read()
    months = [month for month in closed_months(before) if only is None or month in only]
    drifted_months = find_drifted_months(source, read_months(before, months), months)
    metrics_df = gate.compute_gate_metrics(
        with_month(filter_to_months(source, drifted_months)), ["MonthStart"]
    )
    passed_df = metrics_df.filter("Passed AND NullSaleKeys = 0")
    valid_months = dict(passed_df.select("MonthStart", "Rows").collect())
    if valid_months:
        for (month,) in (
            _find_conflicting_keys(source, production_df)
            .select("MonthStart")
            .distinct()
            .collect()
        ):
            valid_months.pop(month, None)
    if valid_months:
        with before.draft(
            repartition_by_month(filter_to_months(source, valid_months)),
            map(str, valid_months),
        ) as after:
            gate.reconcile_counts(
                0, sum(valid_months.values()), read_months(after, valid_months).count()
            )
    return {
        month: (
            RESTATED
            if month in valid_months
            else REFUSED if month in drifted_months else UNCHANGED
        )
        for month in months
    }
