"""Additive measures visible to each viewer, at the base grains of the stored report.

Sales are aggregated per salesperson, then fanned out to every viewer with access to that
salesperson. The fan-out multiplies the row count by the hierarchy depth, so its output is never
shuffled. Instead, the aggregated rows (cells) are first repartitioned by product, city or another
grouping key, which lets each task explode and aggregate them for all audiences locally.

An audience is a group of logins with access to the same salespeople, identified by an integer ID.
Customers are fanned out with revenue only; their other measures are computed just for each
audience's top customers.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    lookup,
    lookup_with_counts,
)
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.rows import union_by_name
from tillbook.operators.series import PERIOD
from tillbook.plans.model.measures import SALES_MEASURES, totals, aggregate_by_grains
from tillbook.plans.model.star import SalesModel
from tillbook.plans.security.teams import map_logins_to_salespeople
from tillbook.sources.scratch import Scratch

ADDITIVE_MEASURES = (*SALES_MEASURES, "Target")
# Target output rows per task, small enough to aggregate and sort in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000
# Viewer tables are joined to far more rows than the fact table has, so they are worth broadcasting
# at up to this multiple of the session's broadcast threshold.
BROADCAST_FACTOR = 4
_MEMBER_GRAINS = {"top_customer": "CustomerKey", "city": "CityKey"}
_DATED_GRAINS = ("buying_group_month", "target_month")
_CELL_KEYS = ("Visual", "MemberKey", "BuyingGroup", PERIOD)


def filter_to_grains(cells: DataFrame, *grains: str) -> DataFrame:
    return cells.filter(F.col("Visual").isin(*grains))


def repartition_for_output(
    rows: DataFrame, partition_cols: Sequence[str], output_row_count: int
) -> DataFrame:
    """Repartition by expected output row count, since Spark would size partitions by the input."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, ceil(output_row_count / ROWS_PER_TASK)), *partition_cols
    )


def _should_broadcast(df: DataFrame) -> bool:
    return fits_broadcast(df, estimate_size_bytes(df) // BROADCAST_FACTOR)


def aggregate_salesperson_cells(model: SalesModel) -> DataFrame:
    """Aggregate measures per salesperson at each reused grain, in a single scan."""
    grains = {grain: ["SalespersonKey", key] for grain, key in _MEMBER_GRAINS.items()}
    grains["buying_group_month"] = ["SalespersonKey", "BuyingGroup", PERIOD]
    sales_totals = aggregate_by_grains(
        model.lines("BuyingGroup"), "Visual", grains, *SALES_MEASURES
    )
    target_totals = totals(model.target_lines(), ["SalespersonKey", PERIOD], "Target")
    return (
        union_by_name(
            [sales_totals, target_totals.withColumn("Visual", F.lit("target_month"))]
        )
        .withColumn("MemberKey", F.coalesce(*_MEMBER_GRAINS.values()))
        .select("SalespersonKey", *_CELL_KEYS, *ADDITIVE_MEASURES)
    )


class Audiences:
    """Groups logins by which salespeople in `aggregate_salesperson_cells` they can access."""

    def __init__(self, model: SalesModel, scratch: Scratch):
        self._model = model
        self._scratch = scratch
        self._own = scratch.spill(
            aggregate_salesperson_cells(model), partition_by="Visual"
        )
        monthly_cells = filter_to_grains(self._own, *_DATED_GRAINS)
        salesperson_totals = scratch.spill(
            totals(monthly_cells, ["SalespersonKey"], *ADDITIVE_MEASURES)
        )
        active_salespeople = salesperson_totals.select("SalespersonKey")
        access_map = scratch.spill(
            map_logins_to_salespeople(model.table("dim_employee"), active_salespeople)
        )
        # Fingerprint each set of salespeople by its size and a 128-bit hash of its members.
        hashes = [
            F.expr(f"bit_xor(xxhash64({seed}, SalespersonKey))") for seed in (1, 2)
        ]
        fingerprints = access_map.groupBy("Login").agg(
            F.count("*").alias("Size"), F.array(*hashes).alias("Hash")
        )
        # `logins` has one row per `Audience`, with an array of its `Logins`.
        self.logins = scratch.spill(
            fingerprints.groupBy("Size", "Hash")
            .agg(F.collect_list("Login").alias("Logins"))
            .select(F.monotonically_increasing_id().alias("Audience"), "Logins")
        )
        self._seen = access_map.join(
            self.logins.selectExpr("*", "Logins[0] AS Login"), "Login"
        )
        self._above = self._by_salesperson(self._seen)
        self._people = salesperson_totals.join(self._above, "SalespersonKey")
        # `_reach` is the fan-out factor: mean audiences per salesperson, weighted by transactions.
        self._sales_seen, self._reach = self._people.selectExpr(
            "coalesce(sum(Transactions), 0)",
            "coalesce(sum((Transactions + 1) * size(Above)) / sum(Transactions + 1), 0)",
        ).first()

    def _by_salesperson(self, access_map: DataFrame, *extra_cols: str) -> DataFrame:
        """Collect each salesperson's audiences into `Above`, an array bounded by hierarchy depth."""
        audience_list = F.collect_list(F.struct("Audience", *extra_cols)).alias("Above")
        return self._scratch.spill(
            access_map.groupBy("SalespersonKey").agg(audience_list)
        )

    def _credit(
        self, cells: DataFrame, partition_cols: Sequence[str], rows: int
    ) -> DataFrame:
        """Fan out each cell to its salesperson's audiences, partitioned by `partition_cols`.

        If the audience mapping is too large to broadcast, each cell is shuffled with its array of
        audiences and exploded afterwards.
        """
        audience_map = self._above
        output_row_count = ceil(rows * self._reach)
        if _should_broadcast(audience_map):
            joined = repartition_for_output(
                cells, partition_cols, output_row_count
            ).join(F.broadcast(audience_map), "SalespersonKey")
        else:
            joined = lookup(
                cells,
                audience_map,
                "SalespersonKey",
                F.struct(*partition_cols),
                self._model.sales,
            )
            joined = repartition_for_output(joined, partition_cols, output_row_count)
        return joined.selectExpr(*cells.columns, "inline(Above)")

    def _totals(
        self,
        cells: DataFrame,
        group_cols: Sequence[str],
        *measures: str,
        rows: int | None = None,
    ) -> DataFrame:
        """Aggregate salesperson cells per audience. `rows` is an upper bound on the cell count."""
        audience_cells = self._credit(
            cells, group_cols, cells.count() if rows is None else rows
        )
        return totals(audience_cells, ["Audience", *group_cols], *measures)

    def _salespeople(self) -> DataFrame:
        return self._people.selectExpr(
            "inline(Above)",
            "'salesperson' AS Visual",
            "SalespersonKey AS MemberKey",
            *ADDITIVE_MEASURES,
        )

    def products(self) -> DataFrame:
        """Return totals by audience and product, which far outnumber all the other cells."""
        lines = self._model.lines().withColumnRenamed("StockItemKey", "MemberKey")
        salesperson_totals = totals(
            lines, ["SalespersonKey", "MemberKey"], *SALES_MEASURES
        )
        audience_totals = self._totals(
            salesperson_totals, ["MemberKey"], *SALES_MEASURES, rows=self._sales_seen
        )
        return audience_totals.withColumn("Visual", F.lit("product"))

    def cities(self) -> DataFrame:
        """Return totals by audience and city."""
        audience_totals = self._totals(
            filter_to_grains(self._own, "city"), ["MemberKey"], *SALES_MEASURES
        )
        return audience_totals.withColumn("Visual", F.lit("city"))

    def states(self) -> DataFrame:
        """Return totals by audience, `Territory` and `State`."""
        location_cols = ["Territory", "State"]
        cities = filter_to_grains(self._own, "city").withColumnRenamed(
            "MemberKey", "CityKey"
        )
        with_location = self._model.attach(
            cities, *location_cols, spread="SalespersonKey"
        )
        salesperson_totals = totals(
            with_location, ["SalespersonKey", *location_cols], *ADDITIVE_MEASURES
        )
        audience_totals = self._totals(
            salesperson_totals, location_cols, *ADDITIVE_MEASURES, rows=cities.count()
        )
        return audience_totals.withColumn("Visual", F.lit("state"))

    def cells(self, top_n: int) -> DataFrame:
        """Return each audience's totals by month, salesperson and top customer (with `Position`)."""
        customers = filter_to_grains(self._own, "top_customer").filter(
            "MemberKey IS NOT NULL"
        )
        customer_revenue = self._totals(customers, ["MemberKey"], "Revenue")
        top_customer_keys = (
            top_n_per_group(
                customer_revenue, ["Audience"], "MemberKey", "Revenue", top_n
            )
            .groupBy("Audience")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(Position, MemberKey))).MemberKey AS Best"
                )
            )
        )
        audience_map = self._by_salesperson(
            self._seen.join(top_customer_keys, "Audience"), "Best"
        )
        top_customer_cells = (
            lookup(
                customers,
                audience_map,
                "SalespersonKey",
                "MemberKey",
                self._model.sales,
            )
            .selectExpr(*customers.columns, "inline(Above)")
            .withColumn("Position", F.expr("array_position(Best, MemberKey)"))
            .filter("Position > 0")
        )
        monthly_cells = filter_to_grains(self._own, *_DATED_GRAINS)
        return union_by_name(
            [
                self._salespeople(),
                self._totals(
                    monthly_cells, ["Visual", "BuyingGroup", PERIOD], *ADDITIVE_MEASURES
                ),
                totals(
                    top_customer_cells,
                    ["Audience", *_CELL_KEYS, "Position"],
                    *ADDITIVE_MEASURES,
                ),
            ]
        )

    def per_login(self, points: DataFrame) -> DataFrame:
        """Explode each data point into one row per `Login` in its audience."""
        if _should_broadcast(self.logins):
            joined = points.join(F.broadcast(self.logins), "Audience")
        else:
            # Use transactions as a proxy for data points per audience, which are costly to count.
            sales_counts = (
                self._salespeople()
                .groupBy("Audience")
                .agg(F.expr("sum(Transactions) count"))
            )
            logins = self.logins.join(sales_counts, "Audience")
            joined = lookup_with_counts(
                points, logins, "Audience", F.struct("MemberKey", PERIOD)
            )
        return joined.withColumn("Login", F.explode("Logins"))
