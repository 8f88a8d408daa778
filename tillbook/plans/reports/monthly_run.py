"""End-to-end monthly pipeline, from source load to report refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import in_months
from tillbook.functions.money import total
from tillbook.plans.loading.warehouse import Cycle, Warehouse
from tillbook.plans.model.measures import METRICS, measure_aggregates
from tillbook.plans.model.star import SalesModel
from tillbook.sources.stored import StoredTable


def refresh_after_load(
    warehouse: Warehouse, data_dir: str, location: str
) -> tuple[Cycle, DataFrame]:
    """Run a monthly load cycle, then write current production totals by year and territory.

    Dimensions are read from `data_dir`. Returns the cycle and the stored report, which is
    refreshed whether or not the month was loaded.
    """
    cycle = warehouse.run_cycle()
    production_model = SalesModel.over_inputs(
        warehouse.spark, data_dir, warehouse.production.root.uri
    )
    report = (
        production_model.lines("Territory")
        .withColumn("Added", in_months("InvoiceDateKey", cycle.loaded_months))
        .groupBy("Year", "Territory")
        .agg(
            *measure_aggregates("Transactions"),
            F.count_if("Added").alias("RowsAdded"),
            *measure_aggregates(*METRICS),
            total("if(Added, NULL, Revenue)").alias("RevenueBefore"),
        )
    )
    return (
        cycle,
        StoredTable(warehouse.spark, location, report.schema).overwrite(report).read(),
    )
