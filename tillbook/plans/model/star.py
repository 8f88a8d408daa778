"""The star schema behind every report: two fact tables, four dimensions and a date dimension."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import in_months, in_years, month_start
from tillbook.operators.joins import fits_broadcast, lookup
from tillbook.operators.rows import union_by_name
from tillbook.operators.series import PERIOD, Axis
from tillbook.plans.model.dimensions import (
    DIMENSIONS,
    build_date_dimension,
    standardize_dimension,
)
from tillbook.plans.model.measures import (
    SALES_MEASURES,
    calendar_columns,
    build_sale_lines,
    totals,
)
from tillbook.plans.model.views import standardize_sales
from tillbook.sources.inputs import (
    Inputs,
    MonthPredicate,
    read_needed_months,
    read_tier,
)
from tillbook.sources.stored import StoredTable

MODEL_TABLES = ("fact_sales", "fact_target", *DIMENSIONS, "dim_date")

# Maps each foreign key of the sales fact to its dimension table and the attributes it provides.
RELATIONSHIPS = {
    "CityKey": ("dim_city", ("City", "State", "Territory", "Latitude", "Longitude")),
    "CustomerKey": ("dim_customer", ("Customer", "BuyingGroup")),
    "StockItemKey": ("dim_stock_item", ("Product", "IsChillerStock")),
    "SalespersonKey": ("dim_employee", ("Salesperson",)),
}
_SALESPERSON_RENAMES = {"EmployeeKey": "SalespersonKey", "Employee": "Salesperson"}
# The sales fact's two role-playing date relationships; the first is active by default.
DATE_ROLES = {"Invoiced": "InvoiceDateKey", "Delivered": "DeliveryDateKey"}
CALENDAR_FILTERS = ("Year", "Quarter", "MonthStart")
# Targets have a grain of salesperson and month, so no other filter applies to them.
TARGET_FILTERS = (*CALENDAR_FILTERS, "SalespersonKey", "Salesperson")


def standardize_targets(raw_targets: DataFrame) -> DataFrame:
    """Drop undated revenue targets, standardize column names and truncate dates to the month."""
    return raw_targets.filter("target_date IS NOT NULL").select(
        F.col("salesperson_key").alias("SalespersonKey"),
        month_start("target_date").alias("MonthStart"),
        F.expr("1L AS TargetRows"),
        F.col("target_revenue").alias("Target"),
    )


@dataclass(frozen=True)
class SalesModel:
    """The star schema's tables, loaded lazily through `table(name)`.

    `select` and the security policies return a filtered model, so any report can run with any
    filter or for any viewer. `whole` then holds the model with everyone's sales.
    `sales_in` rereads the sales fact, pruning the files of invoice months that are not needed.
    """

    table: Callable[[str], DataFrame]
    date_key: str = DATE_ROLES["Invoiced"]
    whole: "SalesModel | None" = None
    sales_in: Callable[[MonthPredicate], DataFrame] | None = None

    @classmethod
    def over_inputs(
        cls, spark: SparkSession, data_dir: str, production: str | None = None
    ) -> "SalesModel":
        """Build the model as views over the input tables; `production` may be stored elsewhere."""
        inputs = Inputs(spark, data_dir)
        production = production or inputs.location("prod_sale")

        def read_sales(predicate: MonthPredicate | None) -> DataFrame:
            return standardize_sales(read_tier(spark, production, predicate))

        @cache
        def load_table(name: str) -> DataFrame:
            if name == "fact_sales":
                return read_sales(None)
            if name == "fact_target":
                return standardize_targets(inputs.table("revenue_target"))
            if name == "dim_date":
                return build_date_dimension(
                    load_table("fact_sales"), load_table("fact_target")
                )
            return standardize_dimension(name, inputs.table(name))

        return cls(load_table, sales_in=read_sales)

    @classmethod
    def stored(cls, spark: SparkSession, location: str) -> "SalesModel":
        """Load the model that `refresh_model` last stored at `location`."""
        get_snapshot = cache(
            lambda name: StoredTable(spark, f"{location}/{name}").snapshot()
        )
        return cls(
            cache(lambda name: get_snapshot(name).read()),
            sales_in=lambda predicate: read_needed_months(
                get_snapshot("fact_sales"), predicate
            ),
        )

    def narrowed(self, **filters: Callable[[DataFrame], DataFrame]) -> "SalesModel":
        """Return a copy of this model with a filter function applied to each named table."""

        def apply_filter(name: str, df: DataFrame) -> DataFrame:
            return filters[name](df) if name in filters else df

        return replace(
            self,
            table=cache(lambda name: apply_filter(name, self.table(name))),
            whole=self.whole or self,
            sales_in=self.sales_in
            and (
                lambda predicate: apply_filter("fact_sales", self.sales_in(predicate))
            ),
        )

    def _reading_only(self, predicate: MonthPredicate) -> "SalesModel":
        """Return a model that may prune invoice months that do not match the predicate."""
        if not self.sales_in or self.date_key != DATE_ROLES["Invoiced"]:
            return self

        def load_table(name: str) -> DataFrame:
            return (
                self.sales_in(predicate) if name == "fact_sales" else self.table(name)
            )

        def read_sales(extra_predicate: MonthPredicate) -> DataFrame:
            return self.sales_in(
                lambda month: predicate(month) and extra_predicate(month)
            )

        return replace(self, table=cache(load_table), sales_in=read_sales)

    def dated_by(self, role: str) -> "SalesModel":
        """Return a model that relates sales to the date dimension by one of the `DATE_ROLES`."""
        whole = self.whole and self.whole.dated_by(role)
        return replace(self, date_key=DATE_ROLES[role], whole=whole)

    @property
    def sales(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def targets(self) -> DataFrame:
        return self.table("fact_target")

    def _dimensions(self, attributes: Collection[str]) -> dict[str, DataFrame]:
        dimensions = {}
        for key, (name, available) in RELATIONSHIPS.items():
            if requested := [
                attribute for attribute in available if attribute in attributes
            ]:
                dimension = self.table(name)
                if name == "dim_employee":
                    dimension = dimension.withColumnsRenamed(_SALESPERSON_RENAMES)
                dimensions[key] = dimension.select(key, *requested)
        return dimensions

    def attach(
        self, df: DataFrame, *attributes: str, spread: Column | str = "SaleKey"
    ) -> DataFrame:
        """Join dimension attributes to fact rows, handling skewed join keys."""
        joined = df
        for key, dimension in self._dimensions(attributes).items():
            joined = lookup(joined, dimension, key, spread, census=df)
        return joined

    def label(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Join dimension attributes to aggregates, which have too few rows per key to be skewed."""
        for key, dimension in self._dimensions(attributes).items():
            df = df.join(dimension, key, "left")
        return df

    def lines(self, *attributes: str) -> DataFrame:
        """Return sale lines with the given attributes, which are null for null or unmatched keys."""
        return self.attach(build_sale_lines(self.sales, self.date_key), *attributes)

    def dated_lines(self, *attributes: str) -> DataFrame:
        """Return the `lines` that have a non-null date."""
        return self.lines(*attributes).filter("Date IS NOT NULL")

    def totals(
        self, by: Sequence[str], *measures: str, dated: bool = False
    ) -> DataFrame:
        """Aggregate sales measures by keys and attributes, excluding undated lines if `dated`.

        Sales are pre-aggregated by join key before joining a dimension too large to broadcast.
        """
        dimensions = self._dimensions(by)
        large_dims = {
            key: dim for key, dim in dimensions.items() if not fits_broadcast(dim)
        }
        deferred_cols = [
            attribute for dim in large_dims.values() for attribute in dim.columns[1:]
        ]
        pre_agg_cols = [
            name for name in by if name not in (*deferred_cols, *large_dims)
        ]
        df = self.dated_lines(*pre_agg_cols) if dated else self.lines(*pre_agg_cols)
        if large_dims:
            df = totals(df, [*pre_agg_cols, *large_dims], *SALES_MEASURES)
            keys = [
                name for name in (*pre_agg_cols, *large_dims) if name in RELATIONSHIPS
            ]
            # Grouping by a second key can leave skew: a hot key keeps a row per value of the other.
            spread = F.struct(*keys)
            df = (
                self.attach(df, *deferred_cols, spread=spread)
                if keys[1:]
                else self.label(df, *deferred_cols)
            )
        return totals(df, by, *measures)

    def loaded_months(self) -> Axis:
        """Return the months in which anyone has a sale. In these, missing sales count as zero."""
        return Axis.of((self.whole or self).lines())

    def target_lines(self) -> DataFrame:
        """Return the targets with their calendar attributes."""
        return self.targets.withColumns(calendar_columns("MonthStart"))

    def ledger(self) -> DataFrame:
        """Union dated sales and targets, keeping their shared attributes.

        Aggregating the result aligns `Revenue` with `Target` without a join. This avoids fan-out
        between the facts and groups sales and targets with a null salesperson together.
        """
        shared_cols = ["SalespersonKey", *CALENDAR_FILTERS, PERIOD]
        sales = self.dated_lines().selectExpr(*shared_cols, "Revenue")
        return union_by_name(
            [sales, self.target_lines().selectExpr(*shared_cols, "Target")]
        )

    def select(self, **filters: object) -> "SalesModel":
        """Return a model with report filters applied, e.g. `Year=2023, Territory=["North", None]`.

        A calendar filter removes history. To show one year of a report that needs prior periods,
        such as year-over-year growth, filter the report's result instead.
        """

        def filter_fact(
            fact: DataFrame, date_col: str, names: Collection[str], spread: str
        ) -> DataFrame:
            df = self.attach(
                fact.withColumns(calendar_columns(date_col)), *names, spread=spread
            )
            for name in names:
                df = df.filter(_build_filter_condition(name, filters[name], date_col))
            return df.selectExpr(*fact.columns)

        target_filters = [name for name in filters if name in TARGET_FILTERS]
        date_filters = {
            name: filters[name] for name in CALENDAR_FILTERS if name in filters
        }
        model = (
            self._reading_only(partial(_month_matches_filters, date_filters))
            if date_filters
            else self
        )
        selected = model.narrowed(
            fact_sales=lambda sales: filter_fact(
                sales, self.date_key, filters, "SaleKey"
            ),
            fact_target=lambda targets: filter_fact(
                targets, "MonthStart", target_filters, "MonthStart"
            ),
        )
        if date_filters == filters and self.whole is None:
            return replace(selected, whole=None)
        return replace(selected, whole=selected.whole.select(**date_filters))


def _as_list(value: object) -> list:
    return list(value) if isinstance(value, (list, tuple, set)) else [value]


def _month_matches_filters(filters: Mapping[str, object], month: date | None) -> bool:
    """Return whether a month matches the calendar filters. None represents undated sales."""

    def matches(name: str, value) -> bool:
        if month is None or value is None:
            return month is value
        if name == "MonthStart":
            return (value.year, value.month) == (month.year, month.month)
        return int(value) == (month.year if name == "Year" else (month.month + 2) // 3)

    return all(
        any(matches(name, v) for v in _as_list(allowed))
        for name, allowed in filters.items()
    )


def _build_filter_condition(name: str, allowed: object, date_col: str) -> Column:
    """Build one filter's predicate. Years and months become `date_col` ranges to allow pushdown."""
    values = _as_list(allowed)
    non_null_values = [value for value in values if value is not None]
    if name == "Year":
        condition = in_years(date_col, non_null_values)
    elif name == "MonthStart":
        condition = in_months(date_col, non_null_values)
    else:
        condition = F.col(name).isin(non_null_values)
    return condition | F.isnull(name) if None in values else condition
