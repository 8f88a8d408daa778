"""Report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.rows import union_by_name
from tillbook.plans.loading.warehouse import Warehouse
from tillbook.plans.model.star import SalesModel
from tillbook.plans.model.views import standardize_sales
from tillbook.plans.reports import (
    forecasts,
    monthly_run,
    overview,
    pages,
    products,
    rankings,
    refresh,
    targets,
    territories,
    trends,
)
from tillbook.plans.security.teams import apply_hierarchy_policy
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import new_workspace


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise production sales: row count, date range, revenue, margin and distinct counts."""
    return overview.dataset_summary(SalesModel.over_inputs(spark, data_dir))


def measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of the core measures over year, territory and buying group."""
    return overview.measures_cube(SalesModel.over_inputs(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and profit, with missing months filled in."""
    return trends.monthly_trend(SalesModel.over_inputs(spark, data_dir))


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date revenue and profit by salesperson and month."""
    return trends.year_to_date(SalesModel.over_inputs(spark, data_dir))


def rolling_12_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month revenue and profit by customer and month."""
    return trends.rolling_year_totals(SalesModel.over_inputs(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue and profit growth per product."""
    return trends.period_change(SalesModel.over_inputs(spark, data_dir))


def daily_ytd_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's daily year-to-date totals with the same point in the prior year."""
    return trends.daily_ytd_vs_prior_year(SalesModel.over_inputs(spark, data_dir))


def annual_revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual company revenue against target, with variance and a green or red status."""
    return targets.revenue_vs_target(SalesModel.over_inputs(spark, data_dir), ["Year"])


def monthly_target_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salesperson's revenue against target for every month that has either."""
    model = SalesModel.over_inputs(spark, data_dir)
    return targets.revenue_vs_target(model, ["SalespersonKey", "MonthStart"])


def quarterly_ytd_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salesperson's year-to-date revenue against target at each quarter end."""
    return targets.quarterly_ytd_vs_target(SalesModel.over_inputs(spark, data_dir))


def target_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up targets by month, quarter and year, per salesperson and overall."""
    return targets.target_rollup(SalesModel.over_inputs(spark, data_dir))


def revenue_by_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all salespeople by all-time revenue."""
    return rankings.revenue_by_salesperson(SalesModel.over_inputs(spark, data_dir))


def rank_in_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople within each combination of year and territory."""
    return rankings.rank_in_selection(SalesModel.over_inputs(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue."""
    return rankings.top_customers(SalesModel.over_inputs(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and margin per product."""
    return products.product_margin(SalesModel.over_inputs(spark, data_dir))


def volume_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units (total, chilled and dry) and revenue per product."""
    return products.volume_vs_revenue(SalesModel.over_inputs(spark, data_dir))


def buying_group_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly profit per buying group, with missing months filled in."""
    return products.buying_group_trend(SalesModel.over_inputs(spark, data_dir))


def territory_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's revenue and profit, and its share of each total."""
    return territories.territory_share(SalesModel.over_inputs(spark, data_dir))


def city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per city, with coordinates for the map visual."""
    return territories.city_sales(SalesModel.over_inputs(spark, data_dir))


def shipping_days_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean days from invoice to delivery per territory."""
    return territories.shipping_days_by_territory(
        SalesModel.over_inputs(spark, data_dir)
    )


def approx_shipping_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of shipping days per territory, which the mean hides."""
    return territories.shipping_percentiles(SalesModel.over_inputs(spark, data_dir))


def invoiced_vs_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's monthly revenue by invoice date and by delivery date."""
    return territories.invoiced_vs_delivered(SalesModel.over_inputs(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, year-to-date and trailing twelve-month distinct customers per territory."""
    return territories.rolling_customers(SalesModel.over_inputs(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly company revenue, followed by a twelve-month linear trend forecast."""
    return forecasts.revenue_forecast(SalesModel.over_inputs(spark, data_dir))


def rolling_12m_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month revenue per territory, with a one-year trend forecast."""
    return forecasts.rolling_forecast(SalesModel.over_inputs(spark, data_dir))


def seasonal_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of revenue per product from its trend and seasonality."""
    return forecasts.seasonal_product_forecast(SalesModel.over_inputs(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the territory forecast on a six-month holdout, with 95% prediction intervals."""
    return forecasts.backtest(SalesModel.over_inputs(spark, data_dir))


def year_end_target_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each salesperson's projected current-year revenue with their annual target."""
    return forecasts.year_end_outlook(SalesModel.over_inputs(spark, data_dir))


def executive_summary_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive page: KPI card, trend and territories for every year and both metrics."""
    return pages.executive_summary(SalesModel.over_inputs(spark, data_dir))


def sales_performance_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales page: salespeople, monthly variance and quarter-end YTD for every year."""
    return pages.sales_performance(SalesModel.over_inputs(spark, data_dir))


def product_intelligence_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product page: margin, volume and monthly profit for every buying group."""
    return pages.product_intelligence(SalesModel.over_inputs(spark, data_dir))


def territory_customers_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the territory page: shipping days, cities and top 20 customers for every territory."""
    return pages.territory_customers(SalesModel.over_inputs(spark, data_dir))


def city_detail_drillthrough(
    spark: SparkSession,
    data_dir: str,
    territory: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """The drill-through page: cities with state subtotals and territory totals."""
    return territories.city_detail(
        SalesModel.over_inputs(spark, data_dir), territory, state
    )


def viewer_drillthrough(
    spark: SparkSession,
    data_dir: str,
    login: str = "director.north@retail.example",
    territory: str = "Birch Uplands",
    state: str | None = None,
) -> DataFrame:
    """Drill through to a territory's states and cities, with row-level security for `login`."""
    model = apply_hierarchy_policy(SalesModel.over_inputs(spark, data_dir), login)
    return territories.drill_through(model, territory, state)


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quick summary of each tier, with approximate distinct counts."""
    return union_by_name(
        overview.approx_summary(standardize_sales(sales)).select(
            F.lit(tier).alias("Tier"), "*"
        )
        for tier, sales in Inputs(spark, data_dir).tiers().items()
    )


def load_and_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly pipeline: load one month, then write updated totals by year and territory."""
    warehouse = Warehouse.trial(spark, data_dir)
    location = new_workspace(spark, "territory-years")
    _, report = monthly_run.refresh_after_load(warehouse, data_dir, location)
    return report


def full_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five pages for every viewer, and return each visual's point count and totals."""
    model = SalesModel.over_inputs(spark, data_dir)
    return refresh.contents(
        refresh.refresh_report(model, new_workspace(spark, "report"))
    )
