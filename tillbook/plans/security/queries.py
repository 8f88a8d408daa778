"""Security queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.model.star import SalesModel
from tillbook.plans.security import teams, territories
from tillbook.plans.security.sql_access import SqlAccess
from tillbook.sources.inputs import Inputs


def _read_territory_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("territory_access")


def allowed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities visible to each user and the reason: admin rights or a territory grant."""
    cities = SalesModel.over_inputs(spark, data_dir).table("dim_city")
    return territories.allowed_cities(cities, _read_territory_access(spark, data_dir))


def apply_territory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the production data visible to each user with the territory policy off and on."""
    model = SalesModel.over_inputs(spark, data_dir)
    return territories.visibility_by_user(
        model, _read_territory_access(spark, data_dir)
    )


def territory_rows(
    spark: SparkSession, data_dir: str, user: str = "AmberCoast_Manager"
) -> DataFrame:
    """Return the standardized fact rows visible to a user with the territory policy enabled."""
    model = SalesModel.over_inputs(spark, data_dir)
    access = _read_territory_access(spark, data_dir)
    return territories.apply_territory_policy(model, access, user, enabled=True).sales


def secured_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SQL user's object permissions and row counts with the row policy off and on."""
    return SqlAccess(spark, data_dir).review()


def secured_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 customers, using only sales in that user's territories."""
    model = SalesModel.over_inputs(spark, data_dir)
    return territories.top_customers_by_user(
        model, _read_territory_access(spark, data_dir)
    )


def territory_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag territories that no manager can access and grants that match no territory."""
    model = SalesModel.over_inputs(spark, data_dir)
    return territories.access_review(model, _read_territory_access(spark, data_dir))


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's path from the hierarchy root, flagging cycles and orphans."""
    return teams.hierarchy_paths(
        SalesModel.over_inputs(spark, data_dir).table("dim_employee")
    )


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure table of managers and their direct and indirect reports."""
    return teams.hierarchy_closure(
        SalesModel.over_inputs(spark, data_dir).table("dim_employee")
    )


def hierarchy_rows(
    spark: SparkSession, data_dir: str, login: str = "director.north@retail.example"
) -> DataFrame:
    """Return the standardized fact rows visible to a manager: their own and their team's sales."""
    return teams.apply_hierarchy_policy(
        SalesModel.over_inputs(spark, data_dir), login
    ).sales


def revenue_by_hierarchy_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by hierarchy root, with separate rows for sales that have no valid root."""
    return teams.revenue_by_branch(SalesModel.over_inputs(spark, data_dir))


def team_revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly revenue and targets through the management hierarchy."""
    return teams.team_revenue_vs_target(SalesModel.over_inputs(spark, data_dir))


def secured_salesperson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople within each viewer's branch of the hierarchy."""
    return teams.ranking_by_viewer(SalesModel.over_inputs(spark, data_dir))
