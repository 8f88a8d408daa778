"""Hierarchy policy: employees see their own sales and targets and those of all their reports."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.status import attainment_status
from tillbook.functions.text import principal
from tillbook.operators.hierarchy import (
    build_ancestor_chains,
    find_roots,
    find_subtree_nodes,
)
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import rank_within
from tillbook.operators.rows import union_by_name
from tillbook.plans.model.measures import measure_aggregates, totals
from tillbook.plans.model.star import SalesModel
from tillbook.sources.scratch import Scratch, materialize


def _to_hierarchy_nodes(employees: DataFrame) -> DataFrame:
    return employees.selectExpr("EmployeeKey AS Node", "ManagerKey AS Parent")


def management_chains(employees: DataFrame) -> DataFrame:
    """Return each `EmployeeKey`, the ancestor `Chain` starting at it, and the chain's `Status`."""
    chains = build_ancestor_chains(_to_hierarchy_nodes(employees))
    return chains.selectExpr("Node AS EmployeeKey", "Chain", "Ending AS Status")


def hierarchy_paths(employees: DataFrame) -> DataFrame:
    """Return each employee's path from the root, or null under a cycle or an unknown manager.

    Chains are built only for employees with a valid root, so long cycles are never expanded.
    """
    roots = find_roots(_to_hierarchy_nodes(employees)).selectExpr(
        "Node AS EmployeeKey", "Ending AS Status"
    )
    valid_employees = employees.join(
        roots.filter("Status = 'OK'"), "EmployeeKey", "left_semi"
    )
    valid_employees = Scratch(employees.sparkSession).spill(
        valid_employees.select("EmployeeKey", "ManagerKey")
    )
    paths = management_chains(valid_employees).selectExpr(
        "EmployeeKey", "Status", "reverse(Chain) AS Path"
    )
    return union_by_name([paths, roots.filter("Status != 'OK'")]).selectExpr(
        "*", "Path[0] AS RootKey", "array_size(Path) - 1 AS Depth"
    )


def hierarchy_closure(employees: DataFrame) -> DataFrame:
    """Build the closure table: all ancestor-descendant pairs and self-pairs, with distances."""
    pairs = management_chains(employees).selectExpr(
        "EmployeeKey AS DescendantKey", "posexplode(Chain) AS (Distance, AncestorKey)"
    )
    return pairs.select("AncestorKey", "DescendantKey", "Distance")


def map_logins_to_salespeople(
    employees: DataFrame, salespeople: DataFrame | None = None
) -> DataFrame:
    """Map each `Login` to every `SalespersonKey` visible to it, deduplicating for shared logins.

    If given, `salespeople` must be unique on `SalespersonKey`. The result is restricted to its
    keys and includes its columns.
    """
    chains = management_chains(employees).selectExpr(
        "EmployeeKey AS SalespersonKey", "Chain"
    )
    if salespeople is not None:
        chains = chains.join(salespeople, "SalespersonKey")
    ancestors = chains.withColumn("EmployeeKey", F.explode("Chain")).drop("Chain")
    logins = employees.select("EmployeeKey", "Login")
    pairs = lookup(ancestors, logins, "EmployeeKey", spread="SalespersonKey")
    return pairs.filter("Login IS NOT NULL").drop("EmployeeKey").distinct()


def apply_hierarchy_policy(model: SalesModel, login: str) -> SalesModel:
    """Filter the model to the login's team. An unknown login sees no sales or targets."""

    @cache
    def get_team_members() -> DataFrame:
        nodes = model.table("dim_employee").select(
            F.col("EmployeeKey").alias("Node"),
            F.col("ManagerKey").alias("Parent"),
            (F.col("Login") == principal(F.lit(login))).alias("Marked"),
        )
        members = find_subtree_nodes(nodes).selectExpr(
            "Node AS SalespersonKey", "true AS InTeam"
        )
        return Scratch(nodes.sparkSession).sized(members)

    def filter_to_team(fact: DataFrame, salt_col: str) -> DataFrame:
        flagged = lookup(fact, get_team_members(), "SalespersonKey", salt_col)
        return flagged.filter("InTeam").selectExpr(*fact.columns)

    return model.narrowed(
        fact_sales=lambda sales: filter_to_team(sales, "SaleKey"),
        fact_target=lambda targets: filter_to_team(targets, "MonthStart"),
    )


def team_revenue_vs_target(model: SalesModel) -> DataFrame:
    """Return each employee's yearly scorecard: team revenue versus target, and their own revenue.

    Each salesperson's yearly totals roll up to everyone in their management chain. Partial
    aggregation mitigates the skew from top-level managers, who appear in nearly every chain.
    """
    salesperson_totals = totals(
        model.ledger(), ["SalespersonKey", "Year"], "Revenue", "Target"
    )
    chains = management_chains(model.table("dim_employee"))
    contributions = salesperson_totals.join(
        chains, F.expr("SalespersonKey = EmployeeKey")
    ).selectExpr(
        "posexplode(Chain) AS (Distance, EmployeeKey)", "Year", "Revenue", "Target"
    )
    team_totals = contributions.groupBy("EmployeeKey", "Year").agg(
        *measure_aggregates("Revenue"),
        total("if(Distance = 0, Revenue, NULL)").alias("OwnRevenue"),
        *measure_aggregates("Target"),
    )
    return team_totals.withColumn("Status", attainment_status())


def revenue_by_branch(model: SalesModel) -> DataFrame:
    """Aggregate sales by hierarchy root, to reconcile the top manager's total with the company's.

    `TopKey` is the root of an OK branch, or the employee with an unknown manager in an ORPHAN
    branch. All sales in or below cycles are grouped into one CYCLE row, and sales that match no
    employee are UNASSIGNED.
    """
    roots = find_roots(_to_hierarchy_nodes(model.table("dim_employee")))
    salesperson_totals = model.totals(["SalespersonKey"], "Transactions", "Revenue")
    return (
        salesperson_totals.join(
            roots.toDF("SalespersonKey", "Status", "TopKey"), "SalespersonKey", "left"
        )
        .groupBy(F.expr("coalesce(Status, 'UNASSIGNED') AS Status"), "TopKey")
        .agg(
            F.expr("count(SalespersonKey) AS Salespeople"),
            *measure_aggregates("Transactions", "Revenue"),
        )
    )


def ranking_by_viewer(model: SalesModel) -> DataFrame:
    """Rank the salespeople visible to each login by revenue."""
    revenue = model.totals(["SalespersonKey"], "Revenue")
    visible_revenue = map_logins_to_salespeople(model.table("dim_employee"), revenue)
    visible_revenue = materialize(
        visible_revenue.select("Login", "SalespersonKey", "Revenue")
    )
    return rank_within(
        visible_revenue, ["Login"], "SalespersonKey", "Revenue", "RevenueRank"
    )
