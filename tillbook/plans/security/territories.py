"""Territory policy: administrators see all sales, and other users only those in their territories.

Each user has a list of scopes, each a territory or `ALL_TERRITORIES_SCOPE`. A row belongs to both
its territory's scope and `ALL_TERRITORIES_SCOPE`, so matching users to rows is an equi-join. The
same join, `join_grants`, is used to filter one user's rows and to count every user's visible rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.text import clean, principal
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.rows import create_literal_df, union_by_name
from tillbook.plans.model.measures import measure_aggregates, totals
from tillbook.plans.model.star import SalesModel

# The users and the role that are exempt from the policy.
OWNER_USER = "dbo"
ADMIN_USERS = ("bi_admin", OWNER_USER)
ADMIN_ROLE = "db_owner"
# Blank territories are normalized to null, so this sentinel cannot collide with a real territory.
ALL_TERRITORIES_SCOPE = ""


def build_user_scopes(access: DataFrame) -> DataFrame:
    """Aggregate grants into one row per user: `UserName`, `IsOwner` and disjoint `Scopes`."""
    has_admin_role = F.bool_or(principal("role_name").eqNullSafe(ADMIN_ROLE))
    is_admin = F.col("UserName").isin(*ADMIN_USERS) | has_admin_role
    granted_territories = F.sort_array(F.collect_set(clean("sales_territory")))
    return (
        access.withColumn("UserName", principal("user_name"))
        .filter("UserName IS NOT NULL")
        .groupBy("UserName")
        .agg(
            ((F.col("UserName") == OWNER_USER) | has_admin_role).alias("IsOwner"),
            F.when(is_admin, F.array(F.lit(ALL_TERRITORIES_SCOPE)))
            .otherwise(granted_territories)
            .alias("Scopes"),
        )
    )


def get_scopes_for_user(access: DataFrame, user: str) -> DataFrame:
    """Return the user's row from `build_user_scopes`, if any. `ADMIN_USERS` need no grant."""
    admin_users = create_literal_df(
        access.sparkSession, zip(ADMIN_USERS), "user_name string"
    )
    return build_user_scopes(union_by_name([access, admin_users])).filter(
        F.col("UserName") == principal(F.lit(user))
    )


def _explode_row_scopes(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(array('{ALL_TERRITORIES_SCOPE}', Territory)) AS Scope"
    )


def _explode_grants(users: DataFrame) -> DataFrame:
    return users.withColumn("Scope", F.explode("Scopes")).drop("Scopes")


def join_grants(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Join each row to every grant whose `Scope` covers the row's `Territory`."""
    return _explode_row_scopes(df).join(grants, "Scope")


def allowed_cities(cities: DataFrame, access: DataFrame) -> DataFrame:
    """Return the cities visible to each user, with a `Reason` of admin or territory."""
    return join_grants(cities, _explode_grants(build_user_scopes(access))).selectExpr(
        "UserName",
        "CityKey",
        f"if(Scope = '{ALL_TERRITORIES_SCOPE}', 'admin', 'territory') AS Reason",
    )


def apply_territory_policy(
    model: SalesModel, access: DataFrame, user: str, enabled: bool = False
) -> SalesModel:
    """Filter the model's sales to the user's territories if `enabled`; else return it unchanged.

    When enabled, a user without a grant sees no sales, and only administrators see sales whose
    city is null, unknown or not assigned to a territory.
    """
    if not enabled:
        return model
    # Safe to broadcast: a single user has at most one grant per territory.
    grants = F.broadcast(_explode_grants(get_scopes_for_user(access, user)))

    def filter_by_grants(sales: DataFrame) -> DataFrame:
        return join_grants(model.attach(sales, "Territory"), grants).selectExpr(
            *sales.columns
        )

    return model.narrowed(fact_sales=filter_by_grants)


def visibility_by_user(model: SalesModel, access: DataFrame) -> DataFrame:
    """Return each user's visible row count, city count and revenue with the policy OFF and ON.

    Sales are aggregated by city once. Each city belongs to one territory, so those aggregates
    can be summed per user without double counting.
    """
    city_totals = model.label(
        model.totals(["CityKey"], "Transactions", "Revenue"), "Territory"
    )
    policy_states = build_user_scopes(access).selectExpr(
        "UserName",
        f"stack(2, 'OFF', array('{ALL_TERRITORIES_SCOPE}'), 'ON', Scopes) AS (PolicyState, Scopes)",
    )
    return (
        union_by_name(
            [policy_states, join_grants(city_totals, _explode_grants(policy_states))]
        )
        .groupBy("UserName", "PolicyState")
        .agg(
            F.expr("coalesce(sum(Transactions), 0) AS VisibleRows"),
            F.expr("count(CityKey) AS VisibleCities"),
            total("Revenue").alias("Revenue"),
        )
    )


def access_review(model: SalesModel, access: DataFrame) -> DataFrame:
    """Summarize cities, sales and non-admin users per territory to find gaps in grant coverage.

    `Status` is UNKNOWN_TERRITORY for a grant that matches no city, ADMIN_ONLY for a territory
    visible only to administrators, and COVERED otherwise.
    """
    dfs = [
        model.totals(["Territory"], "Transactions", "Revenue"),
        model.table("dim_city").select("Territory", "CityKey"),
        build_user_scopes(access).selectExpr(
            "UserName", "explode(Scopes) AS Territory"
        ),
    ]
    by_territory = (
        union_by_name(dfs)
        .filter(f"NOT Territory <=> '{ALL_TERRITORIES_SCOPE}'")
        .groupBy("Territory")
    )
    return by_territory.agg(
        F.expr("count(CityKey) AS Cities"),
        F.expr("count(UserName) AS Users"),
        *measure_aggregates("Transactions", "Revenue"),
    ).selectExpr(
        "*",
        """CASE WHEN Users = 0 THEN 'ADMIN_ONLY' WHEN Cities = 0 THEN 'UNKNOWN_TERRITORY'
                ELSE 'COVERED' END AS Status""",
    )


def top_customers_by_user(
    model: SalesModel, access: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each user's top customers, ranked by the revenue visible to that user.

    Users with identical scopes form one audience, whose ranking is computed once. A territory's
    audiences are looked up as an array, since a join on this low-cardinality key would be
    heavily skewed.
    """
    audience_key = F.expr("min(UserName) OVER (PARTITION BY Scopes)")
    users = build_user_scopes(access).withColumn("Audience", audience_key)
    audiences = (
        users.filter("UserName = Audience")
        .selectExpr("Audience", "explode(Scopes) AS Scope")
        .groupBy("Scope")
        .agg(F.collect_list("Audience").alias("Audiences"))
    )
    revenue = model.totals(["Territory", "CustomerKey"], "Revenue").filter(
        "CustomerKey IS NOT NULL"
    )
    visible_revenue = lookup(
        _explode_row_scopes(revenue), audiences, "Scope", spread="CustomerKey"
    ).selectExpr("explode(Audiences) AS Audience", "CustomerKey", "Revenue")
    customer_totals = totals(visible_revenue, ["Audience", "CustomerKey"], "Revenue")
    top_customers = top_n_per_group(
        customer_totals, ["Audience"], "CustomerKey", "Revenue", top_n
    )
    return users.join(top_customers, "Audience").select(
        "UserName", "Position", "CustomerKey", "Revenue"
    )
