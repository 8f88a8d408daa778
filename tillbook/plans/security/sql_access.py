"""SQL access to production data: each user gets a session with only their granted objects.

This only controls name resolution. It does not block direct access to the files or to other
catalog objects; use the platform's permissions for that.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.model import views
from tillbook.plans.model.star import SalesModel
from tillbook.plans.security import territories
from tillbook.sources.inputs import Inputs

OBJECTS = (views.TABLE_NAME, views.BASE_VIEW, views.KPI_VIEW, views.BRIDGE_VIEW)


def readable_objects(users: DataFrame) -> DataFrame:
    """Return each user's readable `Objects`: all for owners, and only the base view for others."""
    granted_objects = F.when(F.col("IsOwner"), F.lit(list(OBJECTS))).otherwise(
        F.lit([views.BASE_VIEW])
    )
    return users.select("UserName", granted_objects.alias("Objects"))


@dataclass
class SqlAccess:
    """Per-user SQL access to a production table, using the grants and cities in `data_dir`.

    `production` defaults to the table in `data_dir`, and `policy_on` enables the territory policy.
    Policy changes, new loads and grant changes take effect on each user's next statement.
    """

    spark: SparkSession
    data_dir: str
    production: str | None = None
    policy_on: bool = False

    def __post_init__(self):
        self.production = self.production or Inputs(self.spark, self.data_dir).location(
            "prod_sale"
        )

    def _session(self) -> SparkSession:
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if key.startswith("spark.sql.") and session.conf.isModifiable(key):
                session.conf.set(key, value)
        return session

    def session_for(self, user: str) -> SparkSession:
        """Create a session and register the user's granted objects. Unknown users get none."""
        session = self._session()
        access = Inputs(session, self.data_dir).table("territory_access")
        user_row = readable_objects(
            territories.get_scopes_for_user(access, user)
        ).first()
        granted_objects = user_row.Objects if user_row else []
        if views.TABLE_NAME in granted_objects:
            views.publish_views(session, None, self.production)
        if views.BASE_VIEW in granted_objects:
            model = SalesModel.over_inputs(session, self.data_dir, self.production)
            filtered_model = territories.apply_territory_policy(
                model, access, user, self.policy_on
            )
            filtered_model.sales.createOrReplaceTempView(views.BASE_VIEW)
        return session

    def sql(self, user: str, statement: str) -> DataFrame:
        """Run a statement as the user. It fails if it references an object not granted to them."""
        return self.session_for(user).sql(statement)

    def review(self) -> DataFrame:
        """Return `Access` and `VisibleRows` for each user, object and policy state.

        Counts for all users are computed together, using the same join that filters the base view.
        """
        access = Inputs(self.spark, self.data_dir).table("territory_access")
        model = SalesModel.over_inputs(self.spark, self.data_dir, self.production)
        session = self._session()
        unfiltered_views = set(views.publish_views(session, None, self.production)) - {
            views.BASE_VIEW
        }
        row_counts = dict(
            views.count_view_rows(
                {name: session.table(name) for name in unfiltered_views}
            ).collect()
        )
        map_entries_sql = ", ".join(
            f"'{name}', {row_counts.get(name, 'VisibleRows')}" for name in OBJECTS
        )
        is_granted = "array_contains(Objects, ObjectName)"
        return (
            territories.visibility_by_user(model, access)
            .join(readable_objects(territories.build_user_scopes(access)), "UserName")
            .selectExpr("*", f"explode(map({map_entries_sql})) AS (ObjectName, Rows)")
            .selectExpr(
                "UserName",
                "ObjectName",
                "PolicyState",
                f"if({is_granted}, 'GRANTED', 'DENIED') AS Access",
                f"if({is_granted}, Rows, NULL) AS VisibleRows",
            )
        )
