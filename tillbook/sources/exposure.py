"""SQL views over a stored table, refreshed whenever data is published to its location."""

from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from tillbook.sources.files import Location

# Table subdirectory with one empty marker file named after each of its catalog views.
PERSISTENT_VIEWS = "_views"
# For each session in this process, maps temporary view names to their table locations.
_temp_views: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


def _view_comment(table: Location) -> str:
    return f"Follows {table.qualified()}".replace("\\", "").replace("'", "")


def define_view(table: Location, name: str, query: str, lasting: bool) -> None:
    """Create or replace a view that tracks the table: persistent if `lasting`, else temporary."""
    if lasting:
        (table / PERSISTENT_VIEWS / name).touch()
        table.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT '{_view_comment(table)}' AS {query}"
        )
    else:
        _temp_views.setdefault(table.spark, {})[name] = table.qualified()
        table.spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")


def unregister_view(spark: SparkSession, name: str) -> None:
    """Stop refreshing a temporary view so that its name can be reused."""
    _temp_views.get(spark, {}).pop(name, None)


def renew_views(table: Location, query: str) -> None:
    """Redefine the table's views with `query`, skipping any that were dropped or repointed."""
    location = table.qualified()
    catalog = table.spark.catalog
    for session, views in list(_temp_views.items()):
        if session.sparkContext is not table.spark.sparkContext:
            continue
        for name, source_location in list(views.items()):
            if source_location == location and session.catalog.tableExists(name):
                define_view(Location(session, location), name, query, lasting=False)
    for name in (table / PERSISTENT_VIEWS).names():
        if catalog.tableExists(name) and catalog.getTable(
            name
        ).description == _view_comment(table):
            define_view(table, name, query, lasting=True)
