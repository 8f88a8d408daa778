"""Query registry: the public functions of each `queries` module, with optional reference SQL."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "tillbook.plans.loading",
    "tillbook.plans.quality",
    "tillbook.plans.model",
    "tillbook.plans.security",
    "tillbook.plans.reports",
    "tillbook.streaming",
)


@dataclass(frozen=True)
class Query:
    """A job that reads a directory of input tables and returns a DataFrame."""

    name: str
    package: str
    run: Callable[[SparkSession, str], DataFrame]

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def sql(self) -> str | None:
        """The equivalent DuckDB SQL, if any. It expects views named after the input tables."""
        sql_file = resources.files(self.package) / "sql" / f"{self.name}.sql"
        return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = Query(name, package, member)
    return queries
