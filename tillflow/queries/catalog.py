"""Registry of queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "jobs",
    "cleaning",
    "quality",
    "files",
    "products",
    "customers",
    "outliers",
    "segments",
    "feed",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or ``None`` if the query is random, approximate or trains a model."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
