"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from latewing.queries import (
    distributions,
    modelling,
    panels,
    performance,
    profile,
    quality,
    revisions,
    trees,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public ``(spark, data_dir)`` functions, keyed by name."""
    modules = (
        panels,
        quality,
        profile,
        distributions,
        performance,
        revisions,
        modelling,
        trees,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
