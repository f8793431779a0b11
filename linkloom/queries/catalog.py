"""Discovery of named queries and their DuckDB reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import (
    estimates,
    graph,
    loading,
    ranking,
    streams,
    structure,
    words,
)

QUERY_MODULES = (ranking, words, loading, graph, structure, streams, estimates)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: func
        for module in QUERY_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement for ``query``, or ``None`` if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
