"""Registry of named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rookery.queries import (
    archive,
    estimates,
    exports,
    games,
    graph,
    legacy,
    models,
    players,
    quality,
    reports,
    steps,
    stored_reports,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reports,
    legacy,
    archive,
    uploads,
    exports,
    stored_reports,
    games,
    players,
    quality,
    streams,
    graph,
    estimates,
    models,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
