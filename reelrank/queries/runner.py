"""Look up and run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.queries import (
    candidates,
    deliveries,
    history,
    preparation,
    profiles,
    ranking,
    scores,
    streams,
    towers,
)
from reelrank.sources.tables import write_table

QUERY_MODULES = (
    deliveries,
    preparation,
    profiles,
    history,
    towers,
    candidates,
    scores,
    ranking,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a named query on a directory of tables and optionally write the result."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name!r}; choose from {', '.join(sorted(queries))}."
        )
    result = queries[name](spark, data_dir)
    return write_table(result, output_dir, name) if output_dir else result
