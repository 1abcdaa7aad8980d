"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that wrap a job run it end to end, writing to a new directory in the shared workspace.
To choose the output location, call the job directly or use the CLI.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vehiclepaths.plans import ingest, learning, maps, paths, quality, reports, streams


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    return {
        name: query
        for module in (ingest, paths, maps, streams, quality, reports, learning)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
