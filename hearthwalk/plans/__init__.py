"""Named queries: functions of (spark, folder) that return one result table.

``folder`` holds the input tables (see ``Tables``). Queries that depend on the run date or on other
settings also take a ``config``. A query that runs a job uses a fresh scratch directory and returns
the job's output. Each module has a companion ``*_sql.py`` with unoptimised DuckDB SQL reference
implementations, named after the queries in upper case; the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "clicks",
    "features",
    "graph",
    "walks",
    "delivery",
    "storage",
    "lists",
    "network",
    "traffic",
    "models",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
