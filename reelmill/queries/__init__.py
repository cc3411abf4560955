"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

The input folder is never modified. A query that runs a job writes to a new folder under
``spark.checkpoint.dir``; to choose the output location, call the job in ``reelmill.plans`` or
``reelmill.streaming`` directly.

``sql/<name>.sql`` holds the equivalent DuckDB SQL for each query that can be expressed in SQL.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from reelmill.queries import (
    bi,
    cleaning,
    dashboard,
    exploration,
    ingest,
    standard,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (ingest, cleaning, standard, dashboard, bi, exploration, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql(name: str) -> str | None:
    """Return the named SQL statement, or None if missing. ``{{other}}`` expands to a subquery."""
    sql_file = files(__package__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match[1])})", sql_file.read_text("utf-8")
    )
