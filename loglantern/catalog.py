"""Registry of built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "sources",
    "ingest",
    "reports",
    "security",
    "features",
    "classifier",
    "unsupervised",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of an area's `queries` module, keyed by name in definition order."""
    module = import_module(f"loglantern.{area}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
