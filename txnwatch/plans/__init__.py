"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A plan runs an operator or job with default settings on the tables in ``txnwatch.sources.tables``.
Plans never modify the data directory: those that write use a new directory under
``spark.checkpoint.dir`` and return the output read back from it.

Each module has a companion ``<module>_sql`` with the equivalent queries in plain DuckDB SQL.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    "ingest",
    "detection",
    "reporting",
    "upkeep",
    "streams",
    "evaluation",
    "networks",
    "estimates",
)


def build_catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in PLAN_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
