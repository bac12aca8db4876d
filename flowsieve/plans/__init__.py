"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write data use a fresh workspace under ``spark.checkpoint.dir`` and never modify
their input. Queries expressible in plain SQL have a matching ``*_SQL`` constant in DuckDB's
dialect, and the tests verify that both return the same result.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "captures",
    "messages",
    "stores",
    "rollups",
    "dashboards",
    "alerts",
    "evaluation",
    "features",
    "models",
    "streams",
)


def catalog() -> dict[str, Query]:
    """Return all queries keyed by name: the public functions of the modules in ``QUERY_MODULES``."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
