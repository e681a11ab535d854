"""Discover the predefined queries for lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from attemptlake import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        registry |= {
            name: member for name, member in members if _is_query(member, module.name)
        }
    return registry


def _is_query(function: Callable, module_name: str) -> bool:
    signature = inspect.signature(function)
    return (
        function.__module__ == module_name
        and not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
