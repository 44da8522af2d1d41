"""Catalog of the named queries from all packages, used by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_PACKAGES = (
    "streaming",
    "plans",
    "cleaning",
    "funnel",
    "behaviour",
    "fraud",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name.

    Each function takes a SparkSession and a data directory.
    """
    modules = [
        import_module(f"tillwatch.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
