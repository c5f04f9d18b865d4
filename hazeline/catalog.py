"""Query discovery. A query is a public function ``(spark, data_dir)`` in a package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "streaming",
    "plans",
    "warehouse",
    "dashboard",
    "alerts",
    "quality",
    "reports",
    "geo",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name, in ``PACKAGES`` order."""
    modules = (import_module(f"hazeline.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
