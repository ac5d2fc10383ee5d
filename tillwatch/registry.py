"""Registry of the built-in queries available from the command line."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "fraud",
    "reports",
    "network",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"tillwatch.{package}.queries")
        for name, member in vars(module).items():
            if (
                isfunction(member)
                and member.__module__ == module.__name__
                and name[0] != "_"
            ):
                queries[name] = member
    return queries
