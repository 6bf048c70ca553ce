"""Catalog of built-in queries by name. Each takes a SparkSession and a Parquet data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "sources",
    "analyses",
    "reporting",
    "quality",
    "streaming",
    "models",
)


def discover_queries(*packages: str) -> dict[str, Query]:
    modules = [
        import_module(f"brickledger.{package}.queries")
        for package in packages or QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
