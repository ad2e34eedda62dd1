"""Discover the built-in queries by name.

A query is a public function in ``QUERY_MODULES`` that takes a SparkSession and a dataset directory.
Functions whose names end in ``_of`` are excluded because they only prepare input for other queries.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "wattloom.models.queries",
    "wattloom.plans.queries",
    "wattloom.plans.drills",
    "wattloom.quality.queries",
    "wattloom.analytics.queries",
    "wattloom.learning.queries",
    "wattloom.streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return all built-in queries keyed by name, in module and definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member) and member.__module__ == module
        if not name.startswith("_") and not name.endswith("_of")
    }
