"""Registry of built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

_MODULES = (
    "reports.queries",
    "reports.steps",
    "plans.queries",
    "history.queries",
    "streaming.queries",
    "graph.queries",
    "sketches.queries",
    "learning.queries",
)


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return collect_queries(*(import_module(f"revscope.{name}") for name in _MODULES))
