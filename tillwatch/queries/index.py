"""Discover the built-in queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import (
    audits,
    dimensions,
    estimates,
    fraud,
    history,
    investigation,
    load_steps,
    loads,
    maintenance,
    publishing,
    report_steps,
    streams,
)

_MODULES = (
    audits,
    dimensions,
    estimates,
    fraud,
    history,
    investigation,
    load_steps,
    loads,
    maintenance,
    publishing,
    report_steps,
    streams,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Map names to the public query functions whose signatures start with ``(spark, sf_dir)``."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }
