"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    archive,
    customers,
    ingestion,
    live,
    monitoring,
    predictions,
    processing,
    profiles,
    sales,
    upkeep,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    processing,
    live,
    windows,
    customers,
    profiles,
    monitoring,
    archive,
    upkeep,
    sales,
    predictions,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in MODULES, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
