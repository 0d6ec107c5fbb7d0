"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemill.plans import (
    activity,
    evaluation,
    features,
    ingestion,
    preparation,
    recommending,
    serving,
    training,
)

MODULES = (
    ingestion,
    preparation,
    training,
    evaluation,
    recommending,
    features,
    activity,
    serving,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
