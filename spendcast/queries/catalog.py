"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendcast.queries import (
    audits,
    experiments,
    exports,
    forecasts,
    incremental,
    labels,
    profiles,
    runs,
    sequences,
    snapshots,
    traits,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    exports,
    audits,
    labels,
    sequences,
    profiles,
    snapshots,
    traits,
    forecasts,
    experiments,
    runs,
    incremental,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
