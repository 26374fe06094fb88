"""Query registry for tools that look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from floorpulse.plans import (
    bridging,
    data_quality,
    decoding,
    live,
    log_health,
    metrics,
    operations,
    predictions,
    processing,
    reliability,
    sensors,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    processing,
    bridging,
    decoding,
    metrics,
    log_health,
    data_quality,
    operations,
    reliability,
    sensors,
    live,
    predictions,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
