"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    bars,
    features,
    forecasts,
    indicators,
    ingest,
    quality,
    research,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            bars,
            indicators,
            features,
            streams,
            quality,
            research,
            forecasts,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
