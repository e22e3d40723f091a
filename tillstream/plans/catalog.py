"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    analytics,
    audits,
    ingest,
    messages,
    offline_models,
    online_models,
    processing,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    messages,
    processing,
    streams,
    serving,
    audits,
    online_models,
    offline_models,
    analytics,
)


def named_queries() -> dict[str, Query]:
    """Return the query modules' public functions with signature ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
