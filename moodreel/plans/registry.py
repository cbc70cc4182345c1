"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodreel.plans import (
    archive,
    catalog,
    characters,
    feed,
    mining,
    sentiment,
    subtitles,
    training_logs,
)

_QUERY_MODULES = (
    feed,
    archive,
    sentiment,
    catalog,
    subtitles,
    mining,
    characters,
    training_logs,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _QUERY_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
