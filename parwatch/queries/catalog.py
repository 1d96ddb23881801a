"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parwatch.queries import (
    history,
    learning,
    reports,
    responses,
    scores,
    streams,
    warehouse,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that are annotated to return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            responses,
            warehouse,
            scores,
            reports,
            history,
            learning,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
