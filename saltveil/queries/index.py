"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from saltveil.queries import (
    catalog_audits,
    data_audits,
    loading,
    masking,
    models,
    publishing,
    reports,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            loading,
            masking,
            publishing,
            reports,
            data_audits,
            catalog_audits,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
