"""Predefined reports over an archive, a folder of Parquet input tables.

Each report is a function that takes a SparkSession and the archive folder. All other parameters
are optional. Output is written to a new scratch folder under the session's shared folder, never to
the archive.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "summaries",
    "vintages",
    "acquisition",
    "loading",
    "market",
    "models",
    "conversions",
)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
