"""Registry of the queries that run over a directory of Parquet extracts, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardscreen.analytics import queries as analytics
from cardscreen.learning import queries as learning
from cardscreen.plans import queries as plans
from cardscreen.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, streaming, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "data_dir" in inspect.signature(function).parameters
}
