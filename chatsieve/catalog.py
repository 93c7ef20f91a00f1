"""Query registry. Each query takes a SparkSession and a table directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatsieve.learning import queries as learning
from chatsieve.operators import queries as operators
from chatsieve.plans import queries as plans
from chatsieve.reports import queries as reports
from chatsieve.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: func
    for module in (operators, plans, streaming, reports, learning)
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}
