"""Registry of built-in queries by name. Each takes a session and a directory of input tables and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weightbook.analytics import queries as analytics
from weightbook.audits import queries as audits
from weightbook.models import queries as models
from weightbook.operators import queries as operators
from weightbook.plans import queries as plans
from weightbook.sources import queries as sources
from weightbook.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, operators, plans, audits, analytics, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
