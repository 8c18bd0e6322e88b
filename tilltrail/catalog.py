"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilltrail.jobs import queries as job_queries
from tilltrail.models import queries as model_queries
from tilltrail.operators.logs import queries as log_queries
from tilltrail.operators.sales import queries as sales_queries
from tilltrail.streaming import queries as stream_queries

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        sales_queries,
        log_queries,
        job_queries,
        stream_queries,
        model_queries,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith(("_", "load_"))
}
