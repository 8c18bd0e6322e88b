"""Build aliased columns from Spark SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword, e.g. ``hits.groupBy("ip").agg(*aliased_columns(requests="count(*)"))``."""
    return [F.expr(f"{expr} AS `{alias}`") for alias, expr in expressions.items()]


def evaluate_once(expr: str, alias: str) -> Column:
    """Alias an expensive expression so it is evaluated only once. Use at most one per ``select``.

    Spark inlines an aliased expression into every downstream filter that references it, but never inlines a generator.
    """
    return F.expr(f"explode(array({expr})) AS `{alias}`")
