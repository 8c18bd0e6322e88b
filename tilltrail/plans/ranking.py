"""Top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def get_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or ``per`` group, with a 1-based ``position`` column.

    Spark keeps only each task's top ``k`` rows per group before the shuffle, so this scales to large groups.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")
