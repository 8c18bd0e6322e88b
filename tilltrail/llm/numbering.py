"""Skew-resistant row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from tilltrail.plans.lineage import checkpoint, get_size

_MIN_SALT_BUCKETS = 256
_ROWS_PER_SALT_BUCKET = 1_000_000


def add_group_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers within each non-null ``group_col``, in an order determined by ``key_cols``.

    Every group is salted into enough buckets to keep each one small, even if a single group holds all rows. Rows are
    numbered within their bucket and offset by the total size of the preceding buckets.
    """
    df = checkpoint(df)
    num_buckets = max(_MIN_SALT_BUCKETS, get_size(df).rows // _ROWS_PER_SALT_BUCKET)
    salted_df = df.withColumn("_lane", pmod(xxhash64(*key_cols), lit(num_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_lane")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy(group_col, "_lane")
        .count()
        .select(group_col, "_lane", bucket_offset.alias("_before"))
    )
    row_in_bucket = (
        row_number().over(Window.partitionBy(group_col, "_lane").orderBy(*key_cols)) - 1
    )
    return salted_df.join(offsets_df, [group_col, "_lane"]).select(
        *df.columns, (col("_before") + row_in_bucket).alias(output_col)
    )
