"""Size and skew checks on intermediate results, so that plans are based on runtime statistics.

The statistics affect only how work is distributed, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tilltrail.functions.columns import aliased_columns
from tilltrail.plans.lineage import checkpoint, get_size

MAX_GROUP_ROWS = "spark.tilltrail.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.tilltrail.maxBroadcastBytes"

_DEFAULTS = {MAX_GROUP_ROWS: 100_000, MAX_BROADCAST_BYTES: 32 * 1024 * 1024}
_SAMPLES_PER_FULL_GROUP = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(checkpointed_df: DataFrame) -> int:
    """Estimate how many partitions a checkpoint needs, capped at the number of shuffle partitions."""
    spark = checkpointed_df.sparkSession
    return min(
        get_shuffle_partitions(spark),
        get_size(checkpointed_df).rows // _get_limit(spark, MAX_GROUP_ROWS) + 2,
    )


def fits_broadcast(checkpointed_df: DataFrame) -> bool:
    """Return whether a checkpoint is small enough to broadcast."""
    return get_size(checkpointed_df).bytes <= _get_limit(
        checkpointed_df.sparkSession, MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if its measured size is within the limit."""
    df = checkpoint(df)
    return broadcast(df) if fits_broadcast(df) else df


def find_skewed_keys(
    checkpointed_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the keys with too many rows for one task and their bucket counts (``lanes``), or None if there are none.

    Group sizes are estimated from a small sample.
    """
    max_group_rows = _get_limit(checkpointed_df.sparkSession, MAX_GROUP_ROWS)
    if get_size(checkpointed_df).rows <= max_group_rows:
        return None
    samples_per_bucket = min(max_group_rows, _SAMPLES_PER_FULL_GROUP)
    bucket_counts_df = (
        checkpointed_df.sample(samples_per_bucket / max_group_rows, seed=0)
        .groupBy(*keys)
        .agg(*aliased_columns(lanes=f"ceil(count(*) / {samples_per_bucket})"))
    )
    skewed_keys_df = checkpoint(bucket_counts_df.filter("lanes > 1"))
    return broadcast_if_small(skewed_keys_df) if get_size(skewed_keys_df).rows else None


def _get_limit(spark: SparkSession, conf_key: str) -> int:
    return int(spark.conf.get(conf_key, str(_DEFAULTS[conf_key])))
