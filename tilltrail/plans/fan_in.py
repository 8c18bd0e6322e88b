"""Two-stage aggregation for large partial results.

Every scan task sends its partial result for a key to one reducer. That is cheap for a count, but a 100 kB sketch
from each of a million tasks would overload the reducer, so results are first merged within *task groups*.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns

TASK_GROUP = "_squad"

_NUM_TASK_GROUPS = 1024


def with_task_group(df: DataFrame) -> DataFrame:
    """Add a ``TASK_GROUP`` column derived from each row's Spark partition ID."""
    return df.selectExpr(
        "*", f"pmod(spark_partition_id(), {_NUM_TASK_GROUPS}) AS {TASK_GROUP}"
    )


def aggregate_in_two_stages(
    df: DataFrame,
    keys: Sequence[str],
    partial_aggs: Mapping[str, str],
    merge_aggs: Mapping[str, str],
) -> DataFrame:
    """Apply ``partial_aggs`` per key and task group, then combine the results per key with ``merge_aggs``."""
    return (
        with_task_group(df)
        .groupBy(*keys, TASK_GROUP)
        .agg(*aliased_columns(**partial_aggs))
        .groupBy(*keys)
        .agg(*aliased_columns(**merge_aggs))
    )
