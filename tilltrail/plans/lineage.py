"""Lineage truncation that survives executor loss and collects size statistics in the same pass."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from tilltrail.functions.columns import aliased_columns
from tilltrail.sources.folders import scratch_folder, ensure_shared_folder

CheckpointFn = Callable[[DataFrame], DataFrame]

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)
_FIELD_BYTES = 16


@dataclass(frozen=True)
class SizeStats:
    """The exact row count of a DataFrame and its estimated in-memory size in bytes."""

    rows: int
    bytes: int


# DataFrames already materialised on disk, mapped to their size (None until computed).
_checkpoint_sizes: WeakKeyDictionary[DataFrame, SizeStats | None] = WeakKeyDictionary()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that consumers do not recompute it."""
    if df in _checkpoint_sizes:
        return df
    ensure_shared_folder(df.sparkSession)
    # The metrics are read by name: in Spark 4.1 an Observation object leaves the session unserialisable, which
    # breaks MLlib models for the rest of the application.
    observation_name = uuid.uuid4().hex
    observed_df = df.observe(
        observation_name, *aliased_columns(**_build_size_aggregations(df))
    )
    checkpointed_df = observed_df.checkpoint()
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    _checkpoint_sizes[checkpointed_df] = SizeStats(
        metrics.getLong(0), metrics.getLong(1)
    )
    return checkpointed_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like :func:`checkpoint`, backed by temporary Parquet tables that are deleted on exit.

    Use this in iterative algorithms: a checkpoint inherits Spark's size estimate, which compounds with each
    iteration, whereas a Parquet table gives the planner its actual size.
    """
    with scratch_folder(spark, "steps") as folder:

        def materialise(df: DataFrame) -> DataFrame:
            path = f"{folder.path}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            materialised_df = spark.read.schema(df.schema).parquet(path)
            _checkpoint_sizes[materialised_df] = None
            return materialised_df

        yield materialise


def get_size(df: DataFrame) -> SizeStats:
    """Return a DataFrame's size statistics. They are cached for checkpoints; other DataFrames require a scan."""
    size = _checkpoint_sizes.get(df) or SizeStats(
        *df.agg(*aliased_columns(**_build_size_aggregations(df))).first()
    )
    if df in _checkpoint_sizes:
        _checkpoint_sizes[df] = size
    return size


def _build_size_aggregations(df: DataFrame) -> dict[str, str]:
    size_exprs = [str(_FIELD_BYTES * len(df.columns))] + [
        f"coalesce(octet_length(string(`{column.name}`)), 0)"
        for column in df.schema
        if not isinstance(column.dataType, _FIXED_WIDTH_TYPES)
    ]
    return {"rows": "count(*)", "bytes": f"coalesce(sum({' + '.join(size_exprs)}), 0)"}
