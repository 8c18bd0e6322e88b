"""Read and write text files as DataFrames with a single ``line`` column."""

from pyspark.sql import DataFrame, SparkSession

from tilltrail.functions.columns import aliased_columns
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ordering import build_ordered_groups, running_sum
from tilltrail.plans.sizing import broadcast_if_small

_FILE_SPLIT_KEYS = ["file_path", "file_block_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, directory or glob. Lines end in LF, CR or CRLF; the final line terminator is optional."""
    return spark.read.text(path).selectExpr("value AS line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding the ``line_id`` that visit analyses use to order hits within a second.

    IDs are sequential from 1 across files in filename order, regardless of input splits. This requires a second scan.
    """
    lines = spark.read.text(path).selectExpr(
        "value AS line",
        *(f"_metadata.{key}" for key in _FILE_SPLIT_KEYS),
        "monotonically_increasing_id() AS place",
    )
    split_stats = checkpoint(
        lines.groupBy(*_FILE_SPLIT_KEYS).agg(
            *aliased_columns(lines="count(*)", last_place="max(place)")
        )
    )
    split_offsets = (
        build_ordered_groups(split_stats, [], _FILE_SPLIT_KEYS)
        .measure(last_id=running_sum("lines"))
        .rows()
    )
    return lines.join(broadcast_if_small(split_offsets), _FILE_SPLIT_KEYS).selectExpr(
        "last_id - last_place + place AS line_id", "line"
    )


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write a column's non-null values, unchanged, to a new directory.

    If ``df`` is sorted, reading the output files in filename order preserves the sort order.
    """
    df.select(column).dropna().write.text(path)
