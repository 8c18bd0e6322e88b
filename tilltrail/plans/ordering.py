"""Window functions that scale to skewed groups.

A standard window sends an entire group to one task. Here, skewed groups are range-partitioned into chunks. The
window runs within each chunk, and one summary row per chunk propagates ranks, sums and values across chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tilltrail.functions.columns import aliased_columns
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.sizing import (
    broadcast_if_small,
    find_skewed_keys,
    get_shuffle_partitions,
)

CHUNK_COLUMN = "_chunk"

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four SQL templates. Create one with the factory functions below."""

    within: str  # evaluated within a chunk; {window} is its partitioning and ordering
    summary: str  # aggregates a chunk; {order} is the sort key
    across: str  # evaluated over the {summary} values of a group's chunks
    combine: str  # combines the {within} and {across} results


def rank() -> WindowMeasure:
    """Return a measure for the 1-based rank within the group, which equals the row number if there are no ties."""
    return WindowMeasure(
        "bigint(rank() OVER ({window}))",
        "count(*)",
        f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "{within} + coalesce({across}, 0)",
    )


def running_sum(column: str) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null column, including the current row."""
    return WindowMeasure(
        f"sum({column}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        f"sum({column})",
        f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "{within} + coalesce({across}, 0)",
    )


def group_sum(column: str) -> WindowMeasure:
    """Return a measure for the sum of a non-null column over the entire group."""
    return WindowMeasure(
        f"sum({column}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        f"sum({column})",
        f"sum({{summary}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        "{across}",
    )


def previous_non_null(expr: str) -> WindowMeasure:
    """Return a measure for the last non-null value of ``expr`` among the preceding rows of the group."""
    return WindowMeasure(
        f"last({expr}, true) OVER ({{window}} {_PRECEDING_FRAME})",
        f"max_by({expr}, if({expr} IS NULL, NULL, struct({{order}})))",
        f"last({{summary}}, true) OVER ({{window}} {_PRECEDING_FRAME})",
        "coalesce({within}, {across})",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows prepared for window functions by :func:`build_ordered_groups`."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame  # groups that fit in a single task
    chunked: DataFrame | None  # skewed groups, with CHUNK_COLUMN

    def measure(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add one column per measure. Chained calls can reference columns added by earlier calls."""
        unchunked_df = self.whole.select(
            "*", *aliased_columns(**self._within(self.keys, measures))
        )
        return replace(
            self,
            whole=unchunked_df,
            chunked=None if self.chunked is None else self._across_chunks(measures),
        )

    def rows(self) -> DataFrame:
        """Return all rows with the measures added so far."""
        return (
            self.whole
            if self.chunked is None
            else self.whole.unionByName(self.chunked.drop(CHUNK_COLUMN))
        )

    def chunks(self) -> DataFrame:
        """Return all rows with ``CHUNK_COLUMN``. Chunks are limited in size and numbered in each group's sort order."""
        unchunked_df = self.whole.withColumn(CHUNK_COLUMN, lit(0))
        return (
            unchunked_df
            if self.chunked is None
            else unchunked_df.unionByName(self.chunked)
        )

    def _within(
        self, keys: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> dict[str, str]:
        return {
            name: measure.within.format(window=_build_window_spec(keys, self.order))
            for name, measure in measures.items()
        }

    def _across_chunks(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        chunk_keys = [*self.keys, CHUNK_COLUMN]
        within_exprs = self._within(chunk_keys, measures)
        summary_exprs = {}
        across_exprs = {}
        combined_exprs = {}
        for name, measure in measures.items():
            carry_col = f"_carried_{name}"
            summary_exprs[carry_col] = measure.summary.format(
                order=", ".join(self.order)
            )
            across_exprs[carry_col] = measure.across.format(
                summary=carry_col, window=_build_window_spec(self.keys, [CHUNK_COLUMN])
            )
            combined_exprs[name] = measure.combine.format(
                within=within_exprs[name], across=carry_col
            )
        carry_df = (
            self.chunked.groupBy(*chunk_keys)
            .agg(*aliased_columns(**summary_exprs))
            .select(*chunk_keys, *aliased_columns(**across_exprs))
        )
        return (
            self.chunked.join(broadcast_if_small(carry_df), chunk_keys)
            .select("*", *aliased_columns(**combined_exprs))
            .drop(*across_exprs)
        )


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group rows by non-null ``keys`` (one group if empty), in ascending order of the ``order_by`` SQL expressions."""
    df = checkpoint(df)
    skewed_keys_df = find_skewed_keys(df, keys)
    if skewed_keys_df is None:
        return OrderedGroups(keys, order_by, df, None)

    unchunked_df = (
        df.join(skewed_keys_df, list(keys), "left_anti") if keys else df.limit(0)
    )
    skewed_df = df.join(skewed_keys_df, list(keys), "left_semi") if keys else df
    partitioned_df = skewed_df.repartitionByRange(
        _compute_chunk_count(skewed_keys_df), *keys, *map(F.expr, order_by)
    )
    # Range boundaries are sampled, so checkpoint to keep them stable across later passes and task retries.
    return OrderedGroups(
        keys,
        order_by,
        unchunked_df,
        checkpoint(partitioned_df.withColumn(CHUNK_COLUMN, spark_partition_id())),
    )


def _compute_chunk_count(skewed_keys_df: DataFrame) -> int:
    """Return the shuffle partition count, clamped to within a factor of ten of the skewed keys' total bucket count."""
    (num_buckets,) = skewed_keys_df.selectExpr("sum(lanes)").first()
    return max(
        num_buckets // 10,
        min(get_shuffle_partitions(skewed_keys_df.sparkSession), num_buckets * 10),
    )


def _build_window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order_by)}"
