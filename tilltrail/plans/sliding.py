"""Sums over a sliding time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.times import HOUR

_BLOCK_SECONDS = 6 * HOUR


def with_sliding_sums(
    per_second_df: DataFrame,
    keys: Sequence[str],
    start_offset: int,
    end_offset: int,
    **sums: str,
) -> DataFrame:
    """Add per-key column sums over the window from ``second + start_offset`` to ``second + end_offset``, inclusive.

    The input must have one row per key and ``second``. Rows are partitioned into time blocks, each with a copy of
    the neighbouring rows that its windows overlap, so a task holds at most a few hours of data per key.
    """
    first_block, last_block = (
        f"floor((second - {bound}) / {_BLOCK_SECONDS})"
        for bound in (max(end_offset, 0), min(start_offset, 0))
    )
    replicated_df = per_second_df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS _block"
    )

    # Subtract cumulative sums: Spark updates a growing frame in constant time, but recomputes a sliding frame per row.
    def build_cumulative_sum(column: str, offset: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        return f"coalesce(sum({column}) OVER (PARTITION BY {', '.join(keys)}, _block ORDER BY second {frame}), 0)"

    sum_exprs = {
        name: f"{build_cumulative_sum(column, end_offset)} - {build_cumulative_sum(column, start_offset - 1)}"
        for name, column in sums.items()
    }
    return (
        replicated_df.select("*", *aliased_columns(**sum_exprs))
        .filter(f"_block = floor(second / {_BLOCK_SECONDS})")
        .drop("_block")
    )
