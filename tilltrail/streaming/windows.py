"""Compute the error percentage over sliding event-time windows."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import ERROR_COUNT
from tilltrail.functions.numbers import percentage
from tilltrail.functions.times import MINUTE, from_epoch, time_bucket
from tilltrail.operators.logs.audits import IS_LATE
from tilltrail.operators.logs.parsing import parse_hits
from tilltrail.plans.lineage import checkpoint
from tilltrail.sources.store import Change, Store, Table
from tilltrail.streaming.sinks import Sink, build_store_sink

WINDOW_SECONDS = 10 * MINUTE
SLIDE_SECONDS = 5 * MINUTE

LATE_HITS = Table("late_hits", "line_id bigint, arrived_at timestamp_ntz, line string")
_WINDOW_COUNTS = Table(
    "error_windows",
    "window_start timestamp_ntz, window_end timestamp_ntz, requests bigint, errors bigint",
    partition_by="trunc(window_start, 'month')",
)


def error_window_sinks(lines: DataFrame, store: Store) -> list[Sink]:
    """Merge each batch's on-time hits into the stored window counts, and append late hits to ``LATE_HITS``.

    Counts are additive, so no watermark or state eviction is needed and batches can arrive in any order.
    """
    return [
        build_store_sink(
            lines.select(*LATE_HITS.types), store, "error_windows", _merge_window_counts
        )
    ]


def error_windows(store: Store) -> DataFrame:
    """Return the request count, error count and error percentage of every window, including open windows."""
    return store.read(_WINDOW_COUNTS).select(
        "*", *aliased_columns(error_pct=percentage("errors", "requests"))
    )


def _merge_window_counts(change: Change, lines: DataFrame) -> None:
    # Feed both tables in one pass: pre-aggregate on-time hits per slide interval and keep one row per late hit.
    late_hit_expr = f"if({IS_LATE}, struct(line_id, arrived_at, line), NULL)"
    group_keys = aliased_columns(
        slide=time_bucket("ts", SLIDE_SECONDS), late=late_hit_expr
    )
    slide_counts = checkpoint(
        parse_hits(lines)
        .groupBy(*group_keys)
        .agg(*aliased_columns(requests="count(*)", errors=ERROR_COUNT))
    )
    change.append(LATE_HITS, slide_counts.filter("late IS NOT NULL").select("late.*"))

    window_index_expr = f"explode(sequence(slide - {WINDOW_SECONDS // SLIDE_SECONDS - 1}, slide)) AS opening"
    start_expr = f"opening * {SLIDE_SECONDS}"
    window_bounds = aliased_columns(
        window_start=from_epoch(start_expr),
        window_end=from_epoch(f"{start_expr} + {WINDOW_SECONDS}"),
    )
    window_counts = (
        slide_counts.filter("late IS NULL")
        .selectExpr("*", window_index_expr)
        .select(*window_bounds, "requests", "errors")
    )
    sum_aggs = aliased_columns(requests="sum(requests)", errors="sum(errors)")
    change.merge(
        _WINDOW_COUNTS,
        window_counts,
        lambda df: df.groupBy("window_start", "window_end").agg(*sum_aggs),
    )
