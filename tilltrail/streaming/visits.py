"""Sessionize a log stream into visits. A new hit can extend an existing visit or merge two visits."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import ERROR_COUNT
from tilltrail.functions.numbers import try_cast_bigint, decimal_sum
from tilltrail.functions.times import from_epoch
from tilltrail.operators.logs.visits import (
    SPAN_AGGS,
    VISIT_GAP_SECONDS,
    assign_time_slots,
    with_visit_start,
)
from tilltrail.sources.store import Change, Store, Table
from tilltrail.streaming.settling import Watermark, build_watermark_sink
from tilltrail.streaming.sinks import Sink

_SCHEMA = "ip string, first_second bigint, last_second bigint, requests bigint, errors bigint, bytes decimal(38, 0)"

FINALIZED_VISITS = Table("finished_visits", _SCHEMA)
OPEN_VISITS = Table("open_visits", _SCHEMA)


def visit_sinks(
    lines: DataFrame, store: Store, disorder_seconds: int = 0
) -> list[Sink]:
    """Append visits to ``FINALIZED_VISITS`` once no hit can extend them, and keep the rest in ``OPEN_VISITS``."""
    return [
        build_watermark_sink(lines, store, "visits", _process_batch, disorder_seconds)
    ]


def stored_visits(store: Store) -> DataFrame:
    """Return all finalized and open visits."""
    time_columns = aliased_columns(
        visit_start=from_epoch("first_second"), visit_end=from_epoch("last_second")
    )
    visits = store.read(FINALIZED_VISITS).union(store.read(OPEN_VISITS))
    return visits.select(
        "ip",
        *time_columns,
        "requests",
        "errors",
        *aliased_columns(bytes=try_cast_bigint("bytes")),
    )


def _process_batch(change: Change, hits: DataFrame, horizon: Watermark) -> None:
    slot_totals = (
        assign_time_slots(hits, status="status", response_size="response_size")
        .groupBy("ip", "slot")
        .agg(
            *aliased_columns(
                **SPAN_AGGS,
                requests="count(*)",
                errors=ERROR_COUNT,
                bytes=decimal_sum("response_size"),
            )
        )
        .drop("slot")
    )
    visit_aggs = aliased_columns(
        first_second="min(first_second)",
        last_second="max(last_second)",
        requests="sum(requests)",
        errors="sum(errors)",
        bytes="sum(bytes)",
    )
    visits = (
        with_visit_start(slot_totals.unionByName(change.read(OPEN_VISITS)))
        .groupBy("ip", "start_second")
        .agg(*visit_aggs)
    )
    is_finalized = f"last_second + {VISIT_GAP_SECONDS} < {horizon.after}"
    change.drop(OPEN_VISITS)
    change.route(
        visits, {FINALIZED_VISITS: is_finalized, OPEN_VISITS: f"NOT {is_finalized}"}
    )
