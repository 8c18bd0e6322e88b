"""Shared watermark handling for streams whose results depend on event-time order.

Hits that arrive more than an hour after their event time are dropped. Once all lines up to a given arrival time have
been read, no more hits are expected before the *watermark*, one hour earlier. Results that only such hits could change
are finalized and appended to a table once. The rest are open: they are also stored, but overwritten by each batch.
Their union is the current result, so no flush is needed at the end of the input.

Files that are delivered but not yet read hold back the watermark, so results do not depend on batch size.

State is kept in tables because Spark's keyed state would route all hits of a high-volume client through one task.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.times import epoch_seconds
from tilltrail.operators.logs.audits import IS_LATE, LATE_AFTER_SECONDS
from tilltrail.operators.logs.parsing import parse_hits
from tilltrail.sources.store import Change, Store, Table
from tilltrail.streaming.backlog import FILE_COLUMNS, Backlog
from tilltrail.streaming.sinks import Sink, build_store_sink

# On-time hits whose file was delivered after their results were finalized. They are excluded from all results.
LATE_ARRIVALS = Table(
    "stragglers", "line_id bigint, arrived_at timestamp_ntz, line string"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Watermark:
    """The earliest event time still accepted, in epoch seconds, ``before`` and ``after`` a batch."""

    before: int
    after: int


def build_watermark_sink(
    lines: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Change, DataFrame, Watermark], None],
    disorder_seconds: int = 0,
) -> Sink:
    """Build a sink that advances the watermark and calls ``process_batch`` with each batch's on-time hits.

    ``disorder_seconds`` is how far arrival times in a new delivery may lag behind those in earlier deliveries.
    It delays finalization by the same amount.
    """
    watermark_key = f"{name}_horizon"
    backlog = Backlog.of(lines)

    def process_with_watermark(change: Change, batch_df: DataFrame) -> None:
        min_arrival, max_arrival = batch_df.selectExpr(
            epoch_seconds("min(arrived_at)"), epoch_seconds("max(arrived_at)")
        ).first()
        if min_arrival is None:
            return
        earliest_pending = backlog.earliest_arrival_after(batch_df) if backlog else None
        complete_until = (
            max_arrival
            if earliest_pending is None
            else min(max_arrival, earliest_pending)
        )
        previous_watermark = change.notes.get(
            watermark_key,
            min(min_arrival, complete_until) - LATE_AFTER_SECONDS - disorder_seconds,
        )
        new_watermark = change.notes[watermark_key] = max(
            previous_watermark, complete_until - LATE_AFTER_SECONDS - disorder_seconds
        )
        hits = parse_hits(batch_df).filter(f"NOT {IS_LATE}")
        if min_arrival - LATE_AFTER_SECONDS < previous_watermark:
            change.append(
                LATE_ARRIVALS,
                hits.filter(f"{epoch_seconds('ts')} < {previous_watermark}"),
            )
            if late_count := change.read_added(LATE_ARRIVALS).count():
                logger.warning(
                    "%d hits came after their %s were settled; they are stored as stragglers",
                    late_count,
                    name,
                )
            hits = hits.filter(f"{epoch_seconds('ts')} >= {previous_watermark}")
        process_batch(change, hits, Watermark(previous_watermark, new_watermark))

    file_columns = aliased_columns(**FILE_COLUMNS) if backlog else []
    return build_store_sink(
        lines.select("line_id", "arrived_at", "line", *file_columns),
        store,
        name,
        process_with_watermark,
    )
