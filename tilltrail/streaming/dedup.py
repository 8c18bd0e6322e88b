"""Load an at-least-once log stream into a deduplicated requests table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import TOTAL_BYTES
from tilltrail.operators.logs.parsing import (
    REQUEST_FIELDS,
    parse_log_date,
    parse_requests,
)
from tilltrail.plans.joins import filter_new_rows
from tilltrail.plans.lineage import checkpoint
from tilltrail.sources.store import Change, Store, Table
from tilltrail.streaming.sinks import Sink, build_store_sink

REQUESTS = Table(
    "requests",
    "file_id bigint, line_no bigint, line_hash bigint, "
    "ip string, date_time string, method string, resource string, status int, response_size bigint",
    partition_by=parse_log_date("date_time"),
    cluster_by=("file_id", "line_no"),
)

# The hash only needs to distinguish the few lines that share a file ID and line number.
_DEDUP_KEYS = ["file_id", "line_no", "line_hash"]


def dedup_sinks(lines: DataFrame, store: Store) -> list[Sink]:
    """Run :func:`append_unseen_requests` on each batch of log lines."""
    return [
        build_store_sink(
            lines.select("file_id", "line_no", "line"),
            store,
            "dedup",
            append_unseen_requests,
        )
    ]


def append_unseen_requests(change: Change, lines: DataFrame) -> None:
    """Append new requests to ``REQUESTS``, deduplicating on file ID, line number and line hash.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. The batch is deduplicated
    against the target table instead. A duplicate has the same date as its original, so the scan is pruned to the
    batch's date partitions and file ID range.
    """
    requests = parse_requests(lines).select(
        "file_id",
        "line_no",
        *aliased_columns(line_hash="xxhash64(line)"),
        *REQUEST_FIELDS
    )
    incoming_df = checkpoint(requests.distinct())
    min_file_id, max_file_id = incoming_df.selectExpr(
        "min(file_id)", "max(file_id)"
    ).first()
    existing_df = change.read(REQUESTS, REQUESTS.partitions_of(incoming_df)).filter(
        col("file_id").between(min_file_id, max_file_id)
    )
    change.append(
        REQUESTS, filter_new_rows(incoming_df, existing_df, _DEDUP_KEYS), rebalance=True
    )


def count_stored_requests(store: Store) -> DataFrame:
    """Return the stored request count and total bytes per file and status."""
    return (
        store.read(REQUESTS)
        .groupBy("file_id", "status")
        .agg(*aliased_columns(requests="count(*)", bytes=TOTAL_BYTES))
    )
