"""Roll up expired daily partitions of hits into an archive of counts, and drop the detail rows."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.numbers import try_cast_bigint, decimal_sum
from tilltrail.functions.times import to_date
from tilltrail.jobs.ingest import HITS, RowCountError
from tilltrail.sources.store import Store, Table

RETENTION_DAYS = 14

ARCHIVE = Table(
    "status_archive", "log_date date, status int, requests bigint, bytes decimal(38, 0)"
)

logger = logging.getLogger(__name__)


def expire_hits(
    store: Store, today: date, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """Archive partitions dated more than ``retention_days`` before ``today``, leaving other partitions untouched.

    After the written counts are reconciled, one atomic commit adds them and drops the detail rows, so each hit is
    always in exactly one tier. Late-arriving hits for an archived date are archived by the next run.
    Dropped files written by earlier runs remain on disk. Returns the directories that can be deleted to reclaim space.
    """
    cutoff = today - timedelta(days=retention_days)
    expired_partitions = [
        day for day in store.partitions(HITS) if date.fromisoformat(day) < cutoff
    ]
    if not expired_partitions:
        return []
    expired_hits = store.read(HITS, expired_partitions)
    change = store.begin()
    change.append(ARCHIVE, _status_counts(expired_hits))

    (archived_count,) = (
        change.read_added(ARCHIVE).selectExpr("coalesce(sum(requests), 0)").first()
    )
    expected_count = expired_hits.count()
    if archived_count != expected_count:
        raise RowCountError(
            f"The archive holds {archived_count} of {expected_count} expired hits"
        )
    change.drop(HITS, expired_partitions)
    store.commit(change)
    store.discard_own_unused_folders()
    logger.info(
        "Archived %d hits of %d days before %s",
        archived_count,
        len(expired_partitions),
        cutoff,
    )
    return store.unused_folders()


def summarize_tiers(store: Store) -> DataFrame:
    """Aggregate requests and bytes by date, status and storage ``tier`` (``archive`` or ``detail``)."""
    archive_df = store.read(ARCHIVE).selectExpr("*", "'archive' AS tier")
    detail_df = _status_counts(store.read(HITS)).selectExpr("*", "'detail' AS tier")
    aggregations = aliased_columns(
        requests="sum(requests)", bytes=try_cast_bigint("sum(bytes)")
    )
    return (
        archive_df.unionByName(detail_df)
        .groupBy("log_date", "status", "tier")
        .agg(*aggregations)
    )


def _status_counts(hits: DataFrame) -> DataFrame:
    grouped_hits = hits.groupBy(*aliased_columns(log_date=to_date("ts")), "status")
    return grouped_hits.agg(
        *aliased_columns(requests="count(*)", bytes=decimal_sum("response_size"))
    )
