"""Match each server error in a log stream with the client's retries of the same request."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import IS_SERVER_ERROR, IS_SUCCESS
from tilltrail.functions.times import MINUTE, epoch_seconds, from_epoch
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.sliding import with_sliding_sums
from tilltrail.sources.store import Change, Store, Table
from tilltrail.streaming.settling import Watermark, build_watermark_sink
from tilltrail.streaming.sinks import Sink

RETRY_SECONDS = 5 * MINUTE

_OUTCOME_SCHEMA = "line_id bigint, ip string, resource string, second bigint, retries bigint, recovered boolean"

FINALIZED_ERRORS = Table("settled_errors", _OUTCOME_SCHEMA)
OPEN_ERRORS = Table("open_errors", _OUTCOME_SCHEMA)
# Each server error has its own row and line_id. Other hits are aggregated by request key and second.
_RECENT_HITS = Table(
    "recent_hits",
    "ip string, method string, resource string, second bigint, line_id bigint, hits bigint, successes bigint",
)
_REQUEST_KEYS = ["ip", "method", "resource"]


def retry_sinks(
    lines: DataFrame, store: Store, disorder_seconds: int = 0
) -> list[Sink]:
    """Keep each error's outcome in ``OPEN_ERRORS`` while retries can arrive, then append it to ``FINALIZED_ERRORS``.

    Retries are counted with sliding sums, because joining errors to retries would be quadratic during a retry storm.
    """
    return [
        build_watermark_sink(lines, store, "retries", _process_batch, disorder_seconds)
    ]


def stored_outcomes(store: Store) -> DataFrame:
    """Return every stored server error with its retry count and whether any retry succeeded."""
    outcomes = store.read(FINALIZED_ERRORS).union(store.read(OPEN_ERRORS))
    return outcomes.select(
        "line_id",
        "ip",
        "resource",
        *aliased_columns(ts=from_epoch("second")),
        "retries",
        "recovered",
    )


def _process_batch(change: Change, hits: DataFrame, horizon: Watermark) -> None:
    hit_columns = aliased_columns(
        second=epoch_seconds("ts"),
        line_id=f"if({IS_SERVER_ERROR}, line_id, NULL)",
        hits="1L",
        successes=f"bigint({IS_SUCCESS})",
    )
    sum_aggs = aliased_columns(hits="sum(hits)", successes="sum(successes)")
    recent_hits = checkpoint(
        hits.select(*_REQUEST_KEYS, *hit_columns).unionByName(change.read(_RECENT_HITS))
    )
    errors = checkpoint(
        recent_hits.filter("line_id IS NOT NULL").select(
            *_REQUEST_KEYS, "second", "line_id"
        )
    )

    matched_hits = join_lookup(
        recent_hits,
        errors.select(*_REQUEST_KEYS).distinct(),
        _REQUEST_KEYS,
        "left_semi",
    )
    hits_per_second = matched_hits.groupBy(*_REQUEST_KEYS, "second").agg(
        *sum_aggs, *aliased_columns(errors="count(line_id)")
    )
    retry_counts = with_sliding_sums(
        hits_per_second,
        _REQUEST_KEYS,
        1,
        RETRY_SECONDS,
        retries="hits",
        recoveries="successes",
    )
    outcomes = join_lookup(
        errors, retry_counts.filter("errors > 0"), [*_REQUEST_KEYS, "second"]
    ).selectExpr("*", "recoveries > 0 AS recovered")

    is_open = f"second + {RETRY_SECONDS} >= {horizon.after}"
    change.drop(OPEN_ERRORS)
    change.route(outcomes, {FINALIZED_ERRORS: f"NOT {is_open}", OPEN_ERRORS: is_open})
    change.replace(
        _RECENT_HITS,
        recent_hits.filter(is_open)
        .groupBy(*_REQUEST_KEYS, "second", "line_id")
        .agg(*sum_aggs),
    )
