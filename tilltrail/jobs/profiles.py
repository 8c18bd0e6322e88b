"""Incrementally maintain a profile for each client IP address from batches of log lines.

A batch contains a small fraction of a site's clients, spread evenly over any partitioning, so upserting into a
single table would rewrite all of it each time. Because profiles from different periods merge exactly, batches are
instead upserted into a small table of recent activity, which is periodically compacted into the large one.
"""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import IS_ERROR
from tilltrail.operators.logs.parsing import parse_hits
from tilltrail.sources.store import Change, Store, Table

BATCHES_PER_COMPACTION = 24

# Store the last resource and user with their sort key (ts, line_id) so late-arriving older hits cannot overwrite them.
_TIMESTAMPED_TEXT_TYPE = "struct<ts: timestamp_ntz, line_id: bigint, text: string>"
_SCHEMA = (
    "ip string, first_seen timestamp_ntz, requests bigint, errors bigint, "
    f"last_hit {_TIMESTAMPED_TEXT_TYPE}, last_signed_in {_TIMESTAMPED_TEXT_TYPE}"
)
_RECENT_PROFILES = Table("recent_profiles", _SCHEMA)
_COMPACTED_PROFILES = Table("earlier_profiles", _SCHEMA)


def upsert_client_profiles(
    change: Change, lines: DataFrame, batches_per_fold: int = BATCHES_PER_COMPACTION
) -> None:
    """Upsert client profiles from a batch of log lines, compacting every ``batches_per_fold`` batches."""
    profile_columns = aliased_columns(
        first_seen="ts",
        requests="1L",
        errors=f"bigint({IS_ERROR})",
        last_hit="struct(ts, line_id, resource AS text)",
        last_signed_in="if(user_name IS NULL, NULL, struct(ts, line_id, user_name AS text))",
    )
    change.merge(
        _RECENT_PROFILES,
        parse_hits(lines).select("ip", *profile_columns),
        _aggregate_profiles,
    )

    change.notes["profile_batches"] = change.notes.get("profile_batches", 0) + 1
    if change.notes["profile_batches"] % batches_per_fold == 0:
        change.merge(
            _COMPACTED_PROFILES, change.read(_RECENT_PROFILES), _aggregate_profiles
        )
        change.drop(_RECENT_PROFILES)


def client_profiles(store: Store) -> DataFrame:
    """Return each client's first and last seen times, request and error counts, and last resource and user."""
    return _aggregate_profiles(
        store.read(_COMPACTED_PROFILES).union(store.read(_RECENT_PROFILES))
    ).selectExpr(
        "ip",
        "first_seen",
        "last_hit.ts AS last_seen",
        "requests",
        "errors",
        "last_hit.text AS last_resource",
        "last_signed_in.text AS last_user",
    )


def _aggregate_profiles(profiles: DataFrame) -> DataFrame:
    aggregations = aliased_columns(
        first_seen="min(first_seen)",
        requests="sum(requests)",
        errors="sum(errors)",
        last_hit="max(last_hit)",
        last_signed_in="max(last_signed_in)",
    )
    return profiles.groupBy("ip").agg(*aggregations)
