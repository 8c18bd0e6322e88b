"""Failure analysis: outages, recovery from server errors, and broken links. All functions take parsed hits."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import IS_SERVER_ERROR, IS_SUCCESS
from tilltrail.functions.times import MINUTE, epoch_seconds, from_epoch, time_bucket
from tilltrail.functions.urls import strip_query
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ordering import build_ordered_groups, previous_non_null, rank
from tilltrail.plans.sizing import broadcast_if_small


def detect_error_incidents(
    hits: DataFrame,
    window_seconds: int = 5 * MINUTE,
    min_hits: int = 5,
    min_error_pct: int = 20,
) -> DataFrame:
    """Detect outages and report each one's affected client count and the path with the most errors.

    An outage is a run of consecutive tumbling windows that each have at least ``min_hits`` hits, of which at least
    ``min_error_pct`` percent are server errors.
    """
    # Keep the client and path only for server errors, so all other hits aggregate to one row per window.
    group_keys = aliased_columns(
        window_no=time_bucket("ts", window_seconds),
        failed_ip=f"if({IS_SERVER_ERROR}, ip, NULL)",
        failed_path=f"if({IS_SERVER_ERROR}, path, NULL)",
    )
    hit_counts = checkpoint(
        hits.groupBy(*group_keys).agg(*aliased_columns(hits="count(*)"))
    )
    error_windows = (
        hit_counts.groupBy("window_no")
        .agg(
            *aliased_columns(
                requests="sum(hits)",
                server_errors="sum(if(failed_ip IS NULL, 0, hits))",
            )
        )
        .filter(
            f"requests >= {min_hits} AND server_errors * 100 >= requests * {min_error_pct}"
        )
    )
    # Gaps and islands: window number minus rank is constant across consecutive error windows.
    ranked_windows = (
        build_ordered_groups(error_windows, [], ["window_no"])
        .measure(place=rank())
        .rows()
    )
    incident_windows = checkpoint(
        ranked_windows.select(
            "window_no", *aliased_columns(incident="window_no - place")
        )
    )
    incident_hits = join_lookup(hit_counts, incident_windows, ["window_no"])

    incident_aggs = aliased_columns(
        incident_start=from_epoch(f"min(window_no) * {window_seconds}"),
        incident_end=from_epoch(f"(max(window_no) + 1) * {window_seconds}"),
        requests="sum(hits)",
        server_errors="sum(if(failed_ip IS NULL, 0, hits))",
        affected_clients="count(DISTINCT failed_ip)",
    )
    top_error_paths = (
        incident_hits.filter("failed_ip IS NOT NULL")
        .groupBy("incident", "failed_path")
        .agg(*aliased_columns(failures="sum(hits)"))
        .groupBy("incident")
        .agg(
            *aliased_columns(
                worst_path="min_by(failed_path, struct(-failures, failed_path))"
            )
        )
    )
    return (
        incident_hits.groupBy("incident")
        .agg(*incident_aggs)
        .join(top_error_paths, "incident", "left")
        .drop("incident")
    )


def error_recovery(hits: DataFrame) -> DataFrame:
    """Match each server error to the client's next successful retry of that request and compute the wait time."""
    request_keys = ["ip", "method", "resource"]
    events = hits.select(
        "line_id", *request_keys, "status", *aliased_columns(second=epoch_seconds("ts"))
    )
    errors = checkpoint(events.filter(IS_SERVER_ERROR).drop("status"))
    # Keep only successes for requests that failed at least once, deduplicated to the first in each second.
    successes = (
        events.filter(IS_SUCCESS)
        .join(
            broadcast_if_small(errors.select(*request_keys).distinct()),
            request_keys,
            "left_semi",
        )
        .groupBy(*request_keys, "second")
        .agg(*aliased_columns(line_id="min(line_id)"))
    )
    outcomes = errors.selectExpr("*", "false AS succeeded").unionByName(
        successes.selectExpr("*", "true AS succeeded")
    )
    # Sort by time descending. Errors sort first within a second, so they match only strictly later successes.
    newest_first = build_ordered_groups(
        outcomes, request_keys, ["-second", "succeeded", "~line_id"]
    )
    matched = newest_first.measure(
        recovery=previous_non_null("if(succeeded, struct(line_id, second), NULL)")
    ).rows()
    output_columns = aliased_columns(
        ts=from_epoch("second"),
        recovery_line_id="recovery.line_id",
        wait_seconds="recovery.second - second",
    )
    return matched.filter("NOT succeeded").select(
        "line_id", "ip", "resource", *output_columns
    )


def find_broken_links(hits: DataFrame) -> DataFrame:
    """Find pages that link to missing paths (404 or 410), and when each path was last served successfully, if ever."""
    is_broken = "status IN (404, 410)"
    # Group 2xx hits under a null referring page, so a single scan covers both broken and successful requests.
    relevant_hits = hits.filter(
        f"({is_broken} AND referrer IS NOT NULL) OR status BETWEEN 200 AND 299"
    ).select(
        "path",
        "ts",
        *aliased_columns(
            referring_page=f"if({is_broken}, {strip_query('referrer')}, NULL)",
            ip=f"if({is_broken}, ip, NULL)",
        ),
    )
    aggs = aliased_columns(
        requests="count(*)",
        clients="count(DISTINCT ip)",
        first_seen="min(ts)",
        last_seen="max(ts)",
    )
    link_stats = checkpoint(relevant_hits.groupBy("path", "referring_page").agg(*aggs))
    last_served = link_stats.filter("referring_page IS NULL").selectExpr(
        "path", "last_seen AS last_served"
    )
    return join_lookup(
        link_stats.filter("referring_page IS NOT NULL"), last_served, ["path"], "left"
    )
