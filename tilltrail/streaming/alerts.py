"""Alert on per-client error bursts, suppressing further alerts for that client during a cooldown period."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import IS_ERROR
from tilltrail.functions.times import HOUR, MINUTE, epoch_seconds, from_epoch
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ordering import CHUNK_COLUMN, build_ordered_groups
from tilltrail.plans.sizing import broadcast_if_small
from tilltrail.plans.sliding import with_sliding_sums
from tilltrail.sources.store import Change, Store, Table
from tilltrail.streaming.settling import Watermark, build_watermark_sink
from tilltrail.streaming.sinks import Sink

BURST_ERRORS = 10
BURST_SECONDS = 5 * MINUTE
COOLDOWN_SECONDS = HOUR

_SCHEMA = "ip string, second bigint, errors bigint"

FINALIZED_ALERTS = Table("settled_alerts", _SCHEMA)
OPEN_ALERTS = Table("open_alerts", _SCHEMA)
_COOLDOWN_ALERTS = Table("silencing_alerts", _SCHEMA)
_RECENT_ERRORS = Table("recent_errors", _SCHEMA)


def alert_sinks(
    lines: DataFrame, store: Store, disorder_seconds: int = 0
) -> list[Sink]:
    """Write alerts to ``OPEN_ALERTS`` immediately and move them to ``FINALIZED_ALERTS`` once the watermark passes."""
    return [
        build_watermark_sink(lines, store, "alerts", _process_batch, disorder_seconds)
    ]


def stored_alerts(store: Store) -> DataFrame:
    """Return all finalized and open alerts, each with the error count of its burst."""
    alerts = store.read(FINALIZED_ALERTS).union(store.read(OPEN_ALERTS))
    return alerts.select(
        "ip", *aliased_columns(alert_ts=from_epoch("second")), "errors"
    )


def _process_batch(change: Change, hits: DataFrame, horizon: Watermark) -> None:
    errors = hits.filter(IS_ERROR).select(
        "ip", *aliased_columns(second=epoch_seconds("ts"), errors="1L")
    )
    errors_per_second = checkpoint(
        errors.unionByName(change.read(_RECENT_ERRORS))
        .groupBy("ip", "second")
        .agg(*aliased_columns(errors="sum(errors)"))
    )
    bursts = (
        with_sliding_sums(
            errors_per_second, ["ip"], 1 - BURST_SECONDS, 0, burst="errors"
        )
        .filter(f"burst >= {BURST_ERRORS} AND second >= {horizon.before}")
        .selectExpr("ip", "second", "burst AS errors")
    )
    # A finalized alert that is still in cooldown precedes all of these bursts, so it is selected again.
    alerts = _apply_cooldown(bursts.unionByName(change.read(_COOLDOWN_ALERTS)))
    conditions = {
        FINALIZED_ALERTS: f"second >= {horizon.before} AND second < {horizon.after}",
        OPEN_ALERTS: f"second >= {horizon.after}",
        _COOLDOWN_ALERTS: f"second < {horizon.after} AND second + {COOLDOWN_SECONDS} > {horizon.after}",
    }
    change.drop(OPEN_ALERTS)
    change.drop(_COOLDOWN_ALERTS)
    change.route(alerts, conditions)
    change.replace(
        _RECENT_ERRORS,
        errors_per_second.filter(f"second + {BURST_SECONDS} > {horizon.after}"),
    )


def _apply_cooldown(bursts: DataFrame) -> DataFrame:
    """Select each client's first burst, then the first burst after each cooldown expires.

    Each selection depends on the previous one. If a client has too many bursts for one task, they are split into
    consecutive chunks and processed sequentially, seeding each chunk with the previous chunk's last alert.
    """
    groups = build_ordered_groups(bursts, ["ip"], ["second"])
    alerts = _select_alerts(groups.whole)
    if groups.chunked is None:
        return alerts

    rank_columns = aliased_columns(
        turn=f"rank() OVER (PARTITION BY ip ORDER BY {CHUNK_COLUMN})"
    )
    chunk_ranks = broadcast_if_small(
        groups.chunked.select("ip", CHUNK_COLUMN).distinct().select("*", *rank_columns)
    )
    chunked_bursts = groups.chunked.join(chunk_ranks, ["ip", CHUNK_COLUMN])
    latest_alerts = alerts.limit(0)
    for rank in range(1, chunk_ranks.selectExpr("max(turn)").first()[0] + 1):
        chunk_alerts = checkpoint(
            _select_alerts(
                chunked_bursts.filter(f"turn = {rank}")
                .select(*latest_alerts.columns)
                .unionByName(latest_alerts)
            )
        )
        latest_alerts = chunk_alerts.groupBy("ip").agg(
            *aliased_columns(second="max(second)", errors="max_by(errors, second)")
        )
        alerts = alerts.unionByName(chunk_alerts)
    return alerts.distinct()


def _select_alerts(bursts: DataFrame) -> DataFrame:
    should_alert = f"size(chosen) = 0 OR burst.second >= element_at(chosen, -1).second + {COOLDOWN_SECONDS}"
    merge_lambda = (
        f"(chosen, burst) -> if({should_alert}, concat(chosen, array(burst)), chosen)"
    )
    alerts_expr = f"aggregate(bursts, slice(bursts, 1, 0), {merge_lambda})"
    sorted_bursts = bursts.groupBy("ip").agg(
        *aliased_columns(bursts="sort_array(collect_list(struct(second, errors)))")
    )
    return sorted_bursts.selectExpr("ip", f"inline({alerts_expr})")
