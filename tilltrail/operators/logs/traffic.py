"""Traffic metrics by hour, day and endpoint. All functions take a DataFrame of hits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import (
    ERROR_COUNT,
    ERROR_PCT,
    IS_CLIENT_ERROR,
    IS_SERVER_ERROR,
    TOTAL_BYTES,
)
from tilltrail.functions.numbers import try_cast_bigint, percentage, decimal_sum
from tilltrail.functions.times import HOUR, to_date, from_epoch, time_bucket
from tilltrail.functions.urls import normalize_route
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.quantiles import quantile, with_cumulative_counts
from tilltrail.plans.ranking import get_top_k
from tilltrail.plans.sizing import get_shuffle_partitions


def hourly_traffic(hits: DataFrame) -> DataFrame:
    """Aggregate requests, errors, bytes and distinct clients per server and hour, zero-filling hours with no traffic."""
    aggs = {
        "requests": "count(*)",
        "errors": ERROR_COUNT,
        "error_pct": ERROR_PCT,
        "bytes": TOTAL_BYTES,
        "clients": "count(DISTINCT ip)",
    }
    hourly_stats = checkpoint(
        hits.groupBy("web_node", *aliased_columns(hour=time_bucket("ts", HOUR))).agg(
            *aliased_columns(**aggs)
        )
    )
    all_hours = hourly_stats.selectExpr("sequence(min(hour), max(hour))").scalar()
    nodes = (
        hourly_stats.select("web_node")
        .repartition(get_shuffle_partitions(hits.sparkSession), "web_node")
        .distinct()
    )
    time_spine = nodes.select("web_node", explode(all_hours).alias("hour"))
    zero_fill_exprs = {name: f"if(requests IS NULL, 0, {name})" for name in aggs}
    return time_spine.join(hourly_stats, ["web_node", "hour"], "left").select(
        "web_node",
        *aliased_columns(hour_start=from_epoch(f"hour * {HOUR}"), **zero_fill_exprs),
    )


def daily_top_resources(hits: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most requested resources per day, with their rank and request count on the previous day."""
    counts = checkpoint(
        hits.groupBy(*aliased_columns(log_date=to_date("ts")), "resource").agg(
            *aliased_columns(requests="count(*)")
        )
    )
    top_k = checkpoint(
        get_top_k(counts, [desc("requests"), "resource"], k, per=["log_date"])
    )

    # Derive the previous rank by counting the resources ranked at or above it, which avoids a full sort of each day.
    previous_counts = counts.selectExpr(
        "date_add(log_date, 1) AS log_date", "resource", "requests AS previous_requests"
    )
    top_k_previous_counts = join_lookup(
        previous_counts, top_k, ["log_date", "resource"], "left_semi"
    )
    comparison_counts = previous_counts.toDF("log_date", "rival", "rival_requests")
    previous_ranks = (
        join_lookup(comparison_counts, top_k_previous_counts, ["log_date"])
        .filter(
            "rival_requests > previous_requests OR (rival_requests = previous_requests AND rival <= resource)"
        )
        .groupBy("log_date", "resource", "previous_requests")
        .agg(*aliased_columns(previous_position="count(*)"))
    )
    return (
        top_k.join(previous_ranks, ["log_date", "resource"], "left")
        .fillna({"previous_requests": 0})
        .select(
            "log_date",
            "position",
            "resource",
            "requests",
            "previous_position",
            "previous_requests",
        )
    )


def route_health(hits: DataFrame) -> DataFrame:
    """Compute errors, bytes and exact response size percentiles per method and route.

    A route is a path with its numeric IDs normalized.
    """
    size_aggs = aliased_columns(
        hits="count(*)",
        client_errors=f"count_if({IS_CLIENT_ERROR})",
        server_errors=f"count_if({IS_SERVER_ERROR})",
        errors=ERROR_COUNT,
    )
    size_counts = hits.groupBy(
        "method", *aliased_columns(route=normalize_route("path")), "response_size"
    ).agg(*size_aggs)
    route_aggs = aliased_columns(
        requests="sum(hits)",
        client_errors="sum(client_errors)",
        server_errors="sum(server_errors)",
        error_pct=percentage("sum(errors)", "sum(hits)"),
        bytes=try_cast_bigint(
            decimal_sum("CAST(response_size AS decimal(19, 0)) * hits")
        ),
        size_p50=quantile("response_size", 50),
        size_p95=quantile("response_size", 95),
    )
    return (
        with_cumulative_counts(
            size_counts, ["method", "route"], "response_size", "hits"
        )
        .groupBy("method", "route")
        .agg(*route_aggs)
    )
