"""Approximate aggregations using bounded-size sketches, which merge across tasks without shuffling the input rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.times import to_date, monday_of
from tilltrail.functions.urls import extract_section
from tilltrail.plans.fan_in import aggregate_in_two_stages
from tilltrail.plans.lineage import checkpoint

# 2**14 registers or entries give HyperLogLog and theta sketches a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# At this width, a KLL sketch has a normalized rank error below 0.1%.
_QUANTILE_WIDTH = 4096
# A frequent-items sketch with m counters has a count error of at most 3.5 / m times the total row count.
_FREQUENT_ITEMS_ERROR = 3.5

_SKETCH_MERGE_AGGS = {
    "requests": "sum(requests)",
    "client_sketch": "hll_union_agg(client_sketch)",
    "resource_sketch": "hll_union_agg(resource_sketch)",
}


def build_daily_sketches(hits: DataFrame) -> DataFrame:
    """Build daily hit counts and HyperLogLog sketches of clients and resources (at most 16 kB per sketch)."""
    partial_aggs = {
        "requests": "count(*)",
        "client_sketch": f"hll_sketch_agg(ip, {_DISTINCT_PRECISION})",
        "resource_sketch": f"hll_sketch_agg(resource, {_DISTINCT_PRECISION})",
    }
    dated_hits = hits.select("ip", "resource", *aliased_columns(log_date=to_date("ts")))
    return aggregate_in_two_stages(
        dated_hits, ["log_date"], partial_aggs, _SKETCH_MERGE_AGGS
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partial results of :func:`build_daily_sketches` into one row per day."""
    return sketches.groupBy("log_date").agg(*aliased_columns(**_SKETCH_MERGE_AGGS))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients and resources per day, per week and overall from :func:`build_daily_sketches` output."""
    periods_expr = f"stack(3, 'day', log_date, 'week', {monday_of('log_date')}, 'all', NULL) AS (grain, period)"
    aggs = aliased_columns(
        period_start="coalesce(period, min(log_date))",
        requests="sum(requests)",
        clients="hll_sketch_estimate(hll_union_agg(client_sketch))",
        resources="hll_sketch_estimate(hll_union_agg(resource_sketch))",
    )
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period")
        .agg(*aggs)
        .drop("period")
    )


def find_heavy_hitters(
    requests: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find clients and resources with at least ``min_share`` of all requests, using a fixed number of counters.

    The count error is less than ``max_error`` times the number of requests, regardless of row order. The result
    includes every value that reaches ``min_share`` and none below ``min_share - max_error``.
    """
    max_items = math.ceil(1 / (min_share - max_error))
    num_counters = math.ceil(2 * _FREQUENT_ITEMS_ERROR / max_error)
    partial_aggs = {
        "total_requests": "count(*)",
        "sketch": f"approx_top_k_accumulate(item, {num_counters})",
    }
    merge_aggs = {
        "total_requests": "sum(total_requests)",
        "sketch": f"approx_top_k_combine(sketch, {num_counters})",
    }
    items = requests.selectExpr(
        "stack(2, 'ip', ip, 'resource', resource) AS (kind, item)"
    )
    estimates_expr = f"inline(approx_top_k_estimate(sketch, {max_items})) AS (item, estimated_requests)"
    return (
        aggregate_in_two_stages(items, ["kind"], partial_aggs, merge_aggs)
        .selectExpr("kind", estimates_expr, "total_requests")
        .filter(f"estimated_requests >= total_requests * {min_share - max_error / 2}D")
    )


def estimate_size_quantiles(hits: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum response size per day and status."""
    partial_aggs = {
        "requests": "count(*)",
        "sketch": f"kll_sketch_agg_bigint(response_size, {_QUANTILE_WIDTH})",
        "size_max": "max(response_size)",
    }
    merge_aggs = {
        "requests": "sum(requests)",
        "sketch": f"kll_merge_agg_bigint(sketch, {_QUANTILE_WIDTH})",
        "size_max": "max(size_max)",
    }
    dated_hits = hits.select(
        "status", "response_size", *aliased_columns(log_date=to_date("ts"))
    )
    sketches = aggregate_in_two_stages(
        dated_hits, ["log_date", "status"], partial_aggs, merge_aggs
    )
    quantiles = {
        f"size_p{pct}": f"kll_sketch_get_quantile_bigint(sketch, {pct / 100}D)"
        for pct in (50, 90, 99)
    }
    return sketches.select(
        "log_date", "status", "requests", *aliased_columns(**quantiles), "size_max"
    )


def estimate_section_overlap(hits: DataFrame, min_view_pct: int = 1) -> DataFrame:
    """Estimate the size of the client intersection and union for each pair of sections.

    Only sections with at least ``min_view_pct`` percent of page views are included.
    """
    views = hits.filter("is_page_view AND startswith(path, '/')").select(
        "ip", *aliased_columns(section=extract_section("path"))
    )
    partial_aggs = {
        "views": "count(*)",
        "audience": f"theta_sketch_agg(ip, {_DISTINCT_PRECISION})",
    }
    merge_aggs = {
        "views": "sum(views)",
        "audience": f"theta_union_agg(audience, {_DISTINCT_PRECISION})",
    }
    sections = checkpoint(
        aggregate_in_two_stages(views, ["section"], partial_aggs, merge_aggs)
    )
    (total_views,) = sections.selectExpr("coalesce(sum(views), 0)").first()
    # At most 100 / min_view_pct sections can meet the threshold, which bounds the collected list and the pair count.
    top_sections = sections.filter(
        f"views * 100 >= {total_views * min_view_pct}"
    ).select("section", "audience")
    section_names = top_sections.selectExpr("collect_list(section)").scalar()
    union_size = f"theta_sketch_estimate(theta_union(audience_a, audience_b, {_DISTINCT_PRECISION}))"
    intersection_size = (
        "theta_sketch_estimate(theta_intersection(audience_a, audience_b))"
    )
    return (
        top_sections.toDF("section_a", "audience_a")
        .withColumn("section_b", explode(section_names))
        .filter("section_a < section_b")
        .join(broadcast(top_sections.toDF("section_b", "audience_b")), "section_b")
        .select(
            "section_a",
            "section_b",
            *aliased_columns(
                shared_clients=f"least({intersection_size}, {union_size})",
                either_clients=union_size,
            ),
        )
    )
