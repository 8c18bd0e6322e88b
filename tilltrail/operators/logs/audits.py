"""Data quality audits of the log feed: rejected, missing, duplicate and late-arriving lines."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.numbers import percentage
from tilltrail.functions.times import HOUR, to_date, epoch_seconds
from tilltrail.operators.logs.parsing import REQUEST_OUTCOME, try_parse_hits
from tilltrail.plans.ordering import build_ordered_groups, previous_non_null
from tilltrail.plans.quantiles import quantile, with_cumulative_counts

LATE_AFTER_SECONDS = HOUR
IS_LATE = f"(arrived_at > ts + INTERVAL {LATE_AFTER_SECONDS} SECONDS)"


def audit_rejects(lines: DataFrame) -> DataFrame:
    """Count lines per server and parser outcome, with their share of the server's total and an example line ID."""
    counts = lines.groupBy("web_node", *aliased_columns(outcome=REQUEST_OUTCOME)).agg(
        *aliased_columns(line_count="count(*)", example_line_id="min(line_id)")
    )
    share = percentage("line_count", "sum(line_count) OVER (PARTITION BY web_node)")
    return counts.select(
        "web_node",
        "outcome",
        "line_count",
        *aliased_columns(share_pct=share),
        "example_line_id",
    )


def audit_delivery(lines: DataFrame) -> DataFrame:
    """Report each log file's delivered, duplicate and missing lines, longest line number gap, and late hits."""
    # Pack each block of 64 line numbers into one bitmask before the shuffle.
    block_aggs = aliased_columns(
        seen="bit_or(shiftleft(1L, int(line_no & 63)))",
        first_no="min(line_no)",
        last_no="max(line_no)",
        deliveries="count(*)",
        late_hits=f"count_if({IS_LATE})",
    )
    blocks = (
        try_parse_hits(lines)
        .groupBy("file_id", *aliased_columns(block="shiftright(line_no, 6)"))
        .agg(*block_aggs)
    )
    blocks_with_previous = (
        build_ordered_groups(blocks, ["file_id"], ["block"])
        .measure(previous_no=previous_non_null("last_no"))
        .rows()
    )

    gap_before_block = "first_no - coalesce(previous_no, 0) - 1"
    gap_within_block = "length(array_max(split(trim(BOTH '0' FROM bin(seen)), '1')))"
    file_aggs = aliased_columns(
        deliveries="sum(deliveries)",
        repeats="sum(deliveries - bit_count(seen))",
        missing_lines="max(last_no) - sum(bit_count(seen))",
        longest_gap=f"max(greatest({gap_before_block}, {gap_within_block}))",
        late_hits="sum(late_hits)",
    )
    return blocks_with_previous.groupBy("file_id").agg(*file_aggs)


def delivery_lag(hits: DataFrame) -> DataFrame:
    """Compute exact delivery lag percentiles (in seconds) and the late-hit percentage per server and arrival date.

    A negative minimum lag indicates clock skew: the server's clock is running ahead.
    """
    lag_seconds = f"{epoch_seconds('arrived_at')} - {epoch_seconds('ts')}"
    group_keys = ["web_node", "arrival_date"]
    lag_counts = hits.groupBy(
        "web_node",
        *aliased_columns(arrival_date=to_date("arrived_at"), lag=lag_seconds),
    ).agg(*aliased_columns(hits="count(*)", late=f"count_if({IS_LATE})"))
    aggs = aliased_columns(
        requests="sum(hits)",
        late_pct=percentage("sum(late)", "sum(hits)"),
        lag_min="min(lag)",
        lag_p50=quantile("lag", 50),
        lag_p99=quantile("lag", 99),
        lag_max="max(lag)",
    )
    return (
        with_cumulative_counts(lag_counts, group_keys, "lag", "hits")
        .groupBy(*group_keys)
        .agg(*aggs)
    )
