"""Sales data quality checks: bad files, duplicate uploads, late-arriving sales, price outliers and unmatched refunds."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.digests import multiset_digest
from tilltrail.functions.numbers import cast_money, percentage
from tilltrail.operators.sales.parsing import (
    REJECTED_OUTCOMES,
    SKIPPED_OUTCOMES,
    classify_lines,
)
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.quantiles import quantile, with_cumulative_counts

_IS_CONTENT = f"outcome NOT IN {SKIPPED_OUTCOMES}"


def file_quality(lines: DataFrame) -> DataFrame:
    """Count each file's lines by outcome and compute its reject rate as a percentage of content lines."""
    aggs = aliased_columns(
        line_count="count(*)",
        blank_lines="count_if(outcome = 'blank')",
        header_lines="count_if(outcome = 'header')",
        short_lines="count_if(outcome = 'short_line')",
        bad_date_lines="count_if(outcome = 'bad_date')",
        bad_price_lines="count_if(outcome = 'bad_price')",
        clean_lines="count_if(outcome = 'clean')",
        reject_pct=percentage(
            f"count_if(outcome IN {REJECTED_OUTCOMES})", f"count_if({_IS_CONTENT})"
        ),
    )
    return classify_lines(lines).groupBy("file_id").agg(*aggs)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier upload, with the original file ID and the double-counted amount.

    Files are duplicates if they contain the same multiset of trimmed content lines, regardless of order.
    """
    file_aggs = aliased_columns(
        content=multiset_digest("content_line"),
        line_count="count(content_line)",
        excess_amount=cast_money("coalesce(sum(amount), 0)"),
        first_arrival="min(arrived_at)",
    )
    classified = classify_lines(lines).select(
        "*", *aliased_columns(content_line=f"if({_IS_CONTENT}, text, NULL)")
    )
    files = checkpoint(
        classified.groupBy("file_id").agg(*file_aggs).filter("line_count > 0")
    )
    originals = (
        files.groupBy("content")
        .agg(
            *aliased_columns(
                original_file_id="min_by(file_id, struct(first_arrival, file_id))",
                uploads="count(*)",
            )
        )
        .filter("uploads > 1")
    )
    return (
        join_lookup(files, originals, ["content"])
        .filter("file_id != original_file_id")
        .select("file_id", "original_file_id", "line_count", "excess_amount")
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Find clean sales priced more than ``factor`` times above or below their product's exact median.

    Excludes refunds, zero amounts and products with fewer than ``min_sales`` sales.
    """
    positive_sales = sales.filter("amount > 0").select(
        "line_id", "sale_date", "city", "product", "amount"
    )
    price_counts = positive_sales.groupBy("product", "amount").agg(
        *aliased_columns(sale_count="count(*)")
    )
    medians = (
        with_cumulative_counts(price_counts, ["product"], "amount", "sale_count")
        .groupBy("product")
        .agg(
            *aliased_columns(
                median_amount=quantile("amount", 50), sale_count="sum(sale_count)"
            )
        )
        .filter(f"sale_count >= {min_sales}")
    )
    return (
        join_lookup(positive_sales, medians, ["product"])
        .filter(
            f"amount > median_amount * {factor} OR amount * {factor} < median_amount"
        )
        .select(*positive_sales.columns, "median_amount")
    )


def find_unmatched_refunds(sales: DataFrame) -> DataFrame:
    """Find refunds with no matching sale on or before the refund date, per city, product and price.

    Each sale matches at most one refund, so the unmatched count is the maximum running total of refunds minus sales.
    """
    group_keys = ["city", "product", "price"]
    daily_counts = sales.groupBy(
        "city", "product", *aliased_columns(price="abs(amount)"), "sale_date"
    ).agg(
        *aliased_columns(sold="count_if(amount > 0)", refunded="count_if(amount < 0)")
    )
    shortfall = f"sum(refunded - sold) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY sale_date)"
    aggs = aliased_columns(
        refunds="sum(refunded)",
        uncovered="max(shortfall)",
        uncovered_amount=cast_money("max(shortfall) * price"),
        first_uncovered="min(if(shortfall > 0, sale_date, NULL))",
    )
    return (
        daily_counts.select("*", *aliased_columns(shortfall=shortfall))
        .groupBy(*group_keys)
        .agg(*aggs)
        .filter("uncovered > 0")
    )


def booking_delay(sales: DataFrame) -> DataFrame:
    """Aggregate each month's clean sales by upload delay in calendar months, with the cumulative percentage received."""
    month_start = "trunc(sale_date, 'month')"
    delay_months = "(year(arrived_at) - year(sale_date)) * 12 + month(arrived_at) - month(sale_date)"
    sales_by_delay = sales.groupBy(
        *aliased_columns(month_start=month_start, months_later=delay_months)
    ).agg(*aliased_columns(sale_count="count(*)", total=cast_money("sum(amount)")))
    cumulative_count = (
        "sum(sale_count) OVER (PARTITION BY month_start ORDER BY months_later)"
    )
    return sales_by_delay.select(
        "*",
        *aliased_columns(
            known_pct=percentage(
                cumulative_count, "sum(sale_count) OVER (PARTITION BY month_start)"
            )
        ),
    )
