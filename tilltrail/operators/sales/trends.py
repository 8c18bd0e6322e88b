"""Trends in cleaned sales: subtotals, year-over-year comparison and running totals."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.numbers import cast_money
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ordering import group_sum, build_ordered_groups, rank


def rollup(sales: DataFrame) -> DataFrame:
    """Compute sale count, total and distinct products by city and month, city and year, city, year, and overall."""
    # Grouping sets duplicate each row once per set, so pre-aggregate to the finest grain.
    by_month = sales.groupBy(
        "city",
        "product",
        *aliased_columns(year="year(sale_date)", month="month(sale_date)"),
    )
    monthly_df = checkpoint(
        by_month.agg(*aliased_columns(sales="count(*)", amount="sum(amount)"))
    )
    sum_exprs = {"sale_count": "sum(sales)", "total": cast_money("sum(amount)")}

    def build_grain_case(month_expr: str, year_expr: str, city_expr: str) -> str:
        return f"CASE WHEN grouping(month) = 0 THEN {month_expr} WHEN grouping(year) = 0 THEN {year_expr} ELSE {city_expr} END"

    # Count distinct products by their first occurrence per city and period to avoid a shuffle per grouping set.
    years_since = (
        "year - lag(year) OVER (PARTITION BY city, product ORDER BY year, month)"
    )
    city_aggs = aliased_columns(
        grain=build_grain_case("'city_month'", "'city_year'", "'city'"),
        products=build_grain_case(
            "count(*)",
            "count_if(years_since IS DISTINCT FROM 0)",
            "count_if(years_since IS NULL)",
        ),
        **sum_exprs,
    )
    city_totals_df = (
        monthly_df.select("*", *aliased_columns(years_since=years_since))
        .groupingSets(
            [["city", "year", "month"], ["city", "year"], ["city"]],
            "city",
            "year",
            "month",
        )
        .agg(*city_aggs)
    )
    overall_aggs = aliased_columns(
        grain="if(grouping(year) = 0, 'year', 'all')",
        products="count(DISTINCT product)",
        **sum_exprs,
    )
    combined_df = city_totals_df.unionByName(
        monthly_df.rollup("year").agg(*overall_aggs), allowMissingColumns=True
    )
    return combined_df.select(
        "grain", "city", "year", "month", "sale_count", "total", "products"
    )


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compute each city's yearly total, year-over-year growth, and share and rank within the year."""
    yearly_df = sales.groupBy("city", *aliased_columns(year="year(sale_date)")).agg(
        *aliased_columns(total=cast_money("sum(amount)"))
    )
    previous_year_window = (
        "PARTITION BY city ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    with_previous_df = yearly_df.select(
        "*",
        *aliased_columns(previous_total=f"max(total) OVER ({previous_year_window})"),
    )
    ranked_df = (
        build_ordered_groups(with_previous_df, ["year"], ["-total"])
        .measure(place=rank(), year_total=group_sum("total"))
        .rows()
    )
    measures = aliased_columns(
        growth_pct="if(previous_total > 0, double(total - previous_total) / double(previous_total) * 100, NULL)",
        share_pct="if(year_total > 0, double(total) / double(year_total) * 100, NULL)",
        city_rank="int(place)",
    )
    return ranked_df.select("city", "year", "total", "previous_total", *measures)


def running_totals(sales: DataFrame) -> DataFrame:
    """Compute each city's daily, trailing seven-day and year-to-date totals, and the idle days before each date."""
    # The daily aggregation leaves at most one row per city and day, regardless of sales volume.
    daily_df = sales.groupBy("city", "sale_date").agg(
        *aliased_columns(day_total=cast_money("sum(amount)"))
    )
    city_window = "PARTITION BY city ORDER BY sale_date"
    measures = aliased_columns(
        week_total=cast_money(
            f"sum(day_total) OVER ({city_window} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
        ),
        year_to_date=cast_money(
            "sum(day_total) OVER (PARTITION BY city, year(sale_date) ORDER BY sale_date)"
        ),
        idle_days=f"datediff(sale_date, lag(sale_date) OVER ({city_window})) - 1",
    )
    return daily_df.select("*", *measures)
