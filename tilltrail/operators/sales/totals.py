"""Aggregations over leniently parsed sales (:func:`~tilltrail.operators.sales.parsing.parse_sales`)."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that have a valid date."""
    return sales.filter("reject_reason IS NULL")


def totals_by_city(sales: DataFrame) -> DataFrame:
    """Compute ``total_sales`` per city, regardless of date validity. Short lines are grouped under the unknown city."""
    return sales.groupBy("city").agg(*aliased_columns(total_sales="sum(price)"))


def totals_by_city_year(sales: DataFrame) -> DataFrame:
    """Compute ``total_sales`` and ``sale_count`` per city and year. Also supports streaming DataFrames."""
    return (
        filter_dated_sales(sales)
        .groupBy("city", "year")
        .agg(*aliased_columns(total_sales="sum(price)", sale_count="count(*)"))
    )


def reconcile_reports(sales: DataFrame) -> DataFrame:
    """Break down the difference between each city's overall total and the sum of its yearly totals."""
    aggregations = aliased_columns(
        city_total="sum(price)",
        yearly_total="sum(if(reject_reason IS NULL, price, 0))",
        bad_date_total="sum(if(reject_reason = 'bad_date', price, 0))",
        short_lines="count_if(reject_reason = 'short_line')",
        bad_date_lines="count_if(reject_reason = 'bad_date')",
    )
    return sales.groupBy("city").agg(*aggregations)
