"""Entry points for the sales queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tilltrail.operators.logs.queries import load_hits
from tilltrail.operators.sales import cities, products, quality, totals, trends
from tilltrail.operators.sales.parsing import clean_sales, content_lines, parse_sales
from tilltrail.sources.tables import read_table


def load_parsed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales from the data directory using lenient parsing."""
    return parse_sales(read_table(spark, data_dir, "sales_text"))


def load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales with a valid date and an exact amount from the data directory."""
    return clean_sales(read_table(spark, data_dir, "sales_text"))


def sales_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed sales lines, excluding blank lines and headers."""
    return content_lines(read_table(spark, data_dir, "sales_text")).selectExpr(
        "line_id", "text AS line"
    )


def sales_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sales line into fields, with a reject reason if the yearly report cannot use it."""
    fields = [
        "line_id",
        "date_text",
        "city",
        "product",
        "price",
        "year",
        "reject_reason",
    ]
    return load_parsed_sales(spark, data_dir).select(*fields)


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per city."""
    return totals.totals_by_city(load_parsed_sales(spark, data_dir))


def sales_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per city and year, ordered by city and then year."""
    return totals.totals_by_city_year(load_parsed_sales(spark, data_dir)).orderBy(
        "city", "year"
    )


def sales_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the city report with the yearly report for each city."""
    return totals.reconcile_reports(load_parsed_sales(spark, data_dir))


def sales_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, header, rejected and clean lines per uploaded file to identify bad feeds."""
    return quality.file_quality(read_table(spark, data_dir, "sales_text"))


def sales_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file uploads and the amount by which they inflate the totals."""
    return quality.find_duplicate_files(read_table(spark, data_dir, "sales_text"))


def sales_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each product's median, such as misplaced decimal points."""
    return quality.find_price_outliers(load_clean_sales(spark, data_dir))


def sales_uncovered_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds with no prior sale at the same price, which suggest missing exports, typos or fraud."""
    return quality.find_unmatched_refunds(load_clean_sales(spark, data_dir))


def sales_booking_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the upload delay of each month's sales to show when its total is reliable."""
    return quality.booking_delay(load_clean_sales(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales totals by city, year and month, including subtotals."""
    return trends.rollup(load_clean_sales(spark, data_dir))


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's annual sales with its previous year and with the other cities."""
    return trends.year_over_year(load_clean_sales(spark, data_dir))


def sales_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per city with trailing-week and year-to-date totals."""
    return trends.running_totals(load_clean_sales(spark, data_dir))


def sales_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per city and year."""
    return products.top_products(load_clean_sales(spark, data_dir))


def sales_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank city and product pairs by revenue for a Pareto analysis of revenue concentration."""
    return products.rank_by_revenue(load_clean_sales(spark, data_dir))


def product_views_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's weekly page views with its sales."""
    return products.views_vs_sales(
        load_hits(spark, data_dir), load_clean_sales(spark, data_dir)
    )


def sales_city_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match city names with spelling or case errors to the directory so their totals can be consolidated."""
    return cities.match_cities(
        load_clean_sales(spark, data_dir), read_table(spark, data_dir, "city_directory")
    )


def sales_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per year and province, using each city's province as of the sale date."""
    directory = read_table(spark, data_dir, "city_directory")
    return cities.totals_by_province_year(load_clean_sales(spark, data_dir), directory)
