"""Text report jobs. Each reads a text file or directory and writes its report to a new directory."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, format_string, lit

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.numbers import format_two_decimals
from tilltrail.functions.text import pad_left, pad_right
from tilltrail.operators.logs.parsing import parse_requests
from tilltrail.operators.logs.summary import (
    SECTIONS,
    TOP_K,
    build_report_entries,
    count_by_section,
)
from tilltrail.operators.sales.parsing import parse_sales
from tilltrail.operators.sales.totals import totals_by_city, totals_by_city_year
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ordering import build_ordered_groups, rank
from tilltrail.sources.folders import OwnedFolder
from tilltrail.sources.text import read_lines, write_lines

DEFAULT_SALES_INPUT = "data/sales"
DEFAULT_LOG_INPUT = "data/logs"
DEFAULT_OUTPUT = "reports"

# Line formats for both sales reports, followed by the minimum column widths and currency for the yearly report.
_CITY_LINE_FORMAT = "%s -> %.2f"
_CITY_YEAR_LINE_FORMAT = "%s | %s  ->  %s %s"
_CITY_WIDTH = 20
_TOTAL_WIDTH = 12
CURRENCY = "DH"

# Round off floating-point error before formatting so row order cannot affect half-cent rounding or the sign of 0.
_DISPLAY_TOTAL_EXPR = """CASE
    WHEN abs(total_sales) BETWEEN 1e-9 AND 1e4 THEN double(format_string('%.12e', total_sales))
    ELSE round(total_sales, 9)
END"""

_LOG_LINE_EXPR = f"""CASE section
    WHEN 'stats' THEN concat(item, ': ', if(item = 'error_pct', {format_two_decimals("figure")}, string(bigint(figure))))
    WHEN 'top_ips' THEN concat('client ', item, ': ', bigint(figure), ' requests')
    WHEN 'top_resources' THEN concat('resource ', item, ': ', bigint(figure), ' requests')
    WHEN 'statuses' THEN concat('status ', item, ': ', bigint(figure), ' requests')
END"""

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report's output directory and result rows, each with its formatted ``report_line``."""

    path: str
    rows: DataFrame


def write_city_report(
    spark: SparkSession,
    input_path: str = DEFAULT_SALES_INPUT,
    output_dir: str = DEFAULT_OUTPUT,
) -> Report:
    """Write total sales per city, in no particular order."""
    totals = checkpoint(totals_by_city(parse_sales(read_lines(spark, input_path))))
    report_df = totals.withColumn(
        "report_line",
        format_string(_CITY_LINE_FORMAT, "city", expr(_DISPLAY_TOTAL_EXPR)),
    )
    return Report(_write_report(report_df, output_dir, "sales-by-city"), report_df)


def write_city_year_report(
    spark: SparkSession,
    input_path: str = DEFAULT_SALES_INPUT,
    output_dir: str = DEFAULT_OUTPUT,
    currency: str = CURRENCY,
) -> Report:
    """Write total sales grouped and sorted by city and year. Lines without a year are excluded."""
    totals = checkpoint(
        totals_by_city_year(parse_sales(read_lines(spark, input_path))).drop(
            "sale_count"
        )
    )
    city_col = expr(pad_right("city", _CITY_WIDTH))
    total_col = expr(pad_left(format_two_decimals(_DISPLAY_TOTAL_EXPR), _TOTAL_WIDTH))
    report_df = (
        build_ordered_groups(totals, [], ["city", "year"])
        .measure(position=rank())
        .rows()
        .withColumn(
            "report_line",
            format_string(
                _CITY_YEAR_LINE_FORMAT, city_col, "year", total_col, lit(currency)
            ),
        )
    )
    return Report(
        _write_report(report_df.orderBy("position"), output_dir, "sales-by-city-year"),
        report_df,
    )


def write_log_report(
    spark: SparkSession,
    input_path: str = DEFAULT_LOG_INPUT,
    output_dir: str = DEFAULT_OUTPUT,
    k: int = TOP_K,
    allow_negative_offset: bool = False,
) -> Report:
    """Write error statistics, the top ``k`` clients and resources, and status counts in a single pass over the log."""
    counts = count_by_section(
        parse_requests(read_lines(spark, input_path), allow_negative_offset)
    )
    report_df = checkpoint(
        build_report_entries(counts, k).select(
            "*", *aliased_columns(report_line=_LOG_LINE_EXPR)
        )
    )
    sorted_df = report_df.orderBy(
        array_position(lit(list(SECTIONS)), col("section")), "position"
    )
    return Report(_write_report(sorted_df, output_dir, "log-analysis"), report_df)


def _write_report(report_df: DataFrame, output_dir: str, report_name: str) -> str:
    path = OwnedFolder(report_df.sparkSession, output_dir, report_name).path
    write_lines(report_df, path, "report_line")
    logger.info("Wrote the report to %s", path)
    return path
