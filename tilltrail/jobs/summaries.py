"""Summary tables that are updated incrementally from each new batch, without reprocessing earlier input."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import ERROR_COUNT
from tilltrail.functions.numbers import try_cast_bigint, percentage, decimal_sum
from tilltrail.functions.times import to_date
from tilltrail.operators.logs.parsing import parse_hits
from tilltrail.operators.logs.sketches import build_daily_sketches, merge_daily_sketches
from tilltrail.operators.sales.parsing import parse_sales
from tilltrail.operators.sales.totals import filter_dated_sales
from tilltrail.plans.joins import filter_new_rows
from tilltrail.plans.lineage import checkpoint
from tilltrail.sources.store import Change, Table

SALES_TOTALS = Table(
    "sales_totals",
    "city string, year string, total_sales double, sale_count bigint, last_arrived_at timestamp_ntz",
)
DAILY_SUMMARY = Table(
    "daily_summary",
    "log_date date, web_node string, requests bigint, errors bigint, error_pct double, bytes bigint, clients bigint",
    partition_by="log_date",
)
DAILY_SKETCHES = Table(
    "daily_sketches",
    "log_date date, requests bigint, client_sketch binary, resource_sketch binary",
)

# Distinct counts are not additive, so each day's deduplicated clients are stored as well.
_DAILY_CLIENTS = Table(
    "daily_clients",
    "log_date date, web_node string, ip string",
    partition_by="log_date",
)
# Additive form of the summary. Bytes are stored as a decimal so the sum cannot overflow.
_DAILY_SUMS = Table(
    "daily_sums",
    "log_date date, web_node string, requests bigint, errors bigint, wide_bytes decimal(38, 0), clients bigint",
    partition_by="log_date",
)


def merge_sales_totals(change: Change, lines: DataFrame) -> None:
    """Merge a batch of sales lines into ``SALES_TOTALS`` by city and year of sale."""
    sales = filter_dated_sales(parse_sales(lines)).select(
        "city",
        "year",
        *aliased_columns(
            total_sales="price", sale_count="1L", last_arrived_at="arrived_at"
        ),
    )
    aggregations = aliased_columns(
        total_sales="sum(total_sales)",
        sale_count="sum(sale_count)",
        last_arrived_at="max(last_arrived_at)",
    )
    change.merge(
        SALES_TOTALS, sales, lambda df: df.groupBy("city", "year").agg(*aggregations)
    )


def merge_daily_summary(change: Change, lines: DataFrame) -> None:
    """Merge a batch of log lines into ``DAILY_SUMMARY``, rewriting only the affected date partitions."""
    aggregations = aliased_columns(
        requests="count(*)", errors=ERROR_COUNT, wide_bytes=decimal_sum("response_size")
    )
    client_totals = checkpoint(
        parse_hits(lines)
        .groupBy(*aliased_columns(log_date=to_date("ts")), "web_node", "ip")
        .agg(*aggregations)
    )
    affected_partitions = DAILY_SUMMARY.partitions_of(client_totals)
    new_clients = filter_new_rows(
        client_totals,
        change.read(_DAILY_CLIENTS, affected_partitions),
        list(_DAILY_CLIENTS.types),
    )
    change.append(_DAILY_CLIENTS, new_clients, rebalance=True)

    client_increments = change.read_added(_DAILY_CLIENTS).selectExpr(
        "*", "1L AS clients"
    )
    daily_totals = (
        change.read(_DAILY_SUMS, affected_partitions)
        .unionByName(client_totals, allowMissingColumns=True)
        .unionByName(client_increments, allowMissingColumns=True)
        .groupBy("log_date", "web_node")
        .agg(
            *aliased_columns(
                **{
                    name: f"sum({name})"
                    for name in ("requests", "errors", "wide_bytes", "clients")
                }
            )
        )
        .select(
            "*",
            *aliased_columns(
                error_pct=percentage("errors", "requests"),
                bytes=try_cast_bigint("wide_bytes"),
            ),
        )
    )
    change.drop(_DAILY_SUMS, affected_partitions)
    change.drop(DAILY_SUMMARY, affected_partitions)
    change.route(
        daily_totals, {_DAILY_SUMS: "true", DAILY_SUMMARY: "true"}, rebalance=True
    )


def merge_sketches(change: Change, lines: DataFrame) -> None:
    """Merge a batch of log lines into ``DAILY_SKETCHES``, used to estimate distinct counts over any date range."""
    change.merge(
        DAILY_SKETCHES, build_daily_sketches(parse_hits(lines)), merge_daily_sketches
    )
