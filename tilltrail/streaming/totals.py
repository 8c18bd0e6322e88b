"""Running totals over an entire stream. Late data is never dropped, and batch order does not affect the results."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.operators.logs.parsing import parse_requests
from tilltrail.operators.logs.summary import build_report_entries, count_by_section
from tilltrail.operators.sales.parsing import parse_sales
from tilltrail.operators.sales.totals import totals_by_city_year
from tilltrail.sources.store import Change, Store, Table
from tilltrail.streaming.sinks import Sink, build_update_sink

CITY_YEAR_TOTALS = Table(
    "city_year_totals",
    "city string, year string, total_sales double, sale_count bigint",
)
LOG_REPORT = Table(
    "log_report", "section string, position int, item string, figure double"
)

# City and year have low cardinality at any data volume, and every batch checkpoints every state partition.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}
# Client and resource cardinality is unbounded, so keep state on disk and use the session's shuffle partition count.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def sales_totals_sinks(lines: DataFrame, store: Store) -> list[Sink]:
    """Upsert the totals that each batch of sales lines changes into ``CITY_YEAR_TOTALS``."""
    latest_aggs = aliased_columns(
        total_sales="max_by(total_sales, sale_count)", sale_count="max(sale_count)"
    )

    def upsert_totals(change: Change, updates_df: DataFrame) -> None:
        change.merge(
            CITY_YEAR_TOTALS,
            updates_df,
            lambda df: df.groupBy("city", "year").agg(*latest_aggs),
        )

    return [
        build_update_sink(
            totals_by_city_year(parse_sales(lines)),
            store,
            "sales_totals",
            upsert_totals,
            _SMALL_STATE_CONF,
        )
    ]


def log_report_sinks(lines: DataFrame, store: Store) -> list[Sink]:
    """Refresh all sections of ``LOG_REPORT`` together after each batch of log lines.

    Spark's state holds the exact count of every value. Counts only increase, so the new top N can be computed from
    the previous top N and the values updated by the batch, without scanning the full state.
    """

    def refresh_report(change: Change, updates_df: DataFrame) -> None:
        candidates = updates_df.unionByName(
            _extract_report_counts(change.read(LOG_REPORT))
        )
        counts = candidates.groupBy("section", "item").agg(
            *aliased_columns(requests="max(requests)")
        )
        change.replace(LOG_REPORT, build_report_entries(counts))

    return [
        build_update_sink(
            count_by_section(parse_requests(lines)),
            store,
            "log_report",
            refresh_report,
            _LARGE_STATE_CONF,
        )
    ]


def read_log_report(store: Store) -> DataFrame:
    """Return the current report. Before the first batch it contains only the statistics, all set to 0."""
    report = store.read(LOG_REPORT)
    return (
        report
        if store.partitions(LOG_REPORT)
        else build_report_entries(_extract_report_counts(report))
    )


def _extract_report_counts(report: DataFrame) -> DataFrame:
    return report.filter("section != 'stats'").selectExpr(
        "section", "item", "bigint(figure) AS requests"
    )
