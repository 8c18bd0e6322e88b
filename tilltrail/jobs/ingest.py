"""Ingest raw lines into typed tables and quarantine those that fail to parse.

Lines are parsed once and written to both tables in a single pass. If the output row counts do not reconcile with
the input, the load fails and nothing is committed.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import ERROR_COUNT, TOTAL_BYTES
from tilltrail.functions.times import to_date
from tilltrail.operators.logs.parsing import (
    IS_REQUEST_IN_ANY_ZONE,
    REQUEST_OUTCOME,
    try_parse_hits,
)
from tilltrail.operators.sales.parsing import (
    REJECTED_OUTCOMES,
    classify_lines,
    count_skipped,
)
from tilltrail.sources.store import Change, Store, Table

_SALES_LINEAGE_SCHEMA = (
    "line_id bigint, file_id bigint, line_no bigint, arrived_at timestamp_ntz"
)
_LOG_LINEAGE_SCHEMA = "line_id bigint, web_node string, file_id bigint, line_no bigint, arrived_at timestamp_ntz"

SALES = Table(
    "sales",
    f"{_SALES_LINEAGE_SCHEMA}, sale_date date, city string, product string, amount decimal(14, 2)",
    partition_by="year(sale_date)",
)
SALES_QUARANTINE = Table(
    "sales_quarantine", f"{_SALES_LINEAGE_SCHEMA}, outcome string, line string"
)

HITS = Table(
    "hits",
    f"{_LOG_LINEAGE_SCHEMA}, ip string, user_name string, ts timestamp_ntz, method string, resource string, path string, "
    "status int, response_size bigint, referrer string, agent string, is_page_view boolean",
    partition_by=to_date("ts"),
)
LOG_QUARANTINE = Table(
    "log_quarantine", f"{_LOG_LINEAGE_SCHEMA}, reason string, line string"
)

logger = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when a job's output row counts do not reconcile with its input. Nothing is committed."""


def ingest_sales(change: Change, lines: DataFrame) -> None:
    """Append a batch's clean sales to ``SALES``, partitioned by year, and rejected lines to ``SALES_QUARANTINE``."""
    conditions = {
        SALES: "outcome = 'clean'",
        SALES_QUARANTINE: f"outcome IN {REJECTED_OUTCOMES}",
    }
    _write_and_reconcile(
        change, lines, classify_lines(lines), conditions, skipped=count_skipped(lines)
    )


def ingest_log(change: Change, lines: DataFrame) -> None:
    """Append a batch's hits to ``HITS``, partitioned by UTC date, and all other lines to ``LOG_QUARANTINE``."""
    reason_expr = f"if(ts IS NULL, if({IS_REQUEST_IN_ANY_ZONE}, 'bad_time', {REQUEST_OUTCOME}), NULL)"
    rows = try_parse_hits(lines).select("*", *aliased_columns(reason=reason_expr))
    _write_and_reconcile(
        change,
        lines,
        rows,
        {HITS: "reason IS NULL", LOG_QUARANTINE: "reason IS NOT NULL"},
        skipped=0,
    )


def loaded_sales(store: Store) -> DataFrame:
    """Return every stored sales line with its outcome: parsed fields if clean, raw text if rejected."""
    clean_df = store.read(SALES).selectExpr(
        "line_id", "'clean' AS outcome", "sale_date", "city", "product", "amount"
    )
    rejected_df = store.read(SALES_QUARANTINE).selectExpr(
        "line_id", "outcome", "line AS raw_line"
    )
    return clean_df.unionByName(rejected_df, allowMissingColumns=True)


def loaded_log_summary(store: Store) -> DataFrame:
    """Aggregate stored hits, errors and bytes by request date, and quarantined lines by arrival date."""
    hits_by_date = store.read(HITS).groupBy(
        *aliased_columns(destination="'table'", log_date=to_date("ts"))
    )
    quarantined_by_date = store.read(LOG_QUARANTINE).groupBy(
        *aliased_columns(destination="'quarantine'", log_date=to_date("arrived_at"))
    )
    return hits_by_date.agg(
        *aliased_columns(line_count="count(*)", errors=ERROR_COUNT, bytes=TOTAL_BYTES)
    ).unionByName(
        quarantined_by_date.agg(*aliased_columns(line_count="count(*)")),
        allowMissingColumns=True,
    )


def _write_and_reconcile(
    change: Change,
    lines: DataFrame,
    rows: DataFrame,
    conditions: Mapping[Table, str],
    skipped: int,
) -> None:
    # Lines arrive in roughly chronological order, so each task writes to few partitions even without a shuffle.
    change.route(rows, conditions)
    row_counts = {
        table.name: change.read_added(table).count() for table in conditions
    } | {"skipped": skipped}
    input_count = lines.count()
    if sum(row_counts.values()) != input_count:
        raise RowCountError(
            f"Received {input_count} lines but accounted for {row_counts}"
        )
    logger.info("Wrote %d lines: %s", input_count, row_counts)
