"""Run each batch job over the full history in a data directory and return its stored output.

Outputs are written to new directories under the session's shared directory. To maintain a table incrementally
across runs, call the job directly with your own store.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.times import to_date
from tilltrail.jobs import ingest, profiles, reports, resends, retention, summaries
from tilltrail.jobs.runner import Job, apply_batch, apply_new_files
from tilltrail.operators.logs.sketches import estimate_distinct_counts
from tilltrail.sources.deliveries import split_by_arrival
from tilltrail.sources.folders import generate_work_path, scratch_folder
from tilltrail.sources.store import Store
from tilltrail.sources.tables import read_table, get_table_path
from tilltrail.sources.text import read_lines, write_lines


def text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales and log lines as text, read the files back, and count the occurrences of each line."""
    exported_dfs = []
    for name in ("sales_text", "access_log"):
        path = generate_work_path(spark, name)
        write_lines(read_table(spark, data_dir, name), path)
        exported_dfs.append(
            read_lines(spark, path).selectExpr(f"'{name}' AS source_table", "line")
        )
    return (
        reduce(DataFrame.union, exported_dfs)
        .groupBy("source_table", "line")
        .agg(*aliased_columns(copies="count(*)"))
    )


def sales_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report of total sales per city."""
    return _run_report(spark, data_dir, "sales_text", reports.write_city_report)


def sales_by_city_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sorted report of total sales per city and year."""
    return _run_report(spark, data_dir, "sales_text", reports.write_city_year_report)


def log_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report of error statistics, top clients and resources, and status counts."""
    return _run_report(spark, data_dir, "access_log", reports.write_log_report)


def sales_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales lines into the typed and quarantine tables, and return the rows of both."""
    return ingest.loaded_sales(
        _load_files(spark, data_dir, "sales_text", ingest.ingest_sales)
    )


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log lines into the date-partitioned hits table and the quarantine table, and summarize both."""
    return ingest.loaded_log_summary(
        _load_files(spark, data_dir, "access_log", ingest.ingest_log)
    )


def log_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest hits, archive those expired as of the latest arrival date, and summarize both tiers."""
    store = _load_files(spark, data_dir, "access_log", ingest.ingest_log)
    (last_arrival_date,) = (
        read_table(spark, data_dir, "access_log")
        .selectExpr(to_date("max(arrived_at)"))
        .first()
    )
    if last_arrival_date is not None:
        retention.expire_hits(store, last_arrival_date)
    return retention.summarize_tiers(store)


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct client and resource counts."""
    store = _load_files(spark, data_dir, "access_log", summaries.merge_sketches)
    return estimate_distinct_counts(store.read(summaries.DAILY_SKETCHES))


def sales_resend_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first exports, apply the corrected ones in order of arrival, and purge what they replace."""
    store = _load_files(spark, data_dir, "sales_text", resends.upsert_revisions)
    for batch in split_by_arrival(
        read_table(spark, data_dir, "sales_resends"), count=2
    ):
        apply_batch(resends.upsert_revisions, store, batch)
    resends.purge_superseded(store)
    return resends.read_current_sales(store)


def sales_totals_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the totals per city and year incrementally, one batch at a time."""
    return _replay_batches(
        spark, data_dir, "sales_text", summaries.merge_sales_totals
    ).read(summaries.SALES_TOTALS)


def log_daily_summary_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary per server incrementally, one batch at a time."""
    return _replay_batches(
        spark, data_dir, "access_log", summaries.merge_daily_summary
    ).read(summaries.DAILY_SUMMARY)


def log_client_profile_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client profiles incrementally, one batch at a time."""
    return profiles.client_profiles(
        _replay_batches(spark, data_dir, "access_log", profiles.upsert_client_profiles)
    )


def _run_report(
    spark: SparkSession, data_dir: str, name: str, write: Callable[..., reports.Report]
) -> DataFrame:
    with scratch_folder(spark, name) as staging_dir:
        write_lines(read_table(spark, data_dir, name), staging_dir.path)
        return write(spark, staging_dir.path, generate_work_path(spark, "reports")).rows


def _load_files(spark: SparkSession, data_dir: str, name: str, job: Job) -> Store:
    return apply_new_files(
        spark,
        job,
        name,
        get_table_path(data_dir, name),
        generate_work_path(spark, job.__name__),
    )


def _replay_batches(spark: SparkSession, data_dir: str, name: str, job: Job) -> Store:
    store = Store(spark, generate_work_path(spark, job.__name__))
    for batch in split_by_arrival(read_table(spark, data_dir, name)):
        apply_batch(job, store, batch)
    return store
