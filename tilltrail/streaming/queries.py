"""Replay historical data through each streaming job and return the stored results.

Input rows are delivered to a source directory in several increments, in arrival order. The stream is started for
each increment and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tilltrail.sources.deliveries import files_by_arrival
from tilltrail.sources.folders import generate_work_path
from tilltrail.sources.store import Store
from tilltrail.sources.tables import read_table, stream_table
from tilltrail.streaming import alerts, dedup, retries, totals, visits, windows
from tilltrail.streaming.runner import StreamJob, run_stream


def stream_sales_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute sales totals per city and year."""
    return _replay(spark, data_dir, "sales_text", totals.sales_totals_sinks).read(
        totals.CITY_YEAR_TOTALS
    )


def stream_log_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute error statistics, top clients and resources, and status counts."""
    return totals.read_log_report(
        _replay(spark, data_dir, "access_log", totals.log_report_sinks)
    )


def stream_log_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and bytes per file and status after deduplication."""
    return dedup.count_stored_requests(
        _replay(spark, data_dir, "access_log", dedup.dedup_sinks)
    )


def stream_log_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error percentage over ten-minute sliding windows."""
    return windows.error_windows(
        _replay(spark, data_dir, "access_log", windows.error_window_sinks)
    )


def stream_log_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize out-of-order hits into visits."""
    return visits.stored_visits(
        _replay(spark, data_dir, "access_log", visits.visit_sinks)
    )


def stream_log_client_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for error bursts, at most one per client per hour."""
    return alerts.stored_alerts(
        _replay(spark, data_dir, "access_log", alerts.alert_sinks)
    )


def stream_log_error_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each server error with the client's retries over the next five minutes."""
    return retries.stored_outcomes(
        _replay(spark, data_dir, "access_log", retries.retry_sinks)
    )


def _replay(spark: SparkSession, data_dir: str, name: str, job: StreamJob) -> Store:
    store = Store(spark, generate_work_path(spark, "stream"))
    with files_by_arrival(read_table(spark, data_dir, name)) as deliveries:
        for source_dir in deliveries:
            run_stream(job, stream_table(spark, source_dir, name), store)
    return store
