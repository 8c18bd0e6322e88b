"""Sales export and web access log analytics on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from tilltrail.catalog import QUERIES
from tilltrail.jobs import ingest, profiles, reports, resends, retention, summaries
from tilltrail.jobs.runner import apply_new_files
from tilltrail.models import errors, robots
from tilltrail.operators.logs.queries import load_hits
from tilltrail.session import build_session
from tilltrail.sources.store import Store
from tilltrail.sources.tables import stream_table
from tilltrail.streaming import alerts, dedup, retries, totals, visits, windows
from tilltrail.streaming.runner import run_stream

REPORTS = {
    "sales-by-city": reports.write_city_report,
    "sales-by-city-year": reports.write_city_year_report,
    "log-analysis": reports.write_log_report,
}
# Maps each job name to (job function, table that defines its input schema).
BATCH_JOBS = {
    "sales": (ingest.ingest_sales, "sales_text"),
    "hits": (ingest.ingest_log, "access_log"),
    "sales-totals": (summaries.merge_sales_totals, "sales_text"),
    "daily-summary": (summaries.merge_daily_summary, "access_log"),
    "daily-sketches": (summaries.merge_sketches, "access_log"),
    "client-profiles": (profiles.upsert_client_profiles, "access_log"),
    "first-exports": (resends.upsert_revisions, "sales_text"),
    "resends": (resends.upsert_revisions, "sales_resends"),
}
STREAM_JOBS = {
    "sales-totals": (totals.sales_totals_sinks, "sales_text"),
    "log-analysis": (totals.log_report_sinks, "access_log"),
    "requests": (dedup.dedup_sinks, "access_log"),
    "error-windows": (windows.error_window_sinks, "access_log"),
    "visits": (visits.visit_sinks, "access_log"),
    "error-alerts": (alerts.alert_sinks, "access_log"),
    "error-retries": (retries.retry_sinks, "access_log"),
}
# Maps report and streaming job parameters to the CLI flags that set them.
FLAGS = {
    "k": "--top",
    "allow_negative_offset": "--negative-offsets",
    "currency": "--currency",
    "disorder_seconds": "--disorder-seconds",
}
SCORERS = {"robots": robots.score_clients, "errors": errors.score_hits}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tilltrail").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tilltrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_flag(
        subparser: argparse.ArgumentParser, parameter: str, help_text: str, **kwargs
    ) -> None:
        subparser.add_argument(
            FLAGS[parameter],
            dest=parameter,
            default=argparse.SUPPRESS,
            help=help_text,
            **kwargs,
        )

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="one of the names that 'list' shows",
    )
    query_parser.add_argument(
        "data_dir", help="folder that holds the input tables as TABLE.parquet"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, show the first rows",
    )

    report_parser = add_command("report", _write_report)
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "input",
        nargs="?",
        help=f"text file or folder ({reports.DEFAULT_SALES_INPUT} or {reports.DEFAULT_LOG_INPUT})",
    )
    report_parser.add_argument(
        "--output",
        default=reports.DEFAULT_OUTPUT,
        help="parent of the report's folder (%(default)s)",
    )
    add_flag(report_parser, "k", "log-analysis: the length of the top lists", type=int)
    add_flag(
        report_parser,
        "allow_negative_offset",
        "log-analysis: count lines logged west of UTC too",
        action="store_true",
    )
    add_flag(
        report_parser,
        "currency",
        "sales-by-city-year: the unit printed after each total",
    )

    load_parser = add_command("load", _run_batch_job)
    stream_parser = add_command("stream", _run_stream_job)
    for subparser, jobs in ((load_parser, BATCH_JOBS), (stream_parser, STREAM_JOBS)):
        subparser.add_argument("name", choices=jobs)
        subparser.add_argument(
            "input", help="folder in which Parquet files of raw lines are delivered"
        )
        subparser.add_argument("store", help="folder of this job's stored tables")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at an interval such as '1 minute'",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    add_flag(
        stream_parser,
        "disorder_seconds",
        "visits, alerts, retries: how far deliveries may overlap in arrival",
        type=int,
    )

    score_parser = add_command("score", _score_log)
    score_parser.add_argument("name", choices=SCORERS)
    score_parser.add_argument(
        "model_dir",
        help="folder that log_robot_classifier or log_error_model saved its model in",
    )
    score_parser.add_argument("data_dir", help="folder that holds access_log.parquet")
    score_parser.add_argument("output", help="new folder for the scores as Parquet")

    expire_parser = add_command("expire", _expire_hits)
    expire_parser.add_argument("store", help="store that 'load hits' fills")
    expire_parser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    expire_parser.add_argument(
        "--days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="days to keep (%(default)s)",
    )

    add_command("purge", _purge_superseded).add_argument(
        "store", help="store that 'load first-exports' and 'load resends' fill"
    )
    add_command("unused", _list_orphaned_folders).add_argument("store")
    return parser


def _bind_flags(job: Callable, options: argparse.Namespace) -> Callable:
    job_kwargs = {
        parameter: value
        for parameter, value in vars(options).items()
        if parameter in FLAGS
    }
    if unsupported_flags := [
        FLAGS[parameter]
        for parameter in job_kwargs
        if parameter not in inspect.signature(job).parameters
    ]:
        raise SystemExit(f"{options.name} does not take {', '.join(unsupported_flags)}")
    return partial(job, **job_kwargs)


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a query over a folder of input tables."""
    result = QUERIES[options.name](build_session(options.name), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _write_report(options: argparse.Namespace) -> None:
    """Generate a text report from text files and print its output path."""
    input_kwargs = {"input_path": options.input} if options.input else {}
    report_writer = _bind_flags(REPORTS[options.name], options)
    print(
        report_writer(
            build_session(options.name), output_dir=options.output, **input_kwargs
        ).path
    )


def _run_batch_job(options: argparse.Namespace) -> None:
    """Load unprocessed input files into a store."""
    job, table = BATCH_JOBS[options.name]
    apply_new_files(
        build_session(options.name), job, table, options.input, options.store
    )


def _run_stream_job(options: argparse.Namespace) -> None:
    """Stream files from an input folder into a store, resuming where the last run stopped."""
    job, table = STREAM_JOBS[options.name]
    spark = build_session(options.name)
    lines = stream_table(spark, options.input, table, options.files_per_batch)
    run_stream(
        _bind_flags(job, options), lines, Store(spark, options.store), options.every
    )


def _score_log(options: argparse.Namespace) -> None:
    """Score a log with a saved model."""
    hits = load_hits(build_session(options.name), options.data_dir)
    SCORERS[options.name](hits, options.model_dir).write.parquet(options.output)


def _expire_hits(options: argparse.Namespace) -> None:
    """Aggregate expired hit partitions into the archive and print the folders that can now be deleted."""
    for folder in retention.expire_hits(
        Store(build_session("expire"), options.store), options.today, options.days
    ):
        print(folder)


def _purge_superseded(options: argparse.Namespace) -> None:
    """Remove the sales of superseded revisions from the stored table."""
    resends.purge_superseded(Store(build_session("purge"), options.store))


def _list_orphaned_folders(options: argparse.Namespace) -> None:
    """List a store's data folders that are no longer referenced by any table."""
    for folder in Store(build_session("unused"), options.store).unused_folders():
        print(folder)
