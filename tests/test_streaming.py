"""Tests that streaming results match batch results, regardless of micro-batch boundaries or restarts."""

import os
from functools import partial
from itertools import groupby, pairwise

import pytest

from tests.support.faults import stop_at_commit
from tests.support.frames import (
    assert_df_matches,
    timestamp_at,
    make_log_line,
    run_reference_sql,
    collect_sorted,
    write_table,
    write_tables,
)
from tilltrail.sources.store import Store
from tilltrail.sources.tables import read_table, stream_table
from tilltrail.streaming import alerts, dedup, retries, totals, visits, windows
from tilltrail.streaming.runner import run_stream
from tilltrail.streaming.settling import LATE_ARRIVALS

HOUR = 3600

parametrize_time_ordered_streams = pytest.mark.parametrize(
    ("name", "job", "result"),
    [
        ("stream_log_error_windows", windows.error_window_sinks, windows.error_windows),
        ("stream_log_visits", visits.visit_sinks, visits.stored_visits),
        ("stream_log_client_error_alerts", alerts.alert_sinks, alerts.stored_alerts),
        ("stream_log_error_retries", retries.retry_sinks, retries.stored_outcomes),
    ],
)


class StreamHarness:
    """Delivers rows to a job one batch at a time, restarting the stream for each."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._delivered = []

    @property
    def store(self):
        return Store(self._spark, str(self._folder / "store"))

    def deliver(self, job, rows, table="access_log", stop=None):
        write_table(
            self._folder / "inbox" / f"{len(self._delivered)}.parquet", table, rows
        )
        self._delivered += rows
        lines = stream_table(self._spark, str(self._folder / "inbox"), table)
        if stop:
            with stop_at_commit(stop):
                run_stream(job, lines, self.store)
        run_stream(job, lines, self.store)

    def deliver_log(self, job, arrivals):
        """Deliver (arrival second, line) pairs batched by arrival time, injecting failures in the second and third batches."""
        rows = [
            (line_id, "web01", 1, 1, timestamp_at(arrival), line)
            for line_id, (arrival, line) in enumerate(arrivals)
        ]
        for batch_index, (_, batch) in enumerate(groupby(rows, key=lambda row: row[4])):
            self.deliver(
                job, list(batch), stop={1: "before", 2: "after"}.get(batch_index)
            )

    def assert_matches(self, result, query_name, table="access_log"):
        assert_df_matches(
            result,
            run_reference_sql(
                query_name,
                write_tables(self._folder / "all", **{table: self._delivered}),
            ),
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_sales_totals(feed):
    batches = [
        ["2021 Lyon pen 1", "2022 Lyon pen 5"],
        ["2021 Lyon pen -3", "junk"],
        ["2021 Lyon pen 1", "2021 Pau pen NaN"],
    ]
    for lines, stop in zip(
        [*batches, ["2021 Lyon pen 9"]], (None, "before", "after", None)
    ):
        feed.deliver(
            totals.sales_totals_sinks,
            [(1, 1, 1, timestamp_at(0), line) for line in lines],
            "sales_text",
            stop,
        )
    feed.assert_matches(
        feed.store.read(totals.CITY_YEAR_TOTALS),
        "stream_sales_by_city_year",
        "sales_text",
    )


def test_top_clients_are_ranked_by_totals_across_batches(feed):
    arrivals = []
    for batch_index in range(3):
        arrivals += [
            (
                batch_index,
                make_log_line(ip=f"brief{batch_index}-{i}", status=200 + batch_index),
            )
            for i in range(6)
        ] * 2
        arrivals.append((batch_index, make_log_line(ip="steady", status=500)))
    feed.deliver_log(totals.log_report_sinks, arrivals)
    report = totals.read_log_report(feed.store)
    assert ("top_ips", 1, "steady", 3.0) in collect_sorted(report)
    feed.assert_matches(report, "stream_log_analysis")


def test_removes_duplicates_regardless_of_lateness(feed):
    line = make_log_line()
    invalid_date_line = make_log_line().replace("09/Mar", "30/Feb")
    year = 365 * 24 * HOUR
    arrivals = [
        (0, line),
        (0, line),
        (0, invalid_date_line),
        (1, make_log_line(size=5)),
        (year, line),
        (year, invalid_date_line),
    ]
    feed.deliver_log(dedup.dedup_sinks, arrivals)
    feed.deliver(dedup.dedup_sinks, [(9, "web01", 1, 2, timestamp_at(0), line)])
    assert collect_sorted(dedup.count_stored_requests(feed.store)) == [(1, 200, 4, 35)]


def test_windows_count_hits_up_to_an_hour_late_despite_clock_skew(feed):
    late_line = make_log_line(298)
    arrivals = [
        (0, make_log_line(0)),
        (1, make_log_line(400 * 24 * HOUR)),
        (HOUR + 298, make_log_line(HOUR + 298)),
    ]
    arrivals += [
        (HOUR + 299, make_log_line(299, status=500)),
        (HOUR + 299, late_line),
        (9 * HOUR, make_log_line(400 * 24 * HOUR)),
    ]
    feed.deliver_log(windows.error_window_sinks, arrivals)

    assert (timestamp_at(-300), timestamp_at(300), 2, 1, 50.0) in collect_sorted(
        windows.error_windows(feed.store)
    )
    feed.assert_matches(windows.error_windows(feed.store), "stream_log_error_windows")
    assert collect_sorted(feed.store.read(windows.LATE_HITS).select("line")) == [
        (late_line,)
    ]


def test_hit_at_lateness_limit_merges_two_visits(feed):
    arrivals = [
        (0, make_log_line(0)),
        (0, make_log_line(-1, ip="other")),
        (5399, make_log_line(3600)),
        (5400, make_log_line(1800)),
    ]
    feed.deliver_log(
        visits.visit_sinks,
        [
            *arrivals,
            (5400, make_log_line(1799, ip="other")),
            (5401, make_log_line(5401)),
        ],
    )

    assert (
        "10.0.0.1",
        timestamp_at(0),
        timestamp_at(3600),
        3,
        0,
        30,
    ) in collect_sorted(visits.stored_visits(feed.store))
    assert collect_sorted(feed.store.read(visits.FINALIZED_VISITS).select("ip")) == [
        ("other",)
    ]
    feed.assert_matches(visits.stored_visits(feed.store), "stream_log_visits")


def test_alerts_account_for_late_errors_and_respect_cooldown_across_batches(feed):
    def make_errors(arrival_second, event_second, count):
        return [(arrival_second, make_log_line(event_second, status=404))] * count

    arrivals = (
        make_errors(300, 0, 8)
        + make_errors(300, 299, 2)
        + make_errors(3600, 0, 2)
        + make_errors(3700, 3599, 10)
    )
    arrivals += (
        make_errors(7200, 3600, 1)
        + make_errors(7300, 7000, 9)
        + make_errors(10850, 7299, 1)
        + make_errors(11000, 10899, 10)
    )
    feed.deliver_log(alerts.alert_sinks, arrivals)

    expected_alerts = [
        (timestamp_at(0), 10),
        (timestamp_at(3600), 11),
        (timestamp_at(7299), 10),
        (timestamp_at(10899), 10),
    ]
    assert [
        row[1:] for row in collect_sorted(alerts.stored_alerts(feed.store))
    ] == expected_alerts
    assert feed.store.read(alerts.FINALIZED_ALERTS).count() == 3
    feed.assert_matches(
        alerts.stored_alerts(feed.store), "stream_log_client_error_alerts"
    )


def test_retries_match_errors_regardless_of_arrival_order(feed):
    arrivals = [(10, make_log_line(1, status=503))]
    arrivals += [
        (20, make_log_line(0, status=500)),
        (20, make_log_line(0)),
        (20, make_log_line(2, method="PUT")),
    ]
    feed.deliver_log(
        retries.retry_sinks,
        [*arrivals, (3900, make_log_line(3900)), (3901, make_log_line(301))],
    )

    assert [row[3:] for row in collect_sorted(retries.stored_outcomes(feed.store))] == [
        (timestamp_at(1), 1, True),
        (timestamp_at(0), 1, False),
    ]
    assert collect_sorted(
        feed.store.read(retries.FINALIZED_ERRORS).select("line_id")
    ) == [(1,)]
    feed.assert_matches(retries.stored_outcomes(feed.store), "stream_log_error_retries")


@parametrize_time_ordered_streams
def test_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, feed, name, job, result
):
    rows = (
        read_table(spark, awkward_dir, "access_log")
        .orderBy("arrived_at", "line_id")
        .collect()
    )
    for start, end in pairwise([0, 150, 300, 450, len(rows)]):
        feed.deliver(job, rows[start:end])
    feed.assert_matches(result(feed.store), name)


@parametrize_time_ordered_streams
def test_processes_files_from_multiple_servers_one_per_batch(
    spark, awkward_dir, tmp_path, name, job, result
):
    rows = read_table(spark, awkward_dir, "access_log").collect()
    for server, mtime in enumerate([1000, 2000, 2000, 3000]):
        write_table(
            tmp_path / "inbox" / f"web{server}.parquet", "access_log", rows[server::4]
        )
        os.utime(tmp_path / "inbox" / f"web{server}.parquet", (mtime, mtime))
    store = Store(spark, str(tmp_path / "store"))
    run_stream(
        job,
        stream_table(spark, str(tmp_path / "inbox"), "access_log", files_per_batch=1),
        store,
    )
    assert (
        len(list((tmp_path / "store" / "commits").glob("*.parquet"))) == 4
        and store.read(LATE_ARRIVALS).isEmpty()
    )
    assert_df_matches(result(store), run_reference_sql(name, awkward_dir))


def test_selects_alerts_in_chunks_for_clients_with_many_bursts(feed, tight_limits):
    event_seconds = [second for second in range(0, 5 * HOUR, 700) for _ in range(10)]
    feed.deliver_log(
        alerts.alert_sinks,
        [
            (0, make_log_line(second, ip, status=404))
            for second in event_seconds
            for ip in "ab"
        ],
    )
    expected_alerts = [
        (ip, timestamp_at(second), 10)
        for ip in "ab"
        for second in range(0, 5 * HOUR, 4200)
    ]
    assert collect_sorted(alerts.stored_alerts(feed.store)) == expected_alerts


def test_out_of_order_hits_go_to_late_arrivals_only_when_behind_watermark(feed, caplog):
    job = partial(visits.visit_sinks, disorder_seconds=60)
    feed.deliver_log(
        job,
        [
            (HOUR + 60, make_log_line(900)),
            (900, make_log_line(0)),
            (900, make_log_line(-1)),
        ],
    )
    assert collect_sorted(visits.stored_visits(feed.store).select("requests")) == [(2,)]
    assert collect_sorted(feed.store.read(LATE_ARRIVALS).select("line")) == [
        (make_log_line(-1),)
    ]
    assert "1 hits came after their visits were settled" in caplog.text
