"""Tests that incremental jobs neither lose nor duplicate rows, regardless of batch boundaries, reruns or failures."""

from datetime import date
from functools import partial

import pytest

from tests.support.faults import stop_at_commit
from tests.support.frames import (
    START_TIME,
    assert_df_matches,
    timestamp_at,
    create_df,
    make_log_line,
    make_log_rows,
    run_reference_sql,
    collect_sorted,
)
from tilltrail.jobs import ingest, profiles, resends, retention, summaries
from tilltrail.jobs.runner import apply_batch
from tilltrail.operators.logs.sketches import estimate_distinct_counts
from tilltrail.operators.logs.visits import sessionize_hits
from tilltrail.sources.deliveries import (
    Batch,
    split_by_arrival,
    discover_new_file_batches,
)
from tilltrail.sources.store import Store
from tilltrail.sources.tables import SCHEMAS, read_table, get_table_path

DAY = 86400

# Maps each reference SQL name to (input table, job, result reader).
JOBS = {
    "sales_ingest_job": ("sales_text", ingest.ingest_sales, ingest.loaded_sales),
    "log_ingest_job": ("access_log", ingest.ingest_log, ingest.loaded_log_summary),
    "sales_totals_merge_job": (
        "sales_text",
        summaries.merge_sales_totals,
        lambda store: store.read(summaries.SALES_TOTALS),
    ),
    "log_daily_summary_merge_job": (
        "access_log",
        summaries.merge_daily_summary,
        lambda store: store.read(summaries.DAILY_SUMMARY),
    ),
    "log_client_profile_upsert_job": (
        "access_log",
        profiles.upsert_client_profiles,
        profiles.client_profiles,
    ),
}


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens the test store to simulate a new run."""
    return lambda: Store(spark, str(tmp_path / "store"))


def make_log_batch(spark, name, lines):
    return Batch(create_df(spark, SCHEMAS["access_log"], make_log_rows(lines)), (name,))


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_apply_exactly_once_despite_failures(
    spark, awkward_dir, reopen, name
):
    table, job, read_result = JOBS[name]
    early_batch, late_batch = split_by_arrival(
        read_table(spark, awkward_dir, table), count=2
    )
    with stop_at_commit("after"):
        apply_batch(job, reopen(), late_batch)
    apply_batch(job, reopen(), late_batch)

    result_before_failure = repr(collect_sorted(read_result(reopen())))
    with stop_at_commit("before"):
        apply_batch(job, reopen(), early_batch)
    assert repr(collect_sorted(read_result(reopen()))) == result_before_failure

    for batch in (early_batch, late_batch, early_batch):
        apply_batch(job, reopen(), batch)
    assert_df_matches(read_result(reopen()), run_reference_sql(name, awkward_dir))


def test_compaction_preserves_profiles(spark, awkward_dir, reopen):
    for batch in split_by_arrival(
        read_table(spark, awkward_dir, "access_log"), count=5
    ):
        apply_batch(
            partial(profiles.upsert_client_profiles, batches_per_fold=2),
            reopen(),
            batch,
        )
    assert_df_matches(
        profiles.client_profiles(reopen()),
        run_reference_sql("log_client_profile_upsert_job", awkward_dir),
    )


def test_ingested_hits_support_downstream_analyses(awkward_dir, reopen):
    apply_batch(
        ingest.ingest_log,
        reopen(),
        *discover_new_file_batches(
            reopen(), get_table_path(awkward_dir, "access_log"), "access_log"
        ),
    )
    expected = run_reference_sql("log_parse_combined", awkward_dir)
    assert_df_matches(
        reopen().read(ingest.HITS).select(expected.column_names), expected
    )
    assert_df_matches(
        sessionize_hits(reopen().read(ingest.HITS)),
        run_reference_sql("log_visits", awkward_dir),
    )


def test_quarantines_malformed_log_lines_with_reason(spark, reopen):
    # Deliberately malformed lines.
    malformed_lines = {
        None: "blank",
        "junk": "bad_layout",
        make_log_line(size="1k"): "bad_number",
        make_log_line().replace("Mar", "mars"): "bad_time",
    }
    apply_batch(
        ingest.ingest_log,
        reopen(),
        make_log_batch(spark, "only", [*malformed_lines, make_log_line()]),
    )
    assert (
        dict(reopen().read(ingest.LOG_QUARANTINE).select("line", "reason").collect())
        == malformed_lines
    )
    assert reopen().partitions(ingest.HITS) == [str(START_TIME.date())]


def test_ingest_does_not_commit_on_row_count_mismatch(spark, reopen, monkeypatch):
    original_parse = ingest.try_parse_hits
    monkeypatch.setattr(
        ingest,
        "try_parse_hits",
        lambda lines: original_parse(lines).filter("line_id > 1"),
    )
    with pytest.raises(ingest.RowCountError):
        apply_batch(
            ingest.ingest_log,
            reopen(),
            make_log_batch(spark, "only", [make_log_line(), make_log_line()]),
        )
    assert reopen().applied().isEmpty() and reopen().read(ingest.HITS).isEmpty()


def test_late_line_rewrites_only_its_date_partition(spark, reopen):
    apply_batch(
        summaries.merge_daily_summary,
        reopen(),
        make_log_batch(spark, "first", [make_log_line(0), make_log_line(DAY)]),
    )
    first_day, second_day = reopen().partitions(summaries.DAILY_SUMMARY)
    second_day_files = reopen().read(summaries.DAILY_SUMMARY, [second_day]).inputFiles()

    apply_batch(
        summaries.merge_daily_summary,
        reopen(),
        make_log_batch(spark, "late", [make_log_line(5, status=500)]),
    )
    assert (
        reopen().read(summaries.DAILY_SUMMARY, [second_day]).inputFiles()
        == second_day_files
    )
    assert collect_sorted(reopen().read(summaries.DAILY_SUMMARY, [first_day])) == [
        (START_TIME.date(), "web01", 2, 1, 50.0, 20, 1)
    ]


def test_daily_sketches_merge_across_batches(spark, reopen):
    for batch_name, clients in (("first", "ab"), ("second", "bc"), ("second", "bc")):
        apply_batch(
            summaries.merge_sketches,
            reopen(),
            make_log_batch(spark, batch_name, [make_log_line(ip=ip) for ip in clients]),
        )
    sketches = reopen().read(summaries.DAILY_SKETCHES)
    assert sketches.count() == 1
    assert {row[2:] for row in estimate_distinct_counts(sketches).collect()} == {
        (4, 3, 1)
    }


def test_revision_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, reopen
):
    first_exports = Batch(
        read_table(spark, awkward_dir, "sales_text"), ("first exports",)
    )
    early_batch, late_batch = split_by_arrival(
        read_table(spark, awkward_dir, "sales_resends"), count=2
    )
    apply_batch(resends.upsert_revisions, reopen(), late_batch)
    with stop_at_commit("before"):
        apply_batch(resends.upsert_revisions, reopen(), early_batch)
    for batch in (
        early_batch,
        first_exports,
        Batch(late_batch.rows, ("late, under another name",)),
    ):
        apply_batch(resends.upsert_revisions, reopen(), batch)
    expected = run_reference_sql("sales_resend_upsert_job", awkward_dir)
    assert_df_matches(resends.read_current_sales(reopen()), expected)

    assert (
        spark.read.parquet(*resends.read_current_sales(reopen()).inputFiles()).count()
        > expected.num_rows
    )
    resends.purge_superseded(reopen())
    assert_df_matches(
        spark.read.parquet(*resends.read_current_sales(reopen()).inputFiles()), expected
    )


def test_stale_revision_does_not_restore_withdrawn_file(spark, reopen):
    for revision, line in (
        (1, "2024-01-01 Lyon pen 1"),
        (3, "date city product price"),
        (2, "2024-01-01 Lyon pen 2"),
    ):
        revision_df = create_df(
            spark, SCHEMAS["sales_resends"], [(7, revision, 1, timestamp_at(0), line)]
        )
        apply_batch(
            resends.upsert_revisions,
            reopen(),
            Batch(revision_df, (f"revision {revision}",)),
        )
        assert resends.read_current_sales(reopen()).count() == (
            1 if revision == 1 else 0
        )


def test_retention_archives_expired_hits_exactly_once(spark, reopen):
    today = timestamp_at(15 * DAY).date()
    batch = make_log_batch(
        spark, "first", [make_log_line(0), make_log_line(1), make_log_line(DAY)]
    )
    store = reopen()
    apply_batch(ingest.ingest_log, store, batch)
    retained_files = store.read(ingest.HITS, ["2024-03-10"]).inputFiles()

    with stop_at_commit("before"):
        retention.expire_hits(store, today)
    assert {row.tier for row in retention.summarize_tiers(reopen()).collect()} == {
        "detail"
    }

    retention.expire_hits(store, today)
    assert store.read(ingest.HITS).inputFiles() == retained_files
    assert not any("table=hits" in folder for folder in store.unused_folders())

    for next_batch in (batch, make_log_batch(spark, "late", [make_log_line(2)])):
        apply_batch(ingest.ingest_log, reopen(), next_batch)
        retention.expire_hits(reopen(), today)
    assert collect_sorted(retention.summarize_tiers(reopen())) == [
        (date(2024, 3, 9), 200, "archive", 3, 30),
        (date(2024, 3, 10), 200, "detail", 1, 10),
    ]


def test_retention_keeps_detail_rows_on_archive_count_mismatch(
    spark, reopen, monkeypatch
):
    store = reopen()
    apply_batch(
        ingest.ingest_log,
        store,
        make_log_batch(spark, "only", [make_log_line(), make_log_line(status=404)]),
    )
    original_status_counts = retention._status_counts
    monkeypatch.setattr(
        retention,
        "_status_counts",
        lambda hits: original_status_counts(hits.filter("status = 200")),
    )
    with pytest.raises(ingest.RowCountError):
        retention.expire_hits(store, date(2030, 1, 1))
    assert reopen().read(ingest.HITS).count() == 2
