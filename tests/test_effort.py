"""Test that shuffle and write volumes do not grow with store size, irrelevant hits or the square of visit size."""

import random

import numpy as np
import pytest

from tests.support.effort import measured
from tests.support.frames import (
    timestamp_at,
    create_df,
    make_log_line,
    make_log_rows,
    collect_sorted,
)
from tilltrail.jobs import resends, summaries
from tilltrail.jobs.runner import apply_batch
from tilltrail.operators.graphs.companions import top_companions
from tilltrail.operators.logs import failures, visits
from tilltrail.operators.logs.parsing import parse_hits
from tilltrail.session import temporary_settings
from tilltrail.sources.deliveries import Batch
from tilltrail.sources.store import Store
from tilltrail.sources.tables import SCHEMAS
from tilltrail.streaming import dedup


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def create_client_log_df(spark, client_ids):
    lines = [make_log_line(ip=f"c{client_id}") for client_id in client_ids]
    return create_df(
        spark, SCHEMAS["access_log"], make_log_rows(lines, first_id=client_ids[0] + 1)
    )


def create_exports_df(spark, table_name, file_ids):
    line = "2024-01-01 Pau pen 1"
    rows = [
        (
            (n, n, 1, timestamp_at(0), line)
            if table_name == "sales_text"
            else (n, 1, 1, timestamp_at(0), line)
        )
        for n in file_ids
    ]
    return create_df(spark, SCHEMAS[table_name], rows)


@pytest.mark.parametrize(
    "job", [summaries.merge_daily_summary, dedup.append_unseen_requests]
)
def test_small_batch_shuffle_volume_is_independent_of_store_size(spark, tmp_path, job):
    shuffle_counts = []
    for num_clients in (500, 5000):
        store = Store(spark, str(tmp_path / str(num_clients)))
        apply_batch(
            job,
            store,
            Batch(create_client_log_df(spark, range(num_clients)), ("history",)),
        )
        with measured(spark) as metrics:
            apply_batch(
                job,
                store,
                Batch(
                    create_client_log_df(
                        spark, range(num_clients - 10, num_clients + 10)
                    ),
                    ("new",),
                ),
            )
        shuffle_counts.append(metrics.shuffled_rows)
    assert 0 < shuffle_counts[1] < min(1.2 * shuffle_counts[0], 250)


def test_revision_upsert_rewrites_only_affected_file_range(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with measured(spark) as initial_load_metrics:
        apply_batch(
            resends.upsert_revisions,
            store,
            Batch(create_exports_df(spark, "sales_text", [1, 5000] * 2000), ("first",)),
        )
    files_before = set(resends.read_current_sales(store).inputFiles())
    with measured(spark) as revision_metrics:
        apply_batch(
            resends.upsert_revisions,
            store,
            Batch(create_exports_df(spark, "sales_resends", [1]), ("second",)),
        )
        resends.purge_superseded(store)
    assert max(initial_load_metrics.shuffled_rows, revision_metrics.shuffled_rows) < 100
    assert (
        spark.read.parquet(
            *files_before & set(resends.read_current_sales(store).inputFiles())
        ).count()
        == 2000
    )


@pytest.mark.parametrize(
    "analysis",
    [failures.error_recovery, visits.checkout_funnel, visits.page_transitions],
)
def test_irrelevant_hits_are_not_checkpointed_individually(spark, analysis):
    page_lines = [
        make_log_line(0, resource="/p/x", status=500),
        make_log_line(1, resource="/p/x"),
        make_log_line(2, resource="/basket"),
    ]
    asset_lines = [
        make_log_line(second, resource="/logo.png") for second in range(3000)
    ]
    with measured(spark) as metrics:
        assert (
            analysis(
                parse_hits(
                    create_df(
                        spark,
                        SCHEMAS["access_log"],
                        make_log_rows(page_lines + asset_lines),
                    )
                )
            ).count()
            == 1
        )
    assert metrics.checkpointed_rows < 20


def test_shuffle_volume_scales_linearly_for_overlapping_crawls(spark):
    shuffle_counts = []
    for num_products in (500, 2000):
        rng = random.Random(num_products)
        basket_items = [
            (visit, item)
            for visit in range(40)
            for item in rng.sample(range(num_products), num_products // 4)
        ]
        with measured(spark) as metrics:
            actual = collect_sorted(
                top_companions(
                    create_df(spark, "basket bigint, item bigint", basket_items),
                    5,
                    2,
                    small_size=100,
                )
            )
        shuffle_counts.append(metrics.shuffled_rows)

        incidence_matrix = np.zeros((num_products, 40), int)
        incidence_matrix[
            [item for _, item in basket_items], [visit for visit, _ in basket_items]
        ] = 1
        cooccurrences = (
            incidence_matrix
            @ incidence_matrix.T
            * (1 - np.eye(num_products, dtype=int))
        )
        top_items = np.argsort(-cooccurrences, axis=1, kind="stable")[:, :5]
        expected = [
            (item, other, cooccurrences[item, other], index + 1)
            for (item, index), other in np.ndenumerate(top_items)
        ]
        assert actual == sorted(row for row in expected if row[2] >= 2)
    assert shuffle_counts[1] < 5 * shuffle_counts[0]
