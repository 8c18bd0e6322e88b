"""Test that sketches and samples stay within their documented error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support.frames import (
    create_lines_df,
    make_log_line,
    sql_rows,
    collect_sorted,
)
from tilltrail.catalog import QUERIES
from tilltrail.operators.logs.parsing import parse_hits
from tilltrail.operators.logs.queries import load_requests
from tilltrail.operators.logs.sampling import sample_by_status
from tilltrail.operators.logs.sketches import (
    find_heavy_hitters,
    estimate_section_overlap,
    estimate_size_quantiles,
)
from tilltrail.session import temporary_settings


@pytest.fixture(scope="module", params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def hits(data_dir):
    return sql_rows("hits", data_dir)


@pytest.fixture(scope="module")
def requests(data_dir):
    return sql_rows("log_parse", data_dir)


def is_within_tolerance(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_distinct_client_estimates_are_within_tolerance(spark, data_dir, hits):
    hits_by_period = defaultdict(list)
    first_day = min(hit["ts"] for hit in hits).date()
    for hit in hits:
        day = hit["ts"].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            hits_by_period[period].append(hit)

    rows = collect_sorted(QUERIES["approx_distinct_clients"](spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*period, len(period_hits)) for period, period_hits in hits_by_period.items()
    )
    for grain, period_start, _, *estimates in rows:
        for estimate, field in zip(estimates, ("ip", "resource")):
            exact_count = len(
                {hit[field] for hit in hits_by_period[grain, period_start]}
            )
            assert is_within_tolerance(estimate, exact_count, exact_count)


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir, requests):
    total = len(requests)
    counts = Counter(
        (field, request[field]) for request in requests for field in ("ip", "resource")
    )
    rows = collect_sorted(QUERIES["approx_heavy_hitters"](spark, data_dir))
    assert {row[:2] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.005 * total
    }
    for field, item, estimate, reported_total in rows:
        assert counts[field, item] >= 0.004 * total
        assert abs(estimate - counts[field, item]) <= 0.001 * total
        assert reported_total == total


def test_heavy_hitter_is_not_evicted_by_many_rare_values(spark):
    requests_df = spark.range(400_000).selectExpr(
        "if(id < 2000, 'early', string(id)) AS ip", "string(id) AS resource"
    )
    ((field, item, estimate, _),) = find_heavy_hitters(requests_df).collect()
    assert (field, item) == ("ip", "early") and abs(estimate - 2000) <= 400


def test_size_quantiles_are_within_tolerance(spark, data_dir, hits):
    sizes_by_group = defaultdict(list)
    for hit in hits:
        sizes_by_group[hit["ts"].date(), hit["status"]].append(hit["response_size"])

    rows = collect_sorted(QUERIES["approx_size_quantiles"](spark, data_dir))
    assert [row[:2] for row in rows] == sorted(sizes_by_group)
    for day, status, count, *quantiles, max_size in rows:
        sizes = sorted(sizes_by_group[day, status])
        assert (count, max_size) == (len(sizes), sizes[-1])
        for size, q in zip(quantiles, (0.5, 0.9, 0.99)):
            assert (
                size
                in sizes[
                    max(math.floor((q - 0.005) * count) - 1, 0) : math.ceil(
                        (q + 0.005) * count
                    )
                ]
            )


def test_size_quantiles_when_group_exceeds_sketch_capacity(spark):
    hits_df = spark.range(1, 500_001).selectExpr(
        "id AS response_size", "200 AS status", "TIMESTAMP_NTZ '2024' AS ts"
    )
    row = estimate_size_quantiles(hits_df).first()
    assert (
        row[3:6] == pytest.approx((250_000, 450_000, 495_000), abs=2_500)
        and row.size_max == 500_000
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("approx_")]
)
def test_sketch_merge_handles_empty_partitions(spark, awkward_dir, name):
    expected = collect_sorted(QUERIES[name](spark, awkward_dir))
    with temporary_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "9k",
        },
    ):
        assert collect_sorted(QUERIES[name](spark, awkward_dir)) == expected


def test_size_quantiles_preserve_64_bit_precision(spark):
    size = 2**62 + 1
    assert (
        estimate_size_quantiles(
            parse_hits(create_lines_df(spark, [make_log_line(size=size)]))
        ).first()[3:]
        == (size,) * 4
    )


def test_section_overlap_is_within_tolerance(spark, data_dir, hits):
    ips_by_section = defaultdict(list)
    for hit in hits:
        if hit["is_page_view"] and hit["path"].startswith("/"):
            ips_by_section["/" + hit["path"].split("/")[1]].append(hit["ip"])
    total_views = sum(map(len, ips_by_section.values()))
    audiences = {
        section: set(ips)
        for section, ips in ips_by_section.items()
        if 100 * len(ips) >= total_views
    }

    rows = collect_sorted(QUERIES["approx_section_overlap"](spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for section_a, section_b, intersection_estimate, union_estimate in rows:
        union_size = len(audiences[section_a] | audiences[section_b])
        assert is_within_tolerance(
            intersection_estimate,
            len(audiences[section_a] & audiences[section_b]),
            union_size,
        ) and is_within_tolerance(union_estimate, union_size, union_size)


def test_section_overlap_when_audiences_exceed_sketch_capacity(spark):
    section_a_df = spark.range(0, 200_000).selectExpr(
        "string(id) AS ip", "'/a/x' AS path", "true AS is_page_view"
    )
    section_b_df = spark.range(150_000, 300_000).selectExpr(
        "string(id)", "'/b'", "true"
    )
    ((_, _, intersection_estimate, union_estimate),) = estimate_section_overlap(
        section_a_df.union(section_b_df)
    ).collect()
    assert is_within_tolerance(
        intersection_estimate, 50_000, 300_000
    ) and is_within_tolerance(union_estimate, 300_000, 300_000)


def test_sample_is_stratified_by_status(spark, data_dir, requests):
    rows = collect_sorted(QUERIES["log_status_sample"](spark, data_dir))
    for status in {request["status"] for request in requests}:
        stratum = sorted(
            (r["line_id"], r["ip"], r["resource"])
            for r in requests
            if r["status"] == status
        )
        sample_size = min(len(stratum), 100)
        sample = [row for row in rows if row[0] == status]
        assert [(row[1], row[5]) for row in sample] == [
            (slot, len(stratum) / sample_size) for slot in range(1, sample_size + 1)
        ]
        assert [row[2:5] for row in sample] == sorted(
            set(stratum) & {row[2:5] for row in sample}
        )
        if len(stratum) >= 200:
            assert (
                25 <= sum(row[2:5] < stratum[len(stratum) // 2] for row in sample) <= 75
            )


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    requests_df = load_requests(spark, sample_dir)
    sample = collect_sorted(sample_by_status(requests_df))
    assert (
        collect_sorted(sample_by_status(requests_df.repartition(5, "resource")))
        == sample
    )
    assert collect_sorted(sample_by_status(requests_df, seed=1)) != sample
