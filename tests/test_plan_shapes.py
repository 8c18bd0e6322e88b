"""Tests for scans, shuffles and pushdowns in the physical query plans."""

import pytest

from tilltrail.catalog import QUERIES


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("sales_by_city", 1),
        ("sales_report_reconciliation", 1),
        ("sales_running_totals", 2),
        ("log_request_stats", 1),
        ("log_top_ips", 1),
        ("approx_heavy_hitters", 2),
        ("approx_size_quantiles", 2),
    ],
)
def test_plan_scans_line_column_once_with_expected_shuffle_count(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("FileScan") == plan.count("ReadSchema: struct<line:string>") == 1
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["log_parse", "log_error_requests", "log_parse_combined", "log_visits"]
)
def test_line_regex_is_evaluated_once(plan_of, name):
    operators = [line for line in plan_of(name).splitlines() if "FileScan" not in line]
    assert "".join(operators).count("RLIKE(line") == 1


def test_top_k_queries_apply_partial_limit_per_partition(plan_of):
    assert "TakeOrderedAndProject" in plan_of("log_top_resources")
    assert "row_number(), 5, Partial" in plan_of("sales_top_products")
    assert "row_number(), 100, Partial" in plan_of("log_status_sample")


def test_path_filter_is_pushed_down_to_scan(plan_of):
    assert "StringContains(line,/search)" in plan_of("log_search_terms")
