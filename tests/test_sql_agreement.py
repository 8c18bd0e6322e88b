"""Tests that each query matches its DuckDB reference SQL, if it has any, and handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.frames import (
    LOW_LIMITS_CONF,
    assert_df_matches,
    run_reference_sql,
    write_tables,
)
from tilltrail.catalog import QUERIES
from tilltrail.cross_checks import has_sql
from tilltrail.session import temporary_settings

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


def on_realistic_tables(spark, data_dirs, name):
    assert_df_matches(
        QUERIES[name](spark, data_dirs["realistic"]),
        run_reference_sql(name, data_dirs["realistic"]),
    )


def on_awkward_tables(spark, data_dirs, name):
    expected = run_reference_sql(name, data_dirs["awkward"])
    assert expected.num_rows > 0
    assert_df_matches(QUERIES[name](spark, data_dirs["awkward"]), expected)


def with_the_plans_for_large_data(spark, data_dirs, name):
    with temporary_settings(spark, LOW_LIMITS_CONF):
        on_awkward_tables(spark, data_dirs, name)


def on_empty_tables(spark, data_dirs, name):
    result = QUERIES[name](spark, data_dirs["empty"])
    if has_sql(name):
        assert_df_matches(result, run_reference_sql(name, data_dirs["empty"]))
    else:
        assert result.collect() == (
            [("/", 0, None)] if name == "log_click_depth" else []
        )


CASES = [
    (check, name)
    for check in (
        on_realistic_tables,
        on_awkward_tables,
        with_the_plans_for_large_data,
        on_empty_tables,
    )
    for name in (QUERIES if check is on_empty_tables else QUERIES_WITH_SQL)
]


@pytest.fixture(scope="module")
def running_checks(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    """Run the selected cases concurrently in separate sessions, since one case on small tables leaves most cores idle."""
    data_dirs = {
        "realistic": sample_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("e")),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["check"], case["name"]): pool.submit(
            case["check"], spark.newSession(), data_dirs, case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("check", "name"), CASES)
def test_query(running_checks, check, name):
    running_checks[check, name].result()
