"""Tests that the models are accurate on held-out data, avoid data leakage and handle insufficient training data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support.frames import (
    timestamp_at,
    create_df,
    create_lines_df,
    make_log_line,
    sql_rows,
    collect_sorted,
)
from tilltrail.models import queries, segments
from tilltrail.models.anomalies import detect_client_anomalies
from tilltrail.models.errors import score_hits, score_recent_hits
from tilltrail.models.forecast import compute_forecast_errors, forecast_monthly_sales
from tilltrail.models.robots import classify_robots, get_latest_verdicts, score_clients
from tilltrail.models.segments import segment_clients
from tilltrail.models.storage import load_json
from tilltrail.operators.logs.parsing import parse_hits, parse_requests
from tilltrail.operators.logs.queries import load_hits
from tilltrail.operators.sales.parsing import clean_sales
from tilltrail.sources.tables import SCHEMAS, read_table

DAY = 86400


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def test_forecast_outperforms_prior_year_baseline(spark, large_sample_dir):
    forecasts_df = queries.sales_monthly_forecast(spark, large_sample_dir)
    errors = compute_forecast_errors(forecasts_df)
    assert errors["forecast"] < 0.9 * errors["last_year"]

    totals = defaultdict(Counter)
    for sale in sql_rows("clean_sales", large_sample_dir):
        totals[sale["city"]][sale["sale_date"].replace(day=1)] += sale["amount"]
    test_months = sorted(set().union(*totals.values()))[-6:]
    assert [row[:4] for row in collect_sorted(forecasts_df)] == [
        (
            city,
            month,
            monthly_totals[month],
            monthly_totals[month.replace(year=month.year - 1)],
        )
        for city, monthly_totals in sorted(totals.items())
        if sum(month < test_months[0] for month in monthly_totals) >= 24
        for month in test_months
    ]


def test_forecast_outperforms_prior_year_baseline_on_small_sample(spark, sample_dir):
    errors = compute_forecast_errors(queries.sales_monthly_forecast(spark, sample_dir))
    assert errors["forecast"] < errors["last_year"]


def test_forecast_uses_oldest_year_of_eight_year_history(spark):
    def forecast_last_month(oldest_price):
        months = [date(2016 + index // 12, index % 12 + 1, 1) for index in range(102)]
        lines = [
            f"{month} Lyon pen {oldest_price if month.year == 2016 else 100}"
            for month in months
        ]
        return collect_sorted(
            forecast_monthly_sales(clean_sales(create_lines_df(spark, lines)))
        )[-1][4]

    assert (
        forecast_last_month(100) == pytest.approx(100) and forecast_last_month(50) > 105
    )


def test_k_means_warns_at_iteration_and_restart_limits(
    spark, sample_dir, monkeypatch, caplog
):
    for limit, value in {
        "_MAX_STARTS": 1,
        "_MAX_ITERATIONS": 1,
        "_GOOD_ENOUGH": 0,
    }.items():
        monkeypatch.setattr(segments, limit, value)
    queries.log_client_segments(spark, sample_dir)
    assert (
        "stopped after 1 iterations" in caplog.text
        and "None of 1 k-means runs" in caplog.text
    )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    def compute_amount(index):
        return 1000 * 1.01**index * (2 if index % 12 == 11 else 1)

    months = [date(2020 + index // 12, index % 12 + 1, 1) for index in range(36)]
    lines = [
        f"{month} Lyon pen {compute_amount(index):.2f}"
        for index, month in enumerate(months[:30])
    ]
    lines += [f"{month} Young pen 0" for month in months[7:]] + [
        f"{months[-1]} Lyon pen -77777"
    ]
    rows = collect_sorted(
        forecast_monthly_sales(clean_sales(create_lines_df(spark, lines)))
    )
    assert [row[:3] for row in rows] == [
        ("Lyon", month, -77777 if month == months[-1] else 0) for month in months[30:]
    ]
    assert [row[4] for row in rows] == pytest.approx(
        [compute_amount(index) for index in range(30, 36)], rel=1e-4
    )


def test_forecast_is_robust_to_price_outlier_and_zero_for_closed_shop(spark):
    months = [date(2020 + index // 12, index % 12 + 1, 1) for index in range(48)]
    lines = [f"{month} Lyon pen 100" for month in months] + [
        f"{month} Pau pen 1" for month in months[:30]
    ]
    sales_df = clean_sales(
        create_lines_df(spark, [*lines, f"{months[20]} Lyon pen 999999999999"])
    )
    forecasts = [row[4] for row in collect_sorted(forecast_monthly_sales(sales_df))]
    assert (
        forecasts[:6] == pytest.approx([100] * 6, rel=0.3) and forecasts[6:] == [0] * 6
    )


def test_latest_verdicts_and_train_test_split(spark):
    reviews = [
        *[
            ("changed", True, timestamp_at(0)),
            ("changed", False, timestamp_at(1)),
            ("changed", None, timestamp_at(8 * DAY)),
        ],
        *[("tied", False, timestamp_at(DAY)), ("tied", True, timestamp_at(DAY))] * 2,
        *[
            ("recent", False, timestamp_at(DAY + 1)),
            ("undecided", None, timestamp_at(0)),
        ],
    ]
    assert collect_sorted(
        get_latest_verdicts(create_df(spark, SCHEMAS["robot_reviews"], reviews))
    ) == [
        ("changed", False, "train"),
        ("recent", False, "test"),
        ("tied", True, "train"),
    ]


def test_robot_classifier_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, large_sample_dir, tmp_path
):
    hits_df = load_hits(spark, large_sample_dir)
    reviews_df = read_table(spark, large_sample_dir, "robot_reviews")
    scored_df = classify_robots(hits_df, reviews_df, str(tmp_path))
    test_rows = scored_df.filter("split = 'test'").collect()
    robot_scores = np.array([row.robot_score for row in test_rows if row.verdict])
    human_scores = np.array([row.robot_score for row in test_rows if not row.verdict])
    auc = (np.sign(robot_scores[:, None] - human_scores).mean() + 1) / 2
    assert auc > 0.85
    assert load_json(spark, str(tmp_path), "quality")["auc"] == pytest.approx(
        auc, abs=0.01
    )

    rescored_df = score_clients(hits_df, str(tmp_path))
    assert collect_as_dict(rescored_df, "ip", "robot_score") == collect_as_dict(
        scored_df, "ip", "robot_score"
    )


def test_robot_scores_are_independent_of_test_labels(spark, sample_dir, tmp_path):
    hits_df = load_hits(spark, sample_dir)
    reviews_df = read_table(spark, sample_dir, "robot_reviews")
    scored_df = classify_robots(hits_df, reviews_df, str(tmp_path / "first"))
    in_test_split = col("ip").isin(
        [row.ip for row in scored_df.filter("split = 'test'").collect()]
    )
    flipped_reviews_df = reviews_df.withColumn(
        "is_robot", col("is_robot") != in_test_split
    )
    flipped_scored_df = classify_robots(
        hits_df, flipped_reviews_df, str(tmp_path / "second")
    )
    assert collect_as_dict(flipped_scored_df, "ip", "verdict") != collect_as_dict(
        scored_df, "ip", "verdict"
    )
    assert collect_as_dict(flipped_scored_df, "ip", "robot_score") == pytest.approx(
        collect_as_dict(scored_df, "ip", "robot_score"), abs=1e-9
    )


def test_robot_classifier_handles_single_class_training_data(spark, tmp_path):
    hits_df = parse_hits(
        create_lines_df(spark, [make_log_line(ip="a"), make_log_line(ip="b")])
    )
    reviews_df = create_df(
        spark,
        SCHEMAS["robot_reviews"],
        [("a", True, timestamp_at(0)), ("absent", False, timestamp_at(9 * DAY))],
    )
    scored_df = classify_robots(hits_df, reviews_df, str(tmp_path))
    assert collect_as_dict(scored_df, "ip", "robot_score") == pytest.approx(
        {"a": 2 / 3, "b": 2 / 3}
    )


def test_error_model_outperforms_base_rate(spark, large_sample_dir, tmp_path):
    hits = sql_rows("hits", large_sample_dir)
    first_test_day = max(hit["ts"] for hit in hits).date() - timedelta(6)
    base_rate = np.mean(
        [hit["status"] >= 400 for hit in hits if hit["ts"].date() < first_test_day]
    )

    rows = collect_sorted(
        score_recent_hits(load_hits(spark, large_sample_dir), str(tmp_path))
    )
    assert [row[:2] for row in rows] == sorted(
        (hit["line_id"], hit["status"] >= 400)
        for hit in hits
        if hit["ts"].date() >= first_test_day
    )
    _, is_error, base_rates, probabilities = np.array(rows).T
    assert (
        np.allclose(base_rates, base_rate, rtol=1e-12)
        and 0 <= probabilities.min()
        and probabilities.max() <= 1
    )
    mean_squared_error = np.mean((probabilities - is_error) ** 2)
    assert mean_squared_error < 0.65 * np.mean((base_rate - is_error) ** 2)
    assert load_json(spark, str(tmp_path), "quality")[
        "model_squared_error"
    ] == pytest.approx(mean_squared_error)


def test_error_model_has_no_target_leakage(spark, tmp_path):
    training_lines = [
        make_log_line(resource="/gone", status=404),
        make_log_line(resource="/fine"),
    ] * 20

    def predict_probabilities(status):
        recent_lines = [
            make_log_line(7 * DAY, resource=path, status=status, size=status)
            for path in ("/gone", "/fine", "/new")
        ]
        hits_df = parse_hits(create_lines_df(spark, recent_lines + training_lines))
        probabilities = collect_as_dict(
            score_recent_hits(hits_df, str(tmp_path / str(status))),
            "line_id",
            "error_chance",
        )
        rescored_df = score_hits(
            hits_df.filter("line_id < 3"), str(tmp_path / str(status))
        )
        assert collect_as_dict(rescored_df, "line_id", "error_chance") == probabilities
        return probabilities

    probabilities = predict_probabilities(200)
    assert probabilities == predict_probabilities(500)
    assert (
        probabilities[0] > 0.9
        and probabilities[1] < 0.1
        and probabilities[2] == pytest.approx(0.5)
    )


def test_error_probabilities_are_zero_without_training_data(spark, tmp_path):
    hits_df = parse_hits(create_lines_df(spark, [make_log_line(status=500)]))
    assert collect_sorted(score_recent_hits(hits_df, str(tmp_path))) == [
        (0, True, 0.0, 0.0)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_client = defaultdict(list)
    for row in sql_rows("log_parse", data_dir):
        rows_by_client[row["ip"]].append(row)
    features = np.array(
        [
            [
                np.log(len(client_rows)),
                np.mean([row["status"] >= 400 for row in client_rows]),
                len({row["resource"] for row in client_rows}) / len(client_rows),
                np.mean([row["method"] == "POST" for row in client_rows]),
            ]
            for _, client_rows in sorted(rows_by_client.items())
        ]
    )
    rows = collect_sorted(queries.log_client_segments(spark, data_dir))
    assert [row[0] for row in rows] == sorted(rows_by_client) and np.allclose(
        [row[1:5] for row in rows], features
    )

    scaled_features = features / features.std(axis=0)
    labels = np.array([row[5] for row in rows])
    assert set(labels) == set(range(5))
    squared_distances = np.array(
        [
            (
                (scaled_features - scaled_features[labels == label].mean(axis=0)) ** 2
            ).sum(axis=1)
            for label in range(5)
        ]
    )
    assert np.mean(squared_distances.argmin(axis=0) == labels) >= 0.98
    assert labels.choose(squared_distances).sum() <= 0.45 * scaled_features.size


@pytest.mark.parametrize(
    ("statuses", "expected"), [([200, 200], [0, 0]), ([200, 500, 200], [0, 1, 0])]
)
def test_segmentation_handles_few_distinct_clients(spark, statuses, expected):
    lines = [
        make_log_line(ip=str(index), status=status)
        for index, status in enumerate(statuses)
    ]
    assert [
        row[-1]
        for row in collect_sorted(
            segment_clients(parse_requests(create_lines_df(spark, lines)))
        )
    ] == expected


def test_anomaly_detection_ranks_attackers_first_and_reports_top_feature(spark):
    # Synthetic traffic for each day: regular shoppers, one visitor with a single 404, and one attacker.
    lines = [
        make_log_line(day * DAY, f"shopper{index}", f"/p/{page}")
        for day in (0, 1)
        for index in range(60)
        for page in range(1 + index // 2)
    ]
    lines += [make_log_line(day * DAY, "unlucky", status=404) for day in (0, 1)]
    lines += [
        make_log_line(index, "scanner", f"/admin{index}", 404) for index in range(30)
    ]
    lines += [
        make_log_line(DAY + index, "harvester", f"/api/{index}") for index in range(30)
    ]
    rows = collect_sorted(
        detect_client_anomalies(parse_hits(create_lines_df(spark, lines)), k=3).drop(
            "log_date", "anomaly_score"
        )
    )
    assert len(rows) == 6
    assert rows[:2] == [
        (1, "harvester", 30, "api_share", 1.0),
        (1, "scanner", 30, "client_error_share", 1.0),
    ]
