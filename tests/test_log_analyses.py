"""Tests for the log analyses, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from tests.support.frames import (
    timestamp_at,
    create_df,
    make_log_line,
    make_log_rows,
    collect_sorted,
)
from tilltrail.operators.logs import (
    abuse,
    audience,
    audits,
    failures,
    marketing,
    networks,
    traffic,
    visits,
)
from tilltrail.operators.logs.parsing import parse_hits
from tilltrail.sources.tables import SCHEMAS

HOUR, DAY = 3600, 86400
SATURDAY = date(2024, 3, 9)
SUNDAY = date(2024, 3, 10)


@pytest.fixture
def hits(spark):
    return lambda *lines: parse_hits(
        create_df(spark, SCHEMAS["access_log"], make_log_rows(lines))
    )


def test_gap_of_exactly_30_minutes_does_not_split_visit(hits):
    lines = [
        make_log_line(0, resource="/a"),
        make_log_line(1800, status=404),
        make_log_line(3600, resource="/b"),
        make_log_line(5401),
    ]
    assert [
        row[1:] for row in collect_sorted(visits.sessionize_hits(hits(*lines)))
    ] == [
        (timestamp_at(0), timestamp_at(3600), 3, 2, 1, "/a", "/b"),
        (timestamp_at(5401), timestamp_at(5401), 1, 1, 0, "/", "/"),
    ]


def test_landing_pages(hits):
    lines = [
        make_log_line(0, "a", "/x"),
        make_log_line(60, "a", "/y"),
        make_log_line(0, "b", "/x"),
        make_log_line(0, "c", "/x", 404),
    ]
    assert collect_sorted(visits.landing_pages(hits(*lines))) == [
        ("/x", 2, 1, 50.0, 1.5, 30.0)
    ]


def test_non_page_hits_extend_visit_between_page_views(hits, any_limits):
    initial_lines = [
        make_log_line(0, resource="/a"),
        *(make_log_line(second, status=404) for second in (1, 1799, 3599)),
    ]
    lines = [
        *initial_lines,
        make_log_line(5399, resource="/b"),
        make_log_line(7200, resource="/a"),
        make_log_line(7200, resource="/c"),
    ]
    assert collect_sorted(visits.page_transitions(hits(*lines))) == [
        ("/a", "/b", 1, 0.5, 5399.0),
        ("/a", "/c", 1, 0.5, 0.0),
    ]


def test_funnel_stages_count_only_in_order_and_within_a_visit(hits, any_limits):
    def make_client_lines(ip, *steps):
        return [
            make_log_line(second, ip, path, method="POST" if "pay" in path else "GET")
            for second, path in steps
        ]

    lines = make_client_lines("buyer", (0, "/p/x"), (0, "/basket"), (1800, "/logo.png"))
    lines += make_client_lines("buyer", (3600, "/checkout"), (3601, "/checkout/pay"))
    lines += make_client_lines("muddled", (0, "/basket"), (0, "/p/x"), (1, "/checkout"))
    lines += make_client_lines("slow", (0, "/p/x"), (1801, "/basket"))
    assert collect_sorted(visits.checkout_funnel(hits(*lines))) == [
        (SATURDAY, 4, 3, 1, 1, 1)
    ]


def test_hourly_traffic_fills_missing_hours_with_zeros(hits):
    lines = [
        make_log_line(0, "a"),
        make_log_line(HOUR - 1, "a", status=400),
        make_log_line(2 * HOUR, "b", status=399),
    ]
    assert [
        row[1:] for row in collect_sorted(traffic.hourly_traffic(hits(*lines)))
    ] == [
        (timestamp_at(0), 2, 1, 50.0, 20, 1),
        (timestamp_at(HOUR), 0, 0, 0.0, 0, 0),
        (timestamp_at(2 * HOUR), 1, 0, 0.0, 10, 1),
    ]


def test_daily_top_resources_include_previous_day_rank(hits):
    lines = [make_log_line(0, resource=path) for path in ("/a", "/a", "/b", "/c")] + [
        make_log_line(DAY, resource="/c")
    ]
    assert collect_sorted(traffic.daily_top_resources(hits(*lines), k=1)) == [
        (SATURDAY, 1, "/a", 2, None, 0),
        (SUNDAY, 1, "/c", 1, 3, 1),
    ]


def test_route_health(hits):
    responses = [(200, 1), (499, 2), (500, 3), (200, 40)]
    lines = [
        make_log_line(resource=f"/api/{size}", status=status, size=size)
        for status, size in responses
    ]
    assert [row[2:] for row in collect_sorted(traffic.route_health(hits(*lines)))] == [
        (4, 1, 1, 50.0, 46, 2, 40)
    ]


def test_incident_requires_5_hits_and_20_percent_server_errors_per_window(hits):
    def make_window_lines(index, success_count, path):
        return [make_log_line(300 * index)] * success_count + [
            make_log_line(300 * index + 299, f"c{index}", path, 503)
        ]

    lines = (
        make_window_lines(0, 4, "/b")
        + make_window_lines(1, 4, "/a")
        + make_window_lines(2, 5, "/c")
        + make_window_lines(3, 3, "/d")
    )
    assert collect_sorted(failures.detect_error_incidents(hits(*lines))) == [
        (timestamp_at(0), timestamp_at(600), 10, 2, 2, "/a")
    ]


def test_recovery_is_the_first_strictly_later_success_of_the_same_request(
    hits, any_limits
):
    lines = [
        make_log_line(0, status=500),
        make_log_line(0),
        make_log_line(1, method="PUT"),
        make_log_line(1, "other"),
        make_log_line(7),
    ]
    lines += [make_log_line(7), make_log_line(8, status=503)]
    recovery_df = failures.error_recovery(hits(*lines)).select(
        "line_id", "recovery_line_id", "wait_seconds"
    )
    assert collect_sorted(recovery_df) == [(1, 5, 7), (7, None, None)]


def test_broken_links(hits):
    lines = [
        make_log_line(second, ip, "/old", 410, referrer=f"http://x/page?{ip}")
        for second, ip in ((5, "a"), (9, "b"))
    ]
    lines += [
        make_log_line(1, resource="/old"),
        make_log_line(2, resource="/old", status=301),
        make_log_line(3, "c", "/typo", 404),
    ]
    assert collect_sorted(failures.find_broken_links(hits(*lines))) == [
        (
            "/old",
            "http://x/page",
            2,
            2,
            timestamp_at(5),
            timestamp_at(9),
            timestamp_at(1),
        )
    ]


def test_peak_rate_window_spans_less_than_60_seconds(hits):
    lines = [make_log_line(second) for second in (0, 30, 60, 89, 90)]
    assert collect_sorted(abuse.client_peak_rates(hits(*lines))) == [
        ("10.0.0.1", 5, 3, timestamp_at(30))
    ]


def test_gap_of_exactly_10_minutes_does_not_split_signin_attack(hits):
    def make_signin_attempts(ip, interval, success_delay):
        responses = [
            *((attempt * interval, 401) for attempt in range(5)),
            (4 * interval + success_delay, 302),
        ]
        return [
            make_log_line(second, ip, "/account/signin", status, "POST")
            for second, status in responses
        ]

    lines = (
        make_signin_attempts("in", 600, 600)
        + make_signin_attempts("out", 600, 601)
        + make_signin_attempts("slow", 601, 1)
    )
    assert collect_sorted(abuse.detect_signin_attacks(hits(*lines))) == [
        (1, "in", timestamp_at(0), timestamp_at(2400), 5, True),
        (7, "out", timestamp_at(0), timestamp_at(2400), 5, False),
    ]


def test_network_lookup_uses_longest_prefix_and_zero_prefix_matches_all_ipv4(
    spark, hits
):
    blocks = [
        ("9.9.9.9/0", "World"),
        ("10.0.0.0/8", "Wide"),
        ("10.0.0.77/24", "Narrow"),
        ("10.0.0.0/33", "Broken"),
    ]
    hits_df = hits(
        *(
            make_log_line(ip=ip)
            for ip in ("10.0.0.255", "10.0.1.0", "255.1.1.1", "0.0.0.0", "10.0.0.256")
        )
    )
    traffic_df = networks.traffic_by_network(
        hits_df, create_df(spark, SCHEMAS["network_blocks"], blocks)
    )
    assert [row[:2] for row in collect_sorted(traffic_df)] == [
        ("NOT_IPV4", 1),
        ("Narrow", 1),
        ("Wide", 1),
        ("World", 2),
    ]


def test_delivery_audit_finds_duplicates_gaps_and_hits_over_an_hour_late(spark):
    deliveries = [(2, 0), (2, HOUR), (3, HOUR + 1), (70, 0), (73, 0)]
    rows = [
        (n, "web01", 7, line_no, timestamp_at(arrival), make_log_line(0))
        for n, (line_no, arrival) in enumerate(deliveries)
    ]
    assert collect_sorted(
        audits.audit_delivery(create_df(spark, SCHEMAS["access_log"], rows))
    ) == [(7, 5, 1, 69, 66, 1)]


def test_delivery_lag(hits):
    lines = [make_log_line(-lag) for lag in (-5, 10, HOUR, HOUR + 1)]
    assert collect_sorted(audits.delivery_lag(hits(*lines))) == [
        ("web01", SATURDAY, 4, 25.0, -5, 10, HOUR + 1, HOUR + 1)
    ]


def test_active_clients_use_rolling_7_and_28_day_windows(hits):
    daily_counts = [
        row[1:]
        for row in collect_sorted(
            audience.active_clients(
                hits(make_log_line(0, "a"), make_log_line(28 * DAY, "b"))
            )
        )
    ]
    assert daily_counts == [
        (1, 1, 1, 1),
        *[(0, 1, 1, 0)] * 6,
        *[(0, 0, 1, 0)] * 21,
        (1, 1, 1, 1),
    ]


def test_weekly_retention(hits):
    lines = [
        make_log_line(0, "a"),
        make_log_line(DAY, "b"),
        make_log_line(9 * DAY, "a"),
        make_log_line(9 * DAY, "c"),
    ]
    assert collect_sorted(audience.weekly_retention(hits(*lines))) == [
        (date(2024, 3, 4), 0, 2, 2, 100.0),
        (date(2024, 3, 4), 1, 2, 0, 0.0),
        (date(2024, 3, 4), 2, 2, 1, 50.0),
        (date(2024, 3, 18), 0, 1, 1, 100.0),
    ]


def test_referrer_attribution_window_is_exactly_7_days(hits):
    payments = [
        make_log_line(second, resource="/checkout/pay", method="POST")
        for second in (-1, 0, 7 * DAY, 7 * DAY + 1)
    ]
    referral = make_log_line(0, referrer="HTTPS://www.Search.example/q")
    assert collect_sorted(
        marketing.referrer_attribution(hits(*payments, referral))
    ) == [
        ("(direct)", 0, 0, 2),
        ("search.example", 1, 1, 2),
    ]
