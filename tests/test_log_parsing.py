"""Tests for log line parsing. All addresses, users and malformed lines are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest

from tests.support.frames import create_lines_df, make_log_line, collect_sorted
from tilltrail.functions.numbers import bounded_int_pattern
from tilltrail.operators.logs import summary
from tilltrail.operators.logs.parsing import (
    REQUEST_OUTCOME,
    parse_hits,
    parse_requests,
    try_parse_hits,
)

SAMPLE_LINE = '10.1.1.1 - - [03/Mar/2022:01:02:03 +0100] "GET /a?b HTTP/1.1" 200 10'


def read(spark, parser, old, variants, *columns):
    """Parse ``SAMPLE_LINE`` with ``old`` replaced by each variant; map each to its column values, or None if dropped."""
    parsed_df = parser(
        create_lines_df(spark, [SAMPLE_LINE.replace(old, new) for new in variants])
    ).select("line_id", *columns)
    values_by_line_id = {row[0]: row[1:] for row in collect_sorted(parsed_df)}
    return {
        variant: values_by_line_id.get(line_id)
        for line_id, variant in enumerate(variants)
    }


def test_request_fields(spark):
    (row,) = collect_sorted(
        parse_requests(
            create_lines_df(spark, [SAMPLE_LINE, None, "", f" {SAMPLE_LINE}"])
        )
    )
    assert row == (
        0,
        SAMPLE_LINE,
        "10.1.1.1",
        "03/Mar/2022:01:02:03 +0100",
        "GET",
        "/a?b",
        200,
        10,
    )


def test_request_fields_are_free_text(spark):
    line = 'hôte - "u" [[junk] +9999] ""get" "\xa0 "" 200 10'
    (row,) = collect_sorted(parse_requests(create_lines_df(spark, [line])))
    assert row[2:] == ("hôte", "[junk] +9999", '"get"', '"\xa0', 200, 10)


@pytest.mark.parametrize("parser", [parse_requests, parse_hits])
def test_statuses_and_sizes(spark, parser):
    cases = {
        "304 -": (304, 0),
        "007 -5": (7, -5),
        "0 +0012": (0, 12),
        "200 10\tnote": (200, 10),
        "200 -\t5": (200, 0),
        "00000000002147483647 9223372036854775807": (2**31 - 1, 2**63 - 1),
        "200 -9223372036854775808": (200, -(2**63)),
    }
    dropped = [
        "2147483648 10",
        "200 9223372036854775808",
        "200 -9223372036854775809",
        "-200 10",
        "200  10",
        "200",
    ]
    cases |= dict.fromkeys(
        [*dropped, "200 1.5", "200 12k", "200 --", "200 +", "200 ١٠", "200 10\x1a"]
    )
    assert read(spark, parser, "200 10", cases, "status", "response_size") == cases


def test_request_outcome_reports_rejection_reason(spark):
    cases = {
        SAMPLE_LINE: "accepted",
        None: "blank",
        " \t": "blank",
        SAMPLE_LINE.replace("+", "-"): "negative_offset",
        SAMPLE_LINE.replace("+", "-") + "k": "bad_number",
        SAMPLE_LINE.replace("200", "99999999999"): "bad_number",
        SAMPLE_LINE.replace("200", "2x0"): "bad_layout",
        SAMPLE_LINE.replace("- -", "ident -"): "bad_layout",
        SAMPLE_LINE.replace(" HTTP/1.1", ""): "bad_layout",
        SAMPLE_LINE.replace("/a", "/a b"): "bad_layout",
        "\x1a": "bad_layout",
    }
    assert (
        dict(
            create_lines_df(spark, cases).selectExpr("line", REQUEST_OUTCOME).collect()
        )
        == cases
    )


def test_negative_utc_offsets_are_accepted_only_when_enabled(spark):
    lines_df = create_lines_df(spark, [SAMPLE_LINE.replace("+0100", "-0500")])
    assert parse_requests(lines_df).count() == 0
    assert (
        parse_requests(lines_df, allow_negative_offset=True).first().date_time
        == "03/Mar/2022:01:02:03 -0500"
    )


def test_hit_timestamps_are_validated_and_converted_to_utc(spark):
    cases = {
        "03/Mar/2022:01:02:03 -0330": (datetime(2022, 3, 3, 4, 32, 3),),
        "10/Mar/2024:02:30:00 +0000": (datetime(2024, 3, 10, 2, 30),),
        "01/Jan/1970:00:00:00 +1800": (datetime(1969, 12, 31, 6),),
        "31/Dec/2099:23:59:59 -1800": (datetime(2100, 1, 1, 17, 59, 59),),
    }
    invalid_times = [
        "24:00:00 +0000",
        "01:60:00 +0000",
        "01:02:60 +0000",
        "1:02:03 +0000",
        "01:02:03 +1801",
        "01:02:03 +0060",
    ]
    invalid_dates = [
        "3/Mar/2022",
        "03/mar/2022",
        "03/March/2022",
        "00/Mar/2022",
        "31/Dec/1969",
        "01/Jan/2100",
    ]
    cases |= dict.fromkeys(
        [f"03/Mar/2022:{time}" for time in invalid_times]
        + [f"{day}:01:02:03 +0000" for day in invalid_dates]
    )
    assert read(spark, parse_hits, "03/Mar/2022:01:02:03 +0100", cases, "ts") == cases


def test_parse_hits_accepts_only_valid_calendar_dates(spark):
    years = (1972, 2000, 2023)
    months = [date(year, month, 1) for year in years for month in range(1, 13)]
    date_strings = [f"{day:02}/{month:%b/%Y}" for month in months for day in range(33)]
    actual = read(spark, parse_hits, "03/Mar/2022", date_strings, "ts")
    timestamps = (
        datetime(year, 1, 1, 0, 2, 3) + timedelta(day)
        for year in years
        for day in range(366)
    )
    expected = {f"{ts:%d/%b/%Y}": ts for ts in timestamps if ts.year in years}
    assert {text: row[0] for text, row in actual.items() if row} == expected


def test_referrer_and_agent(spark):
    long_agent = '\\"' * 20_000
    cases = {
        '200 10 "r" "a b" 55 "edge"': ("r", "a b"),
        '200 10 "" "-"': (None, None),
        '200 10 "r\\" \\"" "a\\\\"glued': ('r\\" \\"', "a\\\\"),
        '200 10 "r" "\\\u2028"': ("r", "\\\u2028"),
        f'200 10 "r" "{long_agent}"': ("r", long_agent),
        '200 10 "r"': (None, None),
        '200 10 "r" "cut\\"': (None, None),
        '200 10 "r"  "a"': (None, None),
        '200 10\t"r" "a"': (None, None),
        '200 10\tx "r" "a"': (None, None),
    }
    assert read(spark, parse_hits, "200 10", cases, "referrer", "agent") == cases


def test_page_views(spark):
    cases = {
        'GET /a?b.c HTTP/1.1" 399': ("/a", True),
        'GET /api HTTP/1.1" 200': ("/api", True),
        'GET ?b HTTP/1.1" 200': ("", True),
        'GET /a.css HTTP/1.1" 200': ("/a.css", False),
        'GET /api/a HTTP/1.1" 200': ("/api/a", False),
        'get /a HTTP/1.1" 200': ("/a", False),
        'GET /a HTTP/1.1" 400': ("/a", False),
    }
    assert (
        read(spark, parse_hits, 'GET /a?b HTTP/1.1" 200', cases, "path", "is_page_view")
        == cases
    )


def test_try_parse_hits_keeps_malformed_lines(spark):
    parsed_df = try_parse_hits(
        create_lines_df(spark, [SAMPLE_LINE, None, "junk"])
    ).select("line_id", "ip", "status")
    assert collect_sorted(parsed_df) == [
        (0, "10.1.1.1", 200),
        (1, None, None),
        (2, None, None),
    ]


@pytest.mark.parametrize("limit", [7, 10, 255, 1000, 1090])
def test_bounded_int_pattern_matches_up_to_inclusive_limit(limit):
    pattern = re.compile(bounded_int_pattern(limit))
    for padding in ("", "000"):
        matched = [
            number
            for number in range(20 * limit)
            if pattern.fullmatch(f"{padding}{number}")
        ]
        assert matched == list(range(limit + 1))


def test_errors_start_at_400_and_error_rate_excludes_malformed_lines(spark):
    lines = [
        make_log_line(status=status) for status in (200, 200, 200, 399, 400, 999)
    ] + ["junk 500"]
    requests_df = parse_requests(create_lines_df(spark, lines))
    assert collect_sorted(
        summary.filter_error_requests(requests_df).select("status")
    ) == [(400,), (999,)]
    assert collect_sorted(summary.request_stats(requests_df)) == [(6, 2, 2 / 6 * 100)]
    assert [
        row.status for row in summary.status_distribution(requests_df).collect()
    ] == [200, 399, 400, 999]


def test_top_values_breaks_ties_lexicographically(spark):
    requests_df = parse_requests(
        create_lines_df(
            spark, [make_log_line(resource=f"/a?x={x}") for x in (9, 9, 5, 4, 3, 2, 10)]
        )
    )
    top_rows = summary.top_values(requests_df, "resource").collect()
    assert [row.resource for row in top_rows] == [
        "/a?x=9",
        "/a?x=10",
        "/a?x=2",
        "/a?x=3",
        "/a?x=4",
    ]
