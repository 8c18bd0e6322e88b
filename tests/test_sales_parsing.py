"""Tests for sales line parsing. The malformed lines are synthetic."""

import math
from datetime import date
from decimal import Decimal

from tests.support.frames import create_lines_df, collect_sorted
from tilltrail.operators.sales.parsing import (
    classify_lines,
    clean_sales,
    content_lines,
    count_skipped,
    parse_sales,
)
from tilltrail.operators.sales.totals import (
    reconcile_reports,
    totals_by_city,
    totals_by_city_year,
)


def read(spark, parser, lines, column):
    """Parse the lines and return the values of one column in input order."""
    return [
        value
        for _, value in collect_sorted(
            parser(create_lines_df(spark, lines)).select("line_id", column)
        )
    ]


def test_skips_blank_lines_and_headers_at_any_position(spark):
    lines = [
        None,
        "",
        " \t\x1a\x00",
        "DATE city product price",
        "\tDated Lyon pen 5",
        "\x01 up date \x1f",
        "\xa0",
    ]
    assert read(spark, content_lines, lines, "text") == ["up date", "\xa0"]
    assert read(spark, parse_sales, lines, "reject_reason") == [
        "short_line",
        "short_line",
    ]
    assert count_skipped(create_lines_df(spark, lines)) == 5


def test_parses_fields_by_position(spark):
    cases = {
        "2021-05-06 Lyon pen 12.5": ("2021-05-06", "Lyon", "pen", 12.5, "2021", None),
        "\t2021-05-06\tLyon \x0b pen\x0c4 extra words": (
            "2021-05-06",
            "Lyon",
            "pen",
            4.0,
            "2021",
            None,
        ),
        "2021-05-06  Lyon pen 4\x1a": ("2021-05-06", "Lyon", "pen", 4.0, "2021", None),
        "2021-05-06 Lyon pen 4\x1a note": (
            "2021-05-06",
            "Lyon",
            "pen",
            0.0,
            "2021",
            None,
        ),
        "2021-05-06 Le Mans pen 9": ("2021-05-06", "Le", "Mans", 0.0, "2021", None),
        "2021-05-06 Le\xa0Mans p\x01n 9": (
            "2021-05-06",
            "Le\xa0Mans",
            "p\x01n",
            9.0,
            "2021",
            None,
        ),
        "06/05/2021 Lyon pen 3": ("06/05/2021", "Lyon", "pen", 3.0, None, "bad_date"),
        "2021-05-06 Lyon pen": (None, "UNKNOWN", None, 0.0, None, "short_line"),
        "2021-05-06 Lyon pen \x1a": (None, "UNKNOWN", None, 0.0, None, "short_line"),
    }
    assert {
        row[1]: row[2:]
        for row in collect_sorted(parse_sales(create_lines_df(spark, cases)))
    } == cases


def test_lenient_price_parsing(spark):
    finite = {
        "-1e2": -100,
        "+7": 7,
        "7f": 7,
        "7.5D": 7.5,
        "12.": 12,
        ".5": 0.5,
        "0x1.8p6": 96,
        "0X.8P1f": 1,
    }
    infinite = {
        "Infinity": math.inf,
        "+Infinity": math.inf,
        "-Infinity": -math.inf,
        "1e999": math.inf,
    }
    invalid = [
        "12,5",
        "inf",
        "nan",
        "INFINITY",
        "NaNd",
        "0x10",
        "1_200",
        "٤٥٠",
        "5DH",
        ".",
        "-",
        "1e",
        "1\u2028",
    ]
    cases = finite | infinite | dict.fromkeys(invalid, 0)
    assert read(
        spark, parse_sales, [f"2021-05-06 Lyon pen {price}" for price in cases], "price"
    ) == [*cases.values()]
    assert all(
        map(math.isnan, read(spark, parse_sales, ["d c p NaN", "d c p -NaN"], "price"))
    )


def test_lenient_year_parsing(spark):
    cases = {
        "2021-02-30": "2021",
        "2021/05/06": "2021",
        "15012021": "1501",
        "0987-01-01": "987",
        "0987-02-30": "0987",
        "0987-1-1": "0987",
        "0004-02-29": "4",
        "202": None,
        "٢٠٢١-01-01": None,
    }
    assert read(
        spark, parse_sales, [f"{raw_date} Lyon pen 1" for raw_date in cases], "year"
    ) == [*cases.values()]


def test_strict_validation_outcomes(spark):
    cases = {
        "1970-01-01 Lyon pen 0": "clean",
        "2099-12-31 Lyon pen -999999999999.99": "clean",
        "2024-02-29 Lyon pen +1.5 note": "clean",
        "x Lyon pen": "short_line",
        "1969-12-31 Lyon pen 1": "bad_date",
        "2100-01-01 Lyon pen 1": "bad_date",
        "2023-02-29 Lyon pen junk": "bad_date",
        "2023-2-9 Lyon pen 1": "bad_date",
        "2023-02-09T10:00 Lyon pen 1": "bad_date",
        "2023-02-09 Lyon pen 1.234": "bad_price",
        "2023-02-09 Lyon pen 1.": "bad_price",
        "2023-02-09 Lyon pen 1e2": "bad_price",
        "2023-02-09 Lyon pen 1234567890123": "bad_price",
        "Date": "header",
        None: "blank",
    }
    assert read(spark, classify_lines, cases, "outcome") == [*cases.values()]
    assert [
        row[2:] for row in collect_sorted(clean_sales(create_lines_df(spark, cases)))
    ] == [
        (date(1970, 1, 1), "Lyon", "pen", Decimal("0.00")),
        (date(2099, 12, 31), "Lyon", "pen", Decimal("-999999999999.99")),
        (date(2024, 2, 29), "Lyon", "pen", Decimal("1.50")),
    ]


def test_city_and_city_year_reports_handle_malformed_lines_differently(spark):
    lines = [
        "2021-05-06 Lyon pen 2",
        "06/05/2021 Lyon pen 3",
        "too short",
        "2021 INVALID pen 4",
        "2022 A_B pen x",
    ]
    sales = parse_sales(create_lines_df(spark, lines))
    assert collect_sorted(totals_by_city(sales)) == [
        ("A_B", 0),
        ("INVALID", 4),
        ("Lyon", 5),
        ("UNKNOWN", 0),
    ]
    assert collect_sorted(totals_by_city_year(sales)) == [
        ("A_B", "2022", 0, 1),
        ("INVALID", "2021", 4, 1),
        ("Lyon", "2021", 2, 1),
    ]
    assert collect_sorted(reconcile_reports(sales))[2:] == [
        ("Lyon", 5, 2, 3, 0, 1),
        ("UNKNOWN", 0, 0, 0, 1, 0),
    ]
