"""Tests for the sales analyses, using small inputs and hand-computed expected results."""

from datetime import date, datetime

from tests.support.frames import (
    create_df,
    create_lines_df,
    make_log_line,
    collect_sorted,
)
from tilltrail.operators.logs.parsing import parse_hits
from tilltrail.operators.sales import cities, products, quality, trends
from tilltrail.operators.sales.parsing import clean_sales
from tilltrail.sources.tables import SCHEMAS


def create_sales_df(spark, *lines):
    return clean_sales(create_lines_df(spark, lines))


def create_uploads_df(spark, *files):
    """Create a ``sales_text`` DataFrame from (file ID, upload month in 2024, lines) tuples."""
    rows = [
        (file_id, datetime(2024, month, 1), line)
        for file_id, month, lines in files
        for line in lines
    ]
    return create_df(
        spark,
        SCHEMAS["sales_text"],
        [(n, file_id, n, *rest) for n, (file_id, *rest) in enumerate(rows, 1)],
    )


def test_file_quality(spark):
    mixed_lines = [
        "date city",
        "",
        None,
        "x y",
        "2024-02-30 Pau pen 1",
        "2024-01-01 Pau pen 1,5",
        "2024-01-01 Pau pen 1",
    ]
    assert collect_sorted(
        quality.file_quality(
            create_uploads_df(spark, (1, 1, mixed_lines), (2, 1, ["Date"]))
        )
    ) == [
        (1, 7, 2, 1, 1, 1, 1, 1, 75.0),
        (2, 1, 0, 1, 0, 0, 0, 0, 0.0),
    ]


def test_duplicate_files_match_on_line_frequencies_regardless_of_order(spark):
    pen = "2024-01-01 Pau pen 2"
    ink = "2024-01-01 Pau ink 5"
    uploads_df = create_uploads_df(
        spark,
        (1, 2, [ink, f" {pen}", "date", pen]),
        (2, 1, [pen, pen, ink]),
        (3, 3, [pen, ink, ink]),
    )
    assert collect_sorted(quality.find_duplicate_files(uploads_df)) == [(1, 2, 3, 9)]


def test_price_at_exactly_five_times_or_one_fifth_of_median_is_not_an_outlier(spark):
    pen_lines = [
        f"2024-01-01 Pau pen {price}" for price in (1.99, 2, 10, 10, 50, 50.01, 0, -99)
    ]
    low_volume_lines = [f"2024-01-01 Pau ink {price}" for price in (1, 1, 1, 99)]
    assert collect_sorted(
        quality.find_price_outliers(
            create_sales_df(spark, *pen_lines, *low_volume_lines)
        ).select("line_id", "median_amount")
    ) == [
        (0, 10),
        (5, 10),
    ]


def test_sale_matches_one_refund_of_same_price_on_or_after_sale_date(spark):
    matched_lines = ["2024-01-02 Pau ink -3", "2024-01-02 Pau ink 3"]
    double_refund_lines = [
        "2024-01-01 Pau pen 4",
        "2024-01-02 Pau pen -4",
        "2024-01-03 Pau pen -4",
        "2024-01-04 Pau pen 4",
    ]
    other_city_lines = ["2024-01-05 Lyon pen -4", "2024-01-06 Lyon pen -4"]
    assert collect_sorted(
        quality.find_unmatched_refunds(
            create_sales_df(
                spark, *matched_lines, *double_refund_lines, *other_city_lines
            )
        )
    ) == [
        ("Lyon", "pen", 4, 2, 2, 8, date(2024, 1, 5)),
        ("Pau", "pen", 4, 2, 1, 4, date(2024, 1, 3)),
    ]


def test_booking_delay_counts_calendar_months(spark):
    december_sale = "2023-12-31 Pau pen 2"
    uploads_df = create_uploads_df(
        spark,
        (1, 1, [december_sale] * 3 + ["2024-01-01 Pau pen 7"]),
        (2, 3, [december_sale]),
    )
    assert collect_sorted(quality.booking_delay(clean_sales(uploads_df))) == [
        (date(2023, 12, 1), 1, 3, 6, 75.0),
        (date(2023, 12, 1), 3, 1, 2, 100.0),
        (date(2024, 1, 1), 0, 1, 7, 100.0),
    ]


def test_rollup_counts_distinct_products_at_each_grain(spark):
    lines = [
        "2023-12-01 Pau pen 1",
        "2024-01-01 Pau pen 2",
        "2024-02-01 Pau pen 4",
        "2024-02-09 Pau ink 8",
    ]
    rollup_df = trends.rollup(create_sales_df(spark, *lines, "2024-02-01 Lyon pen 16"))
    assert collect_sorted(rollup_df.filter("city IS DISTINCT FROM 'Lyon'")) == [
        ("all", None, None, None, 5, 31, 2),
        ("city", "Pau", None, None, 4, 15, 2),
        ("city_month", "Pau", 2023, 12, 1, 1, 1),
        ("city_month", "Pau", 2024, 1, 1, 2, 1),
        ("city_month", "Pau", 2024, 2, 2, 12, 2),
        ("city_year", "Pau", 2023, None, 1, 1, 1),
        ("city_year", "Pau", 2024, None, 3, 14, 2),
        ("year", None, 2023, None, 1, 1, 1),
        ("year", None, 2024, None, 4, 30, 2),
    ]


def test_year_over_year_growth_is_null_when_prior_year_is_missing(spark):
    pau_lines = ["2021-01-01 Pau pen 10", "2023-01-01 Pau pen 30"]
    lyon_lines = ["2022-01-01 Lyon pen 20", "2023-01-01 Lyon pen 30"]
    assert collect_sorted(
        trends.year_over_year(create_sales_df(spark, *pau_lines, *lyon_lines))
    ) == [
        ("Lyon", 2022, 20, None, None, 100.0, 1),
        ("Lyon", 2023, 30, 20, 50.0, 50.0, 1),
        ("Pau", 2021, 10, None, None, 100.0, 1),
        ("Pau", 2023, 30, None, None, 50.0, 1),
    ]


def test_running_totals_use_7_day_window_and_reset_year_to_date(spark):
    lines = ["2023-12-26 Pau pen 1", "2024-01-01 Pau pen 2", "2024-01-02 Pau pen 4"]
    assert [
        row[2:]
        for row in collect_sorted(trends.running_totals(create_sales_df(spark, *lines)))
    ] == [
        (1, 1, 1, None),
        (2, 3, 2, 5),
        (4, 6, 6, 0),
    ]


def test_product_rankings_break_ties_by_name(spark):
    sales_df = create_sales_df(
        spark,
        *(
            f"2024-01-01 Pau {sale}"
            for sale in ("pen 1", "pen 1", "ink 2", "map 4", "cup 3", "cup -3")
        ),
    )
    assert [
        row[2:] for row in collect_sorted(products.top_products(sales_df, k=2))
    ] == [(1, "map", 4, 1), (2, "ink", 2, 1)]
    assert [row[1:] for row in collect_sorted(products.rank_by_revenue(sales_df))] == [
        ("ink", 2, 2, 6, 75.0),
        ("map", 4, 1, 4, 50.0),
        ("pen", 2, 3, 8, 100.0),
    ]


def test_views_vs_sales_only_includes_sales_on_dates_covered_by_log(spark):
    hits_df = parse_hits(
        create_lines_df(
            spark,
            [make_log_line(resource="/p/pen")] * 2 + [make_log_line(resource="/p/map")],
        )
    )
    sales_df = create_sales_df(
        spark, "2024-03-09 Pau pen 5", "2024-03-08 Pau pen 9", "2024-03-09 Pau ink 2"
    )
    monday = date(2024, 3, 4)
    assert collect_sorted(products.views_vs_sales(hits_df, sales_df)) == [
        ("ink", monday, 0, 0, 1, 2, None),
        ("map", monday, 1, 1, 0, 0, 0.0),
        ("pen", monday, 2, 1, 1, 5, 0.5),
    ]


def test_province_mapping_applies_from_effective_date(spark):
    directory_rows = [
        ("Pau", "Old", date(2024, 1, 2)),
        ("Pau", "Rival", date(2024, 6, 1)),
        ("Pau", "New", date(2024, 6, 1)),
    ]
    prices_by_day = {"2024-01-01": 1, "2024-01-02": 2, "2024-05-31": 4, "2024-06-01": 8}
    sales_df = create_sales_df(
        spark,
        *(f"{day} Pau pen {price}" for day, price in prices_by_day.items()),
        "2024-07-01 Lyon pen 16",
    )
    assert collect_sorted(
        cities.totals_by_province_year(
            sales_df, create_df(spark, SCHEMAS["city_directory"], directory_rows)
        )
    ) == [
        ("New", 2024, 1, 8, 1),
        ("Old", 2024, 2, 6, 1),
        ("UNKNOWN", 2024, 2, 17, 2),
    ]
