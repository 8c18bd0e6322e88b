"""End-to-end tests for the text reports, from input files to output files."""

from pathlib import Path

from tests.support.frames import make_log_line
from tilltrail.jobs.reports import (
    write_city_report,
    write_city_year_report,
    write_log_report,
)
from tilltrail.session import temporary_settings


def run(spark, tmp_path, write_report, lines, **options):
    """Run a report job on the input lines and return the report and its output lines."""
    (tmp_path / "input.txt").write_text("\r\n".join(lines), encoding="utf-8")
    report = write_report(
        spark, str(tmp_path / "input.txt"), str(tmp_path / "reports"), **options
    )
    part_files = sorted(Path(report.path).glob("part-*"))
    return report, [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def test_city_report(spark, tmp_path):
    lines = [
        "date city product",
        "x Big pen 12345678.9",
        "x Half pen 0.125",
        "x Odd pen NaN",
        "x Odd pen 1",
        "END",
    ]
    _, output_lines = run(
        spark, tmp_path, write_city_report, [*lines, "x Sunk pen -Infinity"]
    )
    assert sorted(output_lines) == [
        "Big -> 12345678.90",
        "Half -> 0.13",
        "Odd -> NaN",
        "Sunk -> -Infinity",
        "UNKNOWN -> 0.00",
    ]


def test_rounding_uses_decimal_sum(spark, tmp_path):
    lines = ["x Half pen 0.7", "x Half pen 0.1", "x Half pen 0.005"]
    lines += ["x Nil pen 0.3", "x Nil pen -0.1", "x Nil pen -0.2"]
    assert sorted(run(spark, tmp_path, write_city_report, lines)[1]) == [
        "Half -> 0.81",
        "Nil -> 0.00",
    ]


def test_totals_are_returned_unrounded(spark, tmp_path):
    report, output_lines = run(
        spark,
        tmp_path,
        write_city_report,
        ["x Tiny pen 1e-12", "x Near pen 0.0049999999996"],
    )
    assert dict(report.rows.select("city", "total_sales").collect()) == {
        "Tiny": 1e-12,
        "Near": 0.0049999999996,
    }
    assert sorted(output_lines) == ["Near -> 0.00", "Tiny -> 0.00"]


def test_city_year_report(spark, tmp_path):
    lines = [
        "2021 𝒩ice pen 1",
        "2021 Ｎice pen NaN",
        "2022 A_1 pen 2",
        "2021 A_10 pen 3",
    ]
    lines += ["2021 A_1 pen 4", "x A_1 pen 5"]
    _, output_lines = run(
        spark,
        tmp_path,
        write_city_year_report,
        [*lines, "2021 Saint-Remy-en-Bouzemont pen 1e12"],
    )
    assert output_lines == [
        "A_1                  | 2021  ->          4.00 DH",
        "A_1                  | 2022  ->          2.00 DH",
        "A_10                 | 2021  ->          3.00 DH",
        "Saint-Remy-en-Bouzemont | 2021  ->  1000000000000.00 DH",
        "Ｎice                 | 2021  ->           NaN DH",
        "𝒩ice                 | 2021  ->          1.00 DH",
    ]


def test_report_is_globally_sorted_across_part_files(spark, tmp_path, tight_limits):
    lines = [f"{2000 + index % 7} City{index % 30} pen 1" for index in range(210)]
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        report, output_lines = run(
            spark, tmp_path, write_city_year_report, lines, currency="€"
        )
    assert len(list(Path(report.path).glob("part-*"))) > 1
    assert output_lines == sorted(output_lines) and output_lines[0].endswith("1.00 €")
    assert dict(report.rows.select("position", "report_line").collect()) == dict(
        enumerate(output_lines, 1)
    )


def test_log_report(spark, tmp_path):
    lines = [
        make_log_line(ip="b", status="0200"),
        make_log_line(ip="a", status=1000),
        make_log_line(ip="b", resource="/x"),
        "junk",
    ]
    _, output_lines = run(spark, tmp_path, write_log_report, lines, k=1)
    assert output_lines == [
        "total_requests: 3",
        "error_requests: 1",
        "error_pct: 33.33",
        "client b: 2 requests",
        "resource /: 2 requests",
        "status 200: 2 requests",
        "status 1000: 1 requests",
    ]


def test_empty_log_writes_zero_stats_to_new_directory_per_run(spark, tmp_path):
    (first_report, output_lines), (second_report, _) = (
        run(spark, tmp_path, write_log_report, []) for _ in range(2)
    )
    assert output_lines == ["total_requests: 0", "error_requests: 0", "error_pct: 0.00"]
    assert first_report.path != second_report.path
