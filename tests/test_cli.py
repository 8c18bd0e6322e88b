"""Test the CLI in-process using the shared Spark session."""

import re
from pathlib import Path

import pytest

from tests.support.frames import (
    make_log_line,
    make_log_rows,
    collect_sorted,
    write_table,
)
from tilltrail.catalog import QUERIES
from tilltrail.cli import main
from tilltrail.jobs.retention import summarize_tiers
from tilltrail.models.robots import RobotModel
from tilltrail.sources.store import Store
from tilltrail.streaming.visits import stored_visits


@pytest.fixture
def inbox(tmp_path):
    write_table(
        tmp_path / "inbox" / "first.parquet",
        "access_log",
        make_log_rows([make_log_line(0), make_log_line(1)]),
    )
    return str(tmp_path / "inbox")


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and "None" not in descriptions.values()


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in text] == []


def test_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    main(["query", "log_top_ips", awkward_dir, "--output", str(tmp_path / "top")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "top"))) == collect_sorted(
        QUERIES["log_top_ips"](spark, awkward_dir)
    )


def test_report_prints_output_directory(spark, tmp_path, capsys):
    (tmp_path / "sales.txt").write_text("2024-01-01 Lyon pen 2.5")
    main(
        [
            "report",
            "sales-by-city",
            str(tmp_path / "sales.txt"),
            "--output",
            str(tmp_path),
        ]
    )
    output_dir = Path(capsys.readouterr().out.strip())
    assert (
        "".join(part.read_text() for part in output_dir.glob("part-*"))
        == "Lyon -> 2.50\n"
    )


def test_flags_are_passed_to_reports(spark, tmp_path, capsys):
    def run_report(name, lines, *flags):
        (tmp_path / "input.txt").write_text("\n".join(lines))
        main(
            [
                "report",
                name,
                str(tmp_path / "input.txt"),
                "--output",
                str(tmp_path),
                *flags,
            ]
        )
        return "".join(
            part.read_text()
            for part in sorted(Path(capsys.readouterr().out.strip()).glob("part-*"))
        )

    log_lines = [
        make_log_line(ip="east"),
        make_log_line(ip="west").replace("+0000", "-0500"),
    ]
    assert "total_requests: 1" in run_report("log-analysis", log_lines)
    output = run_report("log-analysis", log_lines, "--negative-offsets", "--top", "1")
    assert "total_requests: 2" in output and output.count("client ") == 1
    assert run_report(
        "sales-by-city-year", ["2024 Lyon pen 1"], "--currency", "EUR"
    ).endswith("1.00 EUR\n")
    with pytest.raises(SystemExit, match="does not take --top"):
        run_report("sales-by-city", [], "--top", "1")


def test_readme_library_examples_run(spark, inbox, tmp_path, capsys):
    (tmp_path / "logs").write_text(make_log_line(resource="/p/pen"))
    main(["load", "hits", inbox, str(tmp_path / "hits")])
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    examples = "".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    exec(re.sub(r'"/?data/', f'"{tmp_path}/', examples), {"spark": spark})
    assert capsys.readouterr().out.count("|2024-03-09|") == 2


def test_load_is_idempotent_and_expire_archives_partition(
    spark, inbox, tmp_path, capsys
):
    store_path = str(tmp_path / "store")
    for _ in range(2):
        main(["load", "hits", inbox, store_path])
    main(["expire", store_path, "--today", "2024-03-11", "--days", "1"])
    assert [
        row[2:] for row in collect_sorted(summarize_tiers(Store(spark, store_path)))
    ] == [("archive", 2, 20)]

    unreferenced_paths = capsys.readouterr().out
    main(["unused", store_path])
    assert (
        capsys.readouterr().out == unreferenced_paths
        and unreferenced_paths.strip().endswith("table=hits/part=2024-03-09")
    )


def test_stream_processes_backlog_and_stops(spark, inbox, tmp_path):
    write_table(
        Path(inbox) / "second.parquet",
        "access_log",
        make_log_rows([make_log_line(2)], first_id=3),
    )
    main(["stream", "visits", inbox, str(tmp_path / "store"), "--files-per-batch", "1"])
    assert stored_visits(Store(spark, str(tmp_path / "store"))).first().requests == 3
    assert len(list((tmp_path / "store" / "commits").glob("*.parquet"))) == 2


def test_score_uses_saved_model(spark, awkward_dir, tmp_path):
    RobotModel(intercept=0.0, weights={}).save(spark, str(tmp_path / "model"))
    main(
        [
            "score",
            "robots",
            str(tmp_path / "model"),
            awkward_dir,
            str(tmp_path / "scores"),
        ]
    )
    assert {
        row.robot_score
        for row in spark.read.parquet(str(tmp_path / "scores")).collect()
    } == {0.5}
