"""Tests for the table store, input batching, text file I/O and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.frames import (
    create_df,
    create_lines_df,
    make_log_rows,
    collect_sorted,
    write_table,
)
from tilltrail.plans.lineage import checkpoint, get_size
from tilltrail.session import temporary_settings
from tilltrail.sources.deliveries import (
    Batch,
    split_by_arrival,
    files_by_arrival,
    discover_new_file_batches,
)
from tilltrail.sources.folders import generate_work_path, ensure_shared_folder
from tilltrail.sources.store import Store, Table
from tilltrail.sources.tables import read_table
from tilltrail.sources.text import read_lines, read_numbered_lines, write_lines

EVENTS = Table("events", "day date, note string", partition_by="day")
NOTES = Table("notes", "note string")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def append(store, rows, inputs=()):
    txn = store.begin()
    txn.append(EVENTS, create_df(store.spark, EVENTS.schema, rows))
    store.commit(txn, inputs)


def test_transaction_becomes_visible_atomically_on_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    txn = store.begin()
    txn.route(
        create_df(spark, EVENTS.schema, [(MONDAY, "a"), (None, "b")]),
        {EVENTS: "true", NOTES: "day IS NULL"},
    )
    assert txn.read(EVENTS).count() == 2
    assert (
        store.read(EVENTS).count()
        == Store(spark, str(tmp_path)).read(EVENTS).count()
        == 0
    )

    store.commit(txn, ["first"])
    reopened = Store(spark, str(tmp_path))
    assert collect_sorted(reopened.read(EVENTS)) == [(MONDAY, "a"), (None, "b")]
    assert collect_sorted(reopened.read(EVENTS, ["2024-01-01", "2030-01-01"])) == [
        (MONDAY, "a")
    ]
    assert collect_sorted(reopened.read(NOTES)) == [("b",)]
    assert collect_sorted(reopened.applied()) == [("first",)]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    append(first_writer, [(MONDAY, "a")])
    with pytest.raises(FileExistsError):
        append(second_writer, [(MONDAY, "b")])
    assert collect_sorted(Store(spark, str(tmp_path)).read(EVENTS)) == [(MONDAY, "a")]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    append(store, [(MONDAY, "a"), (TUESDAY, "b")])
    monday_files = store.read(EVENTS, [str(MONDAY)]).inputFiles()
    txn = store.begin()
    txn.merge(
        EVENTS,
        create_df(spark, EVENTS.schema, [(TUESDAY, "b"), (TUESDAY, "c")]),
        lambda df: df.distinct(),
    )
    store.commit(txn)
    assert collect_sorted(store.read(EVENTS)) == [
        (MONDAY, "a"),
        (TUESDAY, "b"),
        (TUESDAY, "c"),
    ]
    assert store.read(EVENTS, [str(MONDAY)]).inputFiles() == monday_files


def test_compaction_merges_files_within_partition(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    append(store, [(MONDAY, "a"), (TUESDAY, "b")])
    append(store, [(MONDAY, "a")])
    store.compact(EVENTS)
    assert len(store.read(EVENTS).inputFiles()) == 2
    assert collect_sorted(store.read(EVENTS)) == [
        (MONDAY, "a"),
        (MONDAY, "a"),
        (TUESDAY, "b"),
    ]


def test_cleanup_deletes_only_orphaned_folders_from_current_run(spark, tmp_path):
    append(Store(spark, str(tmp_path)), [(MONDAY, "earlier run")])
    store = Store(spark, str(tmp_path))
    append(store, [(MONDAY, "this run"), (TUESDAY, "kept")])
    txn = store.begin()
    txn.drop(EVENTS, [str(MONDAY)])
    store.commit(txn)
    assert len(store.unused_folders()) == 2

    store.discard_own_unused_folders()
    assert collect_sorted(spark.read.parquet(*store.unused_folders())) == [
        (MONDAY, "earlier run")
    ]
    assert collect_sorted(store.read(EVENTS)) == [(TUESDAY, "kept")]


def test_discovers_only_unprocessed_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "in box"
    for line_id, filename in enumerate(
        ["a.parquet", "deep/b 100%.parquet", "c[1].parquet"]
    ):
        write_table(
            input_dir / filename, "access_log", make_log_rows(["x"], first_id=line_id)
        )
        (batch,) = discover_new_file_batches(store, str(input_dir), "access_log")
        assert collect_sorted(batch.rows.select("line_id")) == [
            (line_id,)
        ] and not batch.is_in(store)
        append(store, [], batch.names)
        assert batch.is_in(store) and not list(
            discover_new_file_batches(store, str(input_dir), "access_log")
        )
    with pytest.raises(ValueError, match="Part of the batch"):
        Batch(batch.rows, (*batch.names, "another")).is_in(store)


def test_file_discovery_respects_files_per_batch(spark, tmp_path):
    for line_id in range(5):
        write_table(
            tmp_path / "inbox" / f"{line_id}.parquet",
            "access_log",
            make_log_rows(["x"], first_id=line_id),
        )
    batches = discover_new_file_batches(
        Store(spark, str(tmp_path / "store")),
        str(tmp_path / "inbox"),
        "access_log",
        files_per_batch=2,
    )
    assert [collect_sorted(batch.rows.select("line_id")) for batch in batches] == [
        [(0,), (1,)],
        [(2,), (3,)],
        [(4,)],
    ]


def test_commit_records_only_its_own_changes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for commit_id in range(1, 202):
        txn = store.begin()
        txn.append(NOTES, spark.sql(f"SELECT '{commit_id}' AS note"))
        store.commit(
            txn,
            (
                [f"file-{commit_id}-{part}" for part in range(100)]
                if commit_id % 6 == 2
                else []
            ),
        )
    early_commit_size, late_commit_size = (
        (tmp_path / "commits" / f"{n:010d}.parquet").stat().st_size for n in (2, 200)
    )
    assert late_commit_size < 1.2 * early_commit_size

    reopened = Store(spark, str(tmp_path))
    assert (reopened.read(NOTES).count(), reopened.applied().distinct().count()) == (
        201,
        3400,
    )
    assert {Path(file).parent.name for file in reopened.applied().inputFiles()} == {
        "commits"
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == ["commits", "data"]


def test_parquet_manifest_records_folders_inputs_and_metadata(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    append(store, [(MONDAY, "a"), (TUESDAY, "b")], ["first"])
    earlier_snapshot = Store(spark, str(tmp_path))
    txn = store.begin()
    for note in ("replaced at once", "c"):
        txn.replace(
            EVENTS, create_df(spark, EVENTS.schema, [(MONDAY, note)]), [str(MONDAY)]
        )
    txn.notes["progress"] = 2**40
    store.commit(txn, ["second"])

    manifest = spark.read.parquet(str(tmp_path / "commits"))
    reopened = Store(spark, str(tmp_path))
    assert collect_sorted(manifest.select("commit", "input").dropna()) == [
        (1, "first"),
        (2, "second"),
    ]
    assert collect_sorted(reopened.read(EVENTS)) == [(MONDAY, "c"), (TUESDAY, "b")]
    assert reopened.notes == {"progress": 2**40} and collect_sorted(
        earlier_snapshot.applied()
    ) == [("first",)]


def test_rejects_store_with_json_commits(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / f"{1:010d}.json").write_text(
        '{"dropped": [], "added": [], "notes": {}}'
    )
    with pytest.raises(ValueError, match="JSON commits"):
        Store(spark, str(tmp_path))


def test_replay_delivers_each_row_once_in_arrival_order(spark, awkward_dir):
    log_df = read_table(spark, awkward_dir, "access_log").select(
        "arrived_at", "line_id"
    )
    batches = [
        collect_sorted(batch.rows) for batch in split_by_arrival(log_df, count=12)
    ]
    assert [row for batch in batches for row in batch] == collect_sorted(log_df)

    with files_by_arrival(log_df, count=12) as deliveries:
        snapshots = [
            collect_sorted(
                spark.read.option("recursiveFileLookup", True).parquet(folder)
            )
            for folder in deliveries
        ]
    assert [
        current[len(previous) :]
        for previous, current in zip([[], *snapshots], snapshots)
    ] == [batch for batch in batches if batch]


def test_text_round_trip(spark, tmp_path):
    lines = [
        "",
        " padded\t",
        'quote " and \\',
        "\x00\x1a\x0b\x0c\x85 ",
        "é𝒩",
        "x" * 200_000,
        "",
    ]
    write_lines(create_lines_df(spark, [*lines, None]), str(tmp_path / "text"))
    assert collect_sorted(read_lines(spark, str(tmp_path / "text"))) == sorted(
        (line,) for line in lines
    )


def test_reads_mixed_line_endings(spark, tmp_path):
    (tmp_path / "mixed.txt").write_bytes(b"a\nb\r\n\r\nc\rlast")
    assert collect_sorted(read_lines(spark, str(tmp_path / "mixed.txt"))) == [
        ("",),
        ("a",),
        ("b",),
        ("c",),
        ("last",),
    ]


def test_line_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 301)]
    for filename, file_lines in {
        "a.log": lines[:20],
        "b.log": [],
        "c.log": lines[20:],
    }.items():
        (tmp_path / filename).write_text("\n".join(file_lines))
    for split_bytes in ("300", "128m"):
        with temporary_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            assert collect_sorted(read_numbered_lines(spark, str(tmp_path))) == list(
                enumerate(lines, 1)
            )


def test_work_path_is_under_configured_checkpoint_dir(spark):
    assert Path(generate_work_path(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_records_size_and_writes_to_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(1000))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert (
        get_size(checkpointed_df).rows == 1000
        and checkpoint(checkpointed_df) is checkpointed_df
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
