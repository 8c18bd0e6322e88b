"""Test that sharding balances sizes, co-locates duplicates and limits data movement when rebalancing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    sort_rows,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tilltrail.llm import queries
from tilltrail.llm.sharding import SlotMap, SlotMapHistory, assign_shards, write_shards


def shard_sizes(rows, position_col="position"):
    positions_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        positions_by_shard[row.shard].append(row[position_col])
        sizes[row.shard] += row.size
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return sizes


def test_balances_sample_documents_and_colocates_duplicates(
    spark, sample_dir, sample_rows
):
    rows = sorted(queries.balanced_shards(spark, sample_dir).collect())
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample_rows
    ]
    sizes = shard_sizes(rows, "slot")
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 1.03 * min(
        sizes.values()
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )


def test_splits_oversized_duplicate_group_across_shards(spark, tmp_path):
    docs = create_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id if doc_id % 3 else 0, 20))
            for doc_id in range(900)
        ],
    )
    rows = assign_shards(docs, str(tmp_path / "map"), 8).collect()
    assert max(shard_sizes(rows).values()) < 1.05 * min(shard_sizes(rows).values())

    write_shards(
        docs,
        SlotMapHistory(spark, str(tmp_path / "map")).latest(),
        str(tmp_path / "shards"),
    )
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard").collect()
    )
    assert dict(written_rows) == {row.doc_id: row.shard for row in rows}


def test_slot_map_versions_are_retained_and_added_only_on_change(spark, tmp_path):
    docs = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(600)]
    )
    initial, rerun, resharded = (
        sorted(assign_shards(docs, str(tmp_path), shards).collect())
        for shards in (4, 4, 5)
    )
    history = SlotMapHistory(spark, str(tmp_path))
    assert (
        initial == rerun
        and history.versions() == [1, 2]
        and history.read(1).shards == 4
    )
    assert [row.virtual_slot for row in initial] == [
        row.virtual_slot for row in resharded
    ]
    moved_bytes = sum(
        old.size for old, new in zip(initial, resharded) if old.shard != new.shard
    )
    assert moved_bytes < 0.22 * sum(row.size for row in initial)
    with pytest.raises(FileExistsError):
        history.add(history.read(2))


@pytest.mark.parametrize("shards", [3, 24, 25, 100])
def test_rebalances_evenly_for_any_shard_count(shards):
    slot_bytes = random.Random(0).choices([0, 10, 100, 1000], k=4096)
    slot_map = SlotMap(1, 24, [slot % 24 for slot in range(4096)], []).rebalanced(
        slot_bytes, shards
    )
    loads = Counter()
    for shard, size in zip(slot_map.shard_of_slot, slot_bytes):
        loads[shard] += size
    assert (
        sorted(loads) == list(range(shards))
        and max(loads.values()) <= 1.001 * sum(slot_bytes) / shards + 1000
    )


def test_rebalancing_reduces_skew_well_below_slot_size_and_is_idempotent():
    slot_bytes = [
        random.Random(slot).randrange(100_000, 300_000) for slot in range(4096)
    ]
    slot_map = SlotMap(1, 24, [slot % 24 for slot in range(4096)], []).rebalanced(
        slot_bytes, 24
    )
    assert np.ptp(np.bincount(slot_map.shard_of_slot, slot_bytes)) < 5000
    assert slot_map.rebalanced(slot_bytes, 24).shard_of_slot == slot_map.shard_of_slot


def test_handles_edge_case_input(spark, tmp_path, awkward_rows):
    rows = assign_shards(
        create_edge_case_documents_df(spark, awkward_rows), str(tmp_path), 3
    ).collect()
    shard_sizes(rows)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in awkward_rows]
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
