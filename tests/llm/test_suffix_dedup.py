"""Test suffix ranking against sorted prefixes, and span deduplication against a brute-force window lookup."""

import hashlib
import random

import numpy as np
import pytest

from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import (
    sort_rows,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support.frames import collect_sorted
from tilltrail.llm import queries
from tilltrail.llm.batches import get_byte_buffers
from tilltrail.llm.blocks import Block, Blocks, workspace
from tilltrail.llm.suffix_dedup import remove_duplicate_passages, find_duplicate_spans
from tilltrail.llm.suffix_sort import rank_suffixes
from tilltrail.llm.tables import select_id_and_bytes


def assert_dedup_matches_reference(spark, rows, min_bytes=50, **options):
    actual = find_duplicate_spans(
        create_edge_case_documents_df(spark, rows), min_bytes, **options
    ).collect()
    expected = [
        (row[0], *result)
        for row, result in zip(rows, remove_duplicate_spans(rows, min_bytes))
    ]
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == sort_rows(expected)


def generate_repetitive_texts(seed, count):
    """Generate texts with many near matches by splicing random, constant and periodic small-alphabet strings."""
    rng = random.Random(seed)
    sources = ["".join(rng.choices("ab", k=300)), "a" * 300, "aab" * 100, "é\0b" * 100]

    def sample_substring():
        start = rng.randrange(200)
        return rng.choices(sources, [5, 1, 1, 1])[0][start : start + rng.randrange(90)]

    return [
        "".join(sample_substring() for _ in range(rng.randrange(6)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("depth", [3, 19])
def test_ranks_suffixes_by_prefix_across_blocks_and_ranges(spark, depth):
    def build_block(batch):
        symbols, _ = get_byte_buffers(batch["text"])
        return Block(
            symbols=symbols,
            wanted=np.arange(len(symbols)) <= len(symbols) - depth,
            text=symbols,
        )

    def extract_prefix_ranks(block):
        starts = np.flatnonzero(block["wanted"])
        prefixes = [block["text"][start : start + depth].tobytes() for start in starts]
        return {"prefix": prefixes, "rank": block["ranks"][starts].astype(np.int64)}

    texts_df = select_id_and_bytes(
        create_documents_df(
            spark,
            [(1, text + "z" * depth) for text in generate_repetitive_texts(depth, 40)],
        )
    )
    with workspace(spark) as block_workspace:
        ranked_blocks = rank_suffixes(
            block_workspace.blocks(texts_df, build_block, 500), depth, range_symbols=400
        )
        rows = ranked_blocks.rows(
            extract_prefix_ranks, "prefix binary, rank bigint"
        ).collect()
    sorted_prefixes = sorted({bytes(row.prefix) for row in rows})
    assert len(rows) > 2000 and all(
        sorted_prefixes[row.rank] == row.prefix for row in rows
    )


def test_dedup_matches_reference_on_sample_documents(spark, sample_dir, sample_rows):
    assert collect_sorted(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            sample_rows, remove_duplicate_spans(sample_rows)
        )
    ]


@pytest.mark.parametrize("min_bytes", [9, 50])
def test_deduplicates_repetitive_texts_across_small_blocks(spark, min_bytes):
    doc_ids = random.Random(0).choices(range(-20, 60), k=90)
    assert_dedup_matches_reference(
        spark,
        list(zip(doc_ids, generate_repetitive_texts(min_bytes, 90))),
        min_bytes,
        block_bytes=256,
    )


def test_passage_shared_by_all_documents_does_not_skew_sort_ranges(spark, monkeypatch):
    max_range_fractions = []
    original_consult = Blocks.consult

    def consult_spy(*args):
        replies = original_consult(*args)
        record_counts = [
            count
            for _, count in replies.table.rows.groupBy("owner").sum("records").collect()
        ]
        max_range_fractions.append(max(record_counts) / sum(record_counts))
        return replies

    monkeypatch.setattr(Blocks, "consult", consult_spy)
    rows = [
        (doc_id, f"{generate_text(doc_id // 2, 60)} {doc_id} {generate_text(-1, 20)}")
        for doc_id in range(600)
    ]
    assert_dedup_matches_reference(spark, rows, block_bytes=2048)
    assert len(max_range_fractions) == 6 and max(max_range_fractions) < 0.15


def test_handles_edge_case_input(spark, awkward_rows):
    assert_dedup_matches_reference(spark, awkward_rows)


def test_removes_thousands_of_spans_from_long_text(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=60))
    rows = [(1, passage), (2, passage.join(map(str, range(40_000))))]
    expected_text = "".join(map(str, range(40_000)))
    assert collect_sorted(
        remove_duplicate_passages(create_documents_df(spark, rows)).select(
            "doc_id", "text"
        )
    ) == [rows[0], (2, expected_text)]


def test_removes_50_byte_duplicates_without_splitting_characters(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=50))
    unique_text = generate_text(1, 30)
    rows = [
        (1, f"é{passage}é"),
        (2, f"©{passage}è"),
        (3, f"<{passage[:49]}>"),
        (4, passage),
    ]
    rows += [(5, f"{unique_text} {unique_text}"), (6, None), (7, "")]
    docs_df = create_edge_case_documents_df(spark, rows)
    deduped_df = remove_duplicate_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [rows[0], (2, "©è"), rows[2], *rows[4:]]
    assert collect_sorted(deduped_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
