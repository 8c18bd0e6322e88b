"""Test packed output against the tokenizer and the packing plan against brute-force best-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import best_fit_free_space
from tests.llm.corpora import (
    sort_rows,
    create_documents_df,
    create_edge_case_documents_df,
)
from tilltrail.llm import packing, queries
from tilltrail.llm.tables import get_tokenizer_path


def assert_packs(pieces, rows, tokenizer_name=queries.PACKING_TOKENIZER, capacity=2048):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [
            ids[start : start + capacity] for start in range(0, len(ids), capacity)
        ]
        expected += [
            (doc_id, i, i * capacity, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    piece_lengths = [piece.length for piece in pieces]
    assert sorted(
        capacity - used for used in sequence_lengths.values()
    ) == best_fit_free_space(piece_lengths, capacity)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_matches_best_fit_decreasing(histogram):
    lengths_by_sequence = defaultdict(list)
    for slots in packing.plan_slots(histogram, 30):
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert slots.first_offset == sum(lengths_by_sequence[sequence_id])
            lengths_by_sequence[sequence_id] += [slots.length] * slots.per_sequence
    assert (
        Counter(
            length for lengths in lengths_by_sequence.values() for length in lengths
        )
        == histogram
    )
    expected_free_space = best_fit_free_space(Counter(histogram).elements(), 30)
    assert (
        sorted(30 - sum(lengths) for lengths in lengths_by_sequence.values())
        == expected_free_space
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    assert (
        len(
            packing.plan_slots(
                {length: 10**11 // length for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_packs_sample_documents(spark, sample_dir, sample_rows):
    assert_packs(queries.packed_sequences(spark, sample_dir).collect(), sample_rows)


@pytest.mark.parametrize(
    "tokenizer_name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"]
)
def test_packs_and_assembles_exact_fits_and_skewed_lengths(
    spark, tight_limits, tokenizer_name
):
    texts = (
        [" ".join("a" * count) for count in (6, 7, 8, 15, 16)]
        + ["b c"] * 300
        + ["It's  ΟΔΟΣ é ́x\x85y"]
    )
    rows = list(enumerate(texts))
    pieces_df = packing.pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(tokenizer_name),
        capacity=8,
        with_ids=True,
    )
    pieces = pieces_df.collect()
    assert_packs(pieces, rows, tokenizer_name, capacity=8)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(pieces_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[piece.offset : piece.offset + piece.length] == piece.ids
        assert piece.offset in sequence.offsets


def test_handles_edge_case_input(spark, awkward_rows):
    docs = create_edge_case_documents_df(spark, awkward_rows)
    assert_packs(
        packing.pack_documents(
            docs, get_tokenizer_path(queries.PACKING_TOKENIZER)
        ).collect(),
        awkward_rows,
    )
