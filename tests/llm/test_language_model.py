"""Test the n-gram automaton's scores against the recursive reference model."""

import zlib

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.brute_force import NgramModel
from tests.llm.corpora import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tilltrail.llm import queries
from tilltrail.llm.language_model import score_documents


def assert_scores(result, rows, is_held_out, order=3):
    model = NgramModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = []
    for doc_id, text in rows:
        tokens = model.tokens(text)
        in_vocab_count = sum(model.counts[(token,)] > 0 for token in tokens)
        scores = model.score(text, 1), model.score(text, order)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                in_vocab_count,
                model.totals[()],
                *scores,
            )
        )
    for actual_row, expected_row in zip(
        *(sorted(side, key=lambda row: repr(row[:5])) for side in (result, expected)),
        strict=True,
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:7] == pytest.approx(
            expected_row[5:], rel=1e-10
        )


def test_matches_reference_on_sample_documents(spark, sample_dir, sample_rows):
    result = queries.language_model_scores(spark, sample_dir).collect()
    assert_scores(
        result, sample_rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    held_out_rows = [row for row in result if row.held_out]
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.8 * len(
        held_out_rows
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_matches_reference_with_small_blocks_and_skewed_ngrams(spark, order):
    rows = [
        (n, f"{generate_text(n % 20, n)} {'the end ' * (n % 7)}{generate_text(n, 5)}")
        for n in range(70)
    ]
    result = score_documents(
        create_documents_df(spark, rows), expr("doc_id % 4 = 0"), order, block_bytes=600
    ).collect()
    assert_scores(result, rows, lambda doc_id: doc_id % 4 == 0, order)


def test_reference_probabilities_sum_to_one():
    model = NgramModel(
        [generate_text(seed % 5, 30 + seed) for seed in range(10)], order=3
    )
    words = [ngram[0] for ngram in model.counts if len(ngram) == 1] + [b"unknown"]
    for context in [*list(model.totals)[:40], (b"unknown", words[0])]:
        assert sum(model.probability(context, word) for word in words) == pytest.approx(
            1
        )


def test_handles_edge_case_input(spark, awkward_rows):
    result = score_documents(
        create_edge_case_documents_df(spark, awkward_rows), col("doc_id") > 6
    ).collect()
    assert_scores(result, awkward_rows, lambda doc_id: doc_id is None or doc_id > 6)


def test_handles_empty_training_set(spark):
    rows = [(1, "a b a"), (2, "")]
    assert_scores(
        score_documents(create_documents_df(spark, rows), lit(True)).collect(),
        rows,
        lambda _: True,
    )
