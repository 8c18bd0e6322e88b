"""Test PII patterns against reference regexes, Viterbi against brute force, and the tagger on held-out sentences."""

import hashlib
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import sort_rows, create_edge_case_documents_df, generate_text
from tests.support.frames import collect_sorted
from tilltrail.llm import pii, queries
from tilltrail.llm.crf import Crf
from tilltrail.llm.pii_examples import (
    EXAMPLE_SCHEMA,
    generate_example_rows,
    create_synthetic_examples,
)
from tilltrail.llm.pii_patterns import PATTERN_KINDS, patterned_spans

# All PII and credentials in this file are synthetic test data.
FRAGMENTS = [
    "a",
    "_",
    "é",
    "@",
    "b.c",
    "@d.e",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "25",
    "256",
    "1.2",
    "4242 4242",
    "٣",
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_pii_model(create_synthetic_examples(spark))


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_optimised_patterns_match_reference(text):
    assert sorted(patterned_spans(text)) == sorted(brute_force.find_pattern_spans(text))


def test_patterns_run_in_linear_time():
    start_time = time.process_time()
    assert not patterned_spans(
        "9" * 200_000
        + " "
        + "a" * 200_000
        + "@ "
        + " @a.b" * 40_000
        + " 1.1.1."
        + "7" * 9000
    )
    assert time.process_time() - start_time < 5


def test_viterbi_and_forward_backward_match_path_enumeration():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)), rng.normal(size=3))
    lengths = np.array([3, 0, 5, 1, 5])
    features = rng.integers(0, 6, (2, lengths.sum()))
    expected_labels, expected_marginals = [], []
    for sequence in np.split(features, np.cumsum(lengths[lengths > 0])[:-1], axis=1):
        paths = np.array(list(product(range(3), repeat=sequence.shape[1])))
        emissions = (
            crf.emission[sequence]
            .sum(axis=0)[np.arange(sequence.shape[1]), paths]
            .sum(axis=1)
        )
        weights = np.exp(
            emissions
            + crf.opening[paths[:, 0]]
            + crf.transition[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected_labels += paths[weights.argmax()].tolist()
        expected_marginals += [
            np.bincount(labels, weights) / weights.sum() for labels in paths.T
        ]
    assert crf.decode(features, lengths).tolist() == expected_labels
    np.testing.assert_allclose(crf.marginals(features, lengths)[0], expected_marginals)


def test_precision_and_recall_on_held_out_sentences(model):
    texts, labelled_spans = zip(*generate_example_rows(1000, seed=1))
    expected = {
        (index, *span) for index, spans in enumerate(labelled_spans) for span in spans
    }
    predicted = {
        (index, *span[:3])
        for index, spans in enumerate(model.find(pa.array(texts)))
        for span in spans
    }
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_matches_reference_on_sample_documents(spark, sample_dir, sample_rows):
    for row, (doc_id, text) in zip(
        collect_sorted(queries.personal_data_spans(spark, sample_dir)),
        sample_rows,
        strict=True,
    ):
        expected_spans = brute_force.find_pattern_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in expected_spans]
        counts = (
            sum(span[0] == kind for span in expected_spans) for kind in PATTERN_KINDS
        )
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row[6].split(",") if span in formatted_spans
        ] == formatted_spans
        assert not row[6] or any(character.isdigit() for character in text)


def test_replaces_pii_with_placeholders(spark, model):
    filler = generate_text(1, 200_000)
    redactions = {
        "Écrivez à ann.lee@mail.example.org, ou 😀 10.0.0.255.": "Écrivez à <EMAIL>, ou 😀 <IP>.",
        "née paid by 4242424242424241 or call (555) 010-2345": "née paid by <CARD> or call <PHONE>",
        'Dear Ann Lee, token = "0123456789abcdef0123456789abcdef01234567"': 'Dear <NAME>, token = "<SECRET>"',
        "ring +4242 4242 4242 now": "ring <PHONE> now",
        f"{filler} a@b.co": f"{filler} <EMAIL>",
        "Public Licence, Version 2.0 of 2024-05-01 costs 1,200.50": None,
    }
    docs = create_edge_case_documents_df(spark, list(enumerate(redactions)))
    redacted_df = pii.redact_pii(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    expected = [redacted or original for original, redacted in redactions.items()]
    assert [
        row[1:]
        for row in collect_sorted(redacted_df.select("doc_id", "text", "n_chars"))
    ] == [(t, len(t)) for t in expected]


def test_learns_custom_kind_and_uses_only_patterns_without_examples(spark):
    rows = [(f"é staff {number:05d}X left", [("badge", 8, 14)]) for number in range(20)]
    rows += [("plain 12 words", None), (None, [])]
    examples_df = spark.createDataFrame(rows, EXAMPLE_SCHEMA)
    texts = pa.array(["ü guest 77777Y came a@b.c"])
    assert pii.train_pii_model(examples_df).find(texts) == [
        [("badge", 8, 14, False), ("email", 20, 25, True)]
    ]
    assert pii.train_pii_model(examples_df.limit(0)).find(texts) == [
        [("email", 20, 25, True)]
    ]


def test_handles_edge_case_input(spark, model, awkward_rows):
    docs = create_edge_case_documents_df(spark, awkward_rows)
    assert sort_rows(pii.detect_pii(docs, model).collect()) == sort_rows(
        (doc_id, []) for doc_id, _ in awkward_rows
    )
    assert sort_rows(pii.redact_pii(docs, model).collect()) == sort_rows(docs.collect())
