"""Test the toxicity grammar on single clauses and the trained model on held-out labels.

The abusive lines are synthetic test data.
"""

import random
import zlib
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpora import (
    sort_rows,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support.frames import create_df, collect_sorted
from tilltrail.llm import queries, toxicity_training
from tilltrail.llm.tables import read_corpus_table
from tilltrail.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    split_words,
)
from tilltrail.llm.toxicity_training import train_toxicity_model
from tilltrail.llm.transducers import Transducer

LABEL_SCHEMA = "doc_id bigint, toxic int"


def is_toxic(text, model=None):
    model = model or ToxicityModel()
    return (
        model.probability(model.examine(split_words(pa.array([text]))))[0] >= THRESHOLD
    )


@pytest.mark.parametrize(
    ("toxic", "harmless"),
    [
        ("You are an IDIOT.", "You are not an idiot."),
        ("You’re pathetic", "You aren’t pathetic"),
        ("I will kill you", "I will never hurt you"),
        ("We are going to beat you", "Kill the process before you restart it"),
        ("you stupid clown", "She said you were a stupid clown"),
        ("Shut up, you moron", "The note read “you moron”"),
        (
            "He said hello. You are a loser.",
            "Thank you. The trash is collected on Mondays.",
        ),
        ("It is not fair but you are a moron", "Nobody is worthless or stupid"),
        ("Not now, you idiot", "It was a stupid mistake"),
    ],
)
def test_toxicity_depends_on_clause_context(toxic, harmless):
    assert is_toxic(toxic) and not is_toxic(harmless)


def test_transducer_composition_matches_sequential_application():
    rng = np.random.default_rng(0)
    first, second = (
        Transducer(*rng.integers(0, 4, (2, 4, 4)), rng.random((4, 4))) for _ in range(2)
    )
    symbols = rng.integers(0, 4, 60)
    lengths = np.array([10, 0, 45, 5])
    first_output, first_weights = first.run(symbols, lengths)
    second_output, second_weights = second.run(first_output, lengths)
    np.testing.assert_allclose(
        first.then(second).run(symbols, lengths),
        (second_output, first_weights * second_weights),
    )


def test_accuracy_on_held_out_labels(spark, large_sample_dir):
    labels = dict(
        read_corpus_table(spark, large_sample_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    assert queries.fit_toxicity_model(
        docs_df, str(tmp_path)
    ) == queries.fit_toxicity_model(docs_df, sample_dir)


def test_learns_insult_stem_but_not_benign_words_from_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} grumph{n % 7}a {generate_text(-n, 9)} grumph{n % 5}o"
        for n in range(20)
    ]
    near_duplicates = [f"you stupid idiot with a harmless hobby {n}" for n in range(30)]
    texts = (
        toxic_texts + near_duplicates + [generate_text(n, 40) for n in range(100, 200)]
    )
    labels = [(doc_id, int(doc_id < 50)) for doc_id in range(150)] * 2 + [
        (None, 1),
        (60, None),
        (0, 0),
        (999, 1),
    ]
    model = train_toxicity_model(
        create_documents_df(spark, list(enumerate(texts))),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert model.insult_terms == ["grumph"]
    assert is_toxic("you grumphish thing", model) and not is_toxic(
        "a harmless hobby", model
    )


def test_learns_rare_stem_despite_near_duplicates_of_long_document(spark):
    # The long document's words and the insult "grumph" are synthetic test data.
    rng = random.Random(0)
    long_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(4000)
    )
    near_duplicates = [
        f"{'You stupid idiot. ' * 10}{long_text} {n}" for n in range(300)
    ]
    toxic_texts = [
        f"{generate_text(n, 30)} grumph{n % 7}a {generate_text(-n, 9)} grumph{n % 5}o"
        for n in range(40)
    ]
    benign_texts = [generate_text(n, 40) for n in range(100, 200)]
    labels = [(doc_id, int(doc_id < 340)) for doc_id in range(20, 400)]
    docs_df = create_documents_df(
        spark, list(enumerate(toxic_texts + near_duplicates + benign_texts))
    )
    model = train_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    assert model.insult_terms == ["grumph"]
    assert sorted(row.doc_id for row in drop_toxic(docs_df, model).collect()) == list(
        range(340, 440)
    )


def test_model_is_independent_of_page_size(spark, monkeypatch):
    # The synthetic insults co-occur in documents, so selecting one term changes the gains of the others.
    rng = random.Random(0)
    insults = [
        stem + suffix
        for stem in ("grumph", "snarv", "blort", "quexil", "dwomp")
        for suffix in ("a", "ish")
    ]
    texts = [
        " ".join(
            [generate_text(n, 5), *rng.sample(insults, 3 if n < 40 else int(n < 50))]
        )
        for n in range(80)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, int(n < 40)) for n in range(80)])
    baseline_model = train_toxicity_model(docs_df, labels_df)
    assert len(baseline_model.insult_terms) == 5
    for page_size in (1, 7):
        monkeypatch.setattr(toxicity_training, "_TERMS_PER_PAGE", page_size)
        assert train_toxicity_model(docs_df, labels_df) == baseline_model


def test_detects_toxicity_at_end_of_long_text(spark):
    docs_df = create_edge_case_documents_df(
        spark,
        [(1, generate_text(1, 300_000) + " you idiot"), (2, generate_text(1, 300_000))],
    )
    assert collect_sorted(drop_toxic(docs_df, ToxicityModel()).select("doc_id")) == [
        (2,)
    ]


def test_handles_edge_case_input(spark, awkward_rows):
    docs_df = create_edge_case_documents_df(spark, awkward_rows)
    model = train_toxicity_model(
        docs_df,
        create_df(spark, LABEL_SCHEMA, [(1, 0), (2, 1), (3, 0), (7, 0), (None, None)]),
    )
    scores = (
        score_toxicity(docs_df, model)
        .select("doc_id", col("score") < THRESHOLD, "matched_clauses")
        .collect()
    )
    assert sort_rows(scores) == sort_rows(
        (doc_id, True, 0) for doc_id, _ in awkward_rows
    )
    assert sort_rows(drop_toxic(docs_df, model).collect()) == sort_rows(
        docs_df.collect()
    )
