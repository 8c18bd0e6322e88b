"""Test bottom-k estimates against exact values computed from the full shingle sets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.brute_force import shingles
from tests.llm.corpora import create_edge_case_documents_df, generate_text
from tests.support.frames import create_df
from tilltrail.llm.bottom_k import BottomK

SKETCHER = BottomK()


def compute_estimates(spark, pairs):
    left, right = col("one"), col("other")
    texts_df = create_df(spark, "one string, other string", pairs)
    sketches_df = texts_df.select(
        SKETCHER.sketch(left).alias("one"), SKETCHER.sketch(right).alias("other")
    )
    metrics = (
        SKETCHER.resemblance(left, right),
        SKETCHER.containment(left, right),
        SKETCHER.distinct_count(left),
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def truth(pair):
    left, right = (set(shingles(text, 5)) for text in pair)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [(generate_text(1, 40), f"{generate_text(1, 25)} {generate_text(2, 60)}")]
    pairs += [("a b", "A  B\n"), ("a b", "b a"), ("x " * 500, "x " * 5)]
    assert compute_estimates(spark, pairs) == [truth(pair) for pair in pairs]


def test_estimates_are_within_error_bounds_for_long_texts(spark):
    pairs = [
        (
            generate_text(seed, 4000),
            f"{generate_text(seed, 400 * seed)} {generate_text(-99, 2000)}",
        )
        for seed in range(11)
    ]
    for (resemblance, containment, count), exact in zip(
        compute_estimates(spark, pairs), map(truth, pairs)
    ):
        assert (resemblance, containment) == pytest.approx(exact[:2], abs=0.14)
        assert count == pytest.approx(exact[2], rel=0.27)


def test_null_and_blank_texts_are_treated_as_empty_sets(spark):
    assert compute_estimates(spark, [(None, " "), ("", "word"), ("word", None)]) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_merged_sketches_of_overlapping_parts_match_full_text_sketch(spark):
    words = generate_text(1, 3004).split()
    parts = [
        ("whole", " ".join(words)),
        ("blank", ""),
        *((None, " ".join(words[n : n + 1504])) for n in (0, 1500)),
    ]
    sketches_df = create_df(spark, "name string, text string", parts).select(
        "name", SKETCHER.sketch("text").alias("sketch")
    )
    merged = dict(SKETCHER.merge_groups(sketches_df, ["name"]).collect())
    assert (
        merged[None] == merged["whole"]
        and len(merged[None]) == SKETCHER.k
        and merged["blank"] == []
    )
    merged_pair_df = sketches_df.filter("name IS NULL").agg(
        SKETCHER.merge(F.min("sketch"), F.max("sketch"))
    )
    assert merged_pair_df.first()[0] == merged["whole"]


def test_handles_edge_case_input(spark, awkward_rows):
    fingerprints_df = SKETCHER.fingerprints(
        create_edge_case_documents_df(spark, awkward_rows)
    )
    rows = fingerprints_df.select(
        "doc_id", "sketch", SKETCHER.as_text(col("sketch"))
    ).collect()
    expected_sizes = [
        (str(doc_id), min(SKETCHER.k, len(set(shingles(text, 5)))))
        for doc_id, text in awkward_rows
    ]
    assert sorted((str(doc_id), len(sketch)) for doc_id, sketch, _ in rows) == sorted(
        expected_sizes
    )
    assert all(
        text == "".join(f"{value:016x}" for value in sorted(sketch))
        for _, sketch, text in rows
    )
