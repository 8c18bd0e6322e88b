"""Test bit-sliced search against brute-force inner products."""

import math

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import create_embeddings_df
from tests.support.frames import assert_df_matches, collect_sorted
from tilltrail.cross_checks import load_sql
from tilltrail.llm import bit_sliced, queries
from tilltrail.sources.tables import get_table_path


def search_all(spark, rows, k, block_rows=1000):
    quantised_df = bit_sliced.quantise(create_embeddings_df(spark, rows))
    return collect_sorted(
        bit_sliced.search(
            bit_sliced.build_index(quantised_df, block_rows),
            quantised_df,
            k,
            block_rows,
        )
    )


def brute_force_top_k(rows, k):
    quantised = [
        (vec_id, tuple(math.floor(256 * float(np.float32(x))) for x in vector))
        for vec_id, vector in rows
    ]
    expected = []
    for query_id, query in set(quantised):
        candidates = [row for row in quantised if row[0] != query_id]
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(expected)


def test_matches_duckdb_on_sample_embeddings(spark, large_sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(
            get_table_path(large_sample_dir, "embeddings")
        ).create_view("embeddings")
        expected = connection.sql(load_sql("top_inner_products")).to_arrow_table()
    assert_df_matches(queries.top_inner_products(spark, large_sample_dir), expected)


@pytest.mark.parametrize(
    ("spread", "block_rows"),
    [(0.005, 110), (1, 30), (100_000, 110)],
    ids=["many ties", "many blocks", "wide slices"],
)
def test_matches_brute_force_across_blocks(spark, spread, block_rows):
    rng = np.random.default_rng(0)
    rows = [
        (int(vec_id), rng.uniform(-spread, spread, 5).tolist())
        for vec_id in rng.permutation(300) - 100
    ]
    assert search_all(spark, rows, k=7, block_rows=block_rows) == brute_force_top_k(
        rows, k=7
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [0.5, -0.5]),
        (1, [0.5, -0.5]),
        (2, [0, 0]),
        (3, []),
        (4, [1, 1, 1]),
        (4, [-1]),
        (5, [-0.001, 2]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1, None]),
        (8, [math.nan, 1]),
        (9, [-math.inf, 1]),
        (10, [1e30, 1]),
        (None, [1, 1]),
    ]
    assert search_all(spark, valid_rows + invalid_rows, k=20) == brute_force_top_k(
        valid_rows, k=20
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_results_without_candidates(spark, rows):
    assert search_all(spark, rows, k=5) == []
