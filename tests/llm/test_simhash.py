"""Test SimHash grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, create_edge_case_documents_df
from tests.support.frames import create_df, collect_sorted
from tilltrail.llm import queries, simhash


def signed(fingerprint):
    return int(np.uint64(fingerprint).view(np.int64))


def test_matches_reference_on_sample_documents(spark, sample_dir, sample_rows):
    fingerprints = [brute_force.simhash(text) for _, text in sample_rows]
    roots = brute_force.connected_component_ids(fingerprints, 2)
    assert collect_sorted(queries.simhash_components(spark, sample_dir)) == [
        (doc_id, f"{fingerprint:016x}", sample_rows[root][0])
        for (doc_id, _), fingerprint, root in zip(sample_rows, fingerprints, roots)
    ]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, 256), (1, 256), (2, 256), (2, 6), (3, 20), (4, 256)],
)
def test_finds_all_similar_pairs_regardless_of_bucket_size(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    flippable_bits = [0, 1, 15, 16, 21, 22, 31, 32, 33, 47, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
        for centre in (0, rng.getrandbits(64))
        for _ in range(120)
    }
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(signed(value),) for value in fingerprints] * 2
    )
    assert collect_sorted(
        simhash.find_similar_pairs(fingerprints_df, max_distance, max_bucket)
    ) == sorted(tuple(sorted(map(signed, pair))) for pair in expected_pairs)


def test_handles_edge_case_input(spark, awkward_rows):
    rows = sorted(awkward_rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    roots = brute_force.connected_component_ids(fingerprints, 2)
    expected = [
        (row[0], signed(value), rows[root][0])
        for row, value, root in zip(rows, fingerprints, roots)
    ]
    assert sort_rows(
        simhash.find_near_duplicate_groups(
            create_edge_case_documents_df(spark, rows)
        ).collect()
    ) == sort_rows(expected)


def test_keeps_one_row_per_group_including_skewed_groups(spark, tight_limits):
    near_duplicates = [(100 + i, f"{EDGE_CASE_ROWS[5][1]} extra{i}") for i in range(3)]
    docs = create_edge_case_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *near_duplicates, *((200 + i, "one") for i in range(40))],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        EDGE_CASE_ROWS[index] for index in (0, 1, 5, 6, 8, 9, 10, 11, 12, 13, 14)
    ]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
