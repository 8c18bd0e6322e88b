"""Tests that skew-safe plans match the naive computation and distribute hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from tests.support.frames import create_df, collect_sorted
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ordering import (
    CHUNK_COLUMN,
    group_sum,
    build_ordered_groups,
    previous_non_null,
    rank,
    running_sum,
)
from tilltrail.plans.quantiles import quantile, with_cumulative_counts
from tilltrail.plans.sizing import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    find_skewed_keys,
    fits_broadcast,
)
from tilltrail.plans.sliding import with_sliding_sums
from tilltrail.session import temporary_settings

SCHEMA = "id bigint, key string, value bigint"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    keys = rng.choices(["hot"] * 80 + [f"k{index}" for index in range(40)], k=300)
    return [(row_id, key, rng.randrange(-20, 50)) for row_id, key in enumerate(keys)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_measures(spark, skewed, any_limits, keys):
    ordered_groups = (
        build_ordered_groups(create_df(spark, SCHEMA, skewed), keys, ["-id"])
        .measure(place=rank(), so_far=running_sum("value"), total=group_sum("value"))
        .measure(last_rare_place=previous_non_null("if(value > 47, place, NULL)"))
    )
    expected = []
    for row in skewed:
        group = [other for other in reversed(skewed) if not keys or other[1] == row[1]]
        values, row_rank = [value for *_, value in group], group.index(row) + 1
        prior_match_ranks = [
            position
            for position, value in enumerate(values[: row_rank - 1], 1)
            if value > 47
        ]
        expected.append(
            (
                *row,
                row_rank,
                sum(values[:row_rank]),
                sum(values),
                max(prior_match_ranks, default=None),
            )
        )
    columns = ["id", "key", "value", "place", "so_far", "total", "last_rare_place"]
    assert collect_sorted(ordered_groups.rows().select(columns)) == expected


def test_ties_share_a_rank(spark, skewed, any_limits):
    ranked_df = (
        build_ordered_groups(create_df(spark, SCHEMA, skewed), ["key"], ["value"])
        .measure(place=rank())
        .rows()
    )
    expected = [
        (row_id, 1 + sum(k == key and v < value for _, k, v in skewed))
        for row_id, key, value in skewed
    ]
    assert collect_sorted(ranked_df.select("id", "place")) == expected


def test_skewed_group_is_split_into_small_chunks(spark, skewed, tight_limits):
    chunks_df = build_ordered_groups(
        create_df(spark, SCHEMA, skewed), ["key"], ["id"]
    ).chunks()
    assert (
        max(Counter(collect_sorted(chunks_df.select("key", CHUNK_COLUMN))).values())
        < len(skewed) / 8
    )


def test_only_skewed_keys_get_salt_buckets(spark):
    df = checkpoint(
        spark.range(300_000).selectExpr("if(id < 100000, -1, id DIV 100) AS key")
    )
    with temporary_settings(spark, {MAX_GROUP_ROWS: "10000"}):
        ((key, num_salt_buckets),) = find_skewed_keys(df, ["key"]).collect()
        assert key == -1 and 9 <= num_salt_buckets <= 12
        assert find_skewed_keys(df.filter("key > 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins(spark, skewed, any_limits, how):
    df = create_df(spark, SCHEMA, skewed + [(0, None, 0)] * 9 + [(0, "hot", 0)] * 9)
    labels = [("hot", "a"), ("hot", "b"), ("k1", None), (None, "c"), ("x", "d")]
    lookup_df = create_df(spark, "key string, label string", labels)
    assert collect_sorted(join_lookup(df, lookup_df, ["key"], how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark, tight_limits):
    df = create_df(spark, "key string", [("hot",)] * 400)
    lookup_df = create_df(spark, "key string", [("hot",)])
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = Counter(
            collect_sorted(
                join_lookup(df, lookup_df, ["key"]).select(spark_partition_id())
            )
        )
    assert partition_counts.total() == 400 and max(partition_counts.values()) < 100


def test_broadcasts_are_limited_by_bytes_not_rows(spark):
    with temporary_settings(spark, {MAX_BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(
            checkpoint(create_df(spark, "text string", [("x",), (None,)] * 20))
        )
        assert not fits_broadcast(
            checkpoint(create_df(spark, "text string", [("x" * 1000,)]))
        )


def test_exact_quantiles(spark, skewed, any_limits):
    histogram_df = (
        create_df(spark, SCHEMA, skewed)
        .groupBy("key", "value")
        .agg(count("*").alias("copies"))
    )
    percentiles = (1, 50, 95, 100)
    grouped = with_cumulative_counts(histogram_df, ["key"], "value", "copies").groupBy(
        "key"
    )
    for key, *actual in grouped.agg(
        *(expr(quantile("value", pct)) for pct in percentiles)
    ).collect():
        values = sorted(value for _, row_key, value in skewed if row_key == key)
        assert actual == [
            values[(pct * len(values) + 99) // 100 - 1] for pct in percentiles
        ]


@pytest.mark.parametrize(
    ("first", "last"), [(0, 59), (-299, 0), (1, 300), (-50_000, 30_000)]
)
def test_sliding_sums_span_block_boundaries(spark, first, last):
    rng = random.Random(5)
    seconds = {
        midnight + rng.randrange(-400, 400)
        for midnight in (-86400, 0, 86400)
        for _ in range(150)
    }
    rows = sorted((rng.choice("ab"), second, rng.randrange(9)) for second in seconds)
    per_second_df = create_df(spark, "key string, second bigint, n bigint", rows)
    sums_df = with_sliding_sums(per_second_df, ["key"], first, last, span="n")
    assert collect_sorted(sums_df) == [
        (
            key,
            second,
            n,
            sum(m for k, s, m in rows if k == key and first <= s - second <= last),
        )
        for key, second, n in rows
    ]
