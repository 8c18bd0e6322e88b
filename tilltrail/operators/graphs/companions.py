"""Exact top-k item co-occurrence, without generating every item pair in large baskets.

Small baskets are expanded into pairs directly, producing a bounded number of rows per item. A crawler's basket may
contain the whole catalogue, so large baskets use a top-k search instead:

1. Each item gets a bitmap of its large baskets. A pair's count in those baskets is the popcount of the bitmaps' AND.
2. Pairs from small baskets, plus pairs with each large basket's most frequent items, give each item an initial
   top-k list. Its k-th count is the threshold (``bar``) that any other candidate must reach.
3. A candidate sharing ``bar`` large baskets with an item must appear in one outside the item's ``bar - 1`` largest,
   so only the rest are probed (prefix filtering). Items with identical bitmaps have the same signature (``twins``)
   and are deduplicated before the search.
4. The bitmap of the 256 largest baskets is stored inline on each row. Pairs are counted map-side, and are shuffled
   only if they reach the threshold and are in their task's local top-k.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.digests import multiset_digest
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint, get_size
from tilltrail.plans.ordering import build_ordered_groups, rank
from tilltrail.plans.ranking import get_top_k
from tilltrail.plans.sizing import get_shuffle_partitions

top_cooccurring_items = 200

_INLINE_BITMAP_WORDS = range(4)


def top_companions(
    basket_items: DataFrame,
    k: int,
    min_shared: int,
    small_size: int = top_cooccurring_items,
) -> DataFrame:
    """Return the top ``k`` co-occurring items per ``item``, as ``companion``, ``shared`` and ``position``.

    The input must be distinct (``basket``, ``item``) rows. Pairs must share at least ``min_shared`` baskets, and ties
    are broken by ascending ``companion``. ``small_size`` only selects how a basket is processed; it does not affect
    the result.
    """
    basket_items = checkpoint(basket_items)
    frequent_items = (
        basket_items.groupBy("item").count().filter(f"count >= {min_shared}")
    )
    basket_items = checkpoint(
        join_lookup(basket_items, frequent_items, ["item"], "left_semi")
    )
    large_baskets = checkpoint(
        basket_items.groupBy("basket")
        .agg(*aliased_columns(size="count(*)"))
        .filter(f"size > {small_size}")
    )
    if not get_size(large_baskets).rows:
        return _top_pairs_per_item(_count_item_pairs(basket_items), k, min_shared)

    small_basket_pairs = _count_item_pairs(
        join_lookup(basket_items, large_baskets, ["basket"], "left_anti")
    )
    ranked_baskets = (
        build_ordered_groups(large_baskets, [], ["-size", "basket"])
        .measure(number=rank())
        .rows()
    )
    basket_index = _LargeBaskets(
        join_lookup(basket_items, ranked_baskets, ["basket"]).selectExpr(
            "number - 1 AS number", "item"
        )
    )

    candidate_pairs = small_basket_pairs.unionByName(
        basket_index.widespread_pairs(k + 1).withColumn("shared", lit(0))
    )
    initial_top_k = checkpoint(
        _top_pairs_per_item(
            basket_index.add_shared(_max_count_per_pair(candidate_pairs)), k, min_shared
        )
    )
    thresholds = initial_top_k.filter(f"position = {k}").selectExpr(
        "item", "shared AS bar"
    )
    # The search counts only large baskets. Any pair it undercounts was already counted exactly for the initial top-k.
    large_basket_pairs = basket_index.search(thresholds, k + 1, min_shared)
    return _top_pairs_per_item(
        _max_count_per_pair(
            initial_top_k.drop("position").unionByName(large_basket_pairs)
        ),
        k,
        min_shared,
    )


class _LargeBaskets:
    """Bitmap index over the (``number``, ``item``) rows of large baskets, numbered by descending size."""

    def __init__(self, basket_items: DataFrame):
        basket_items = checkpoint(basket_items)
        by_item_word = basket_items.groupBy(
            "item", *aliased_columns(word="shiftright(number, 6)")
        )
        self._bitmaps = checkpoint(
            by_item_word.agg(
                *aliased_columns(bits="bit_or(shiftleft(1L, int(number & 63)))")
            )
        )
        self._items = checkpoint(
            basket_items.groupBy("item").agg(
                *aliased_columns(reach="count(*)", twins=multiset_digest("number"))
            )
        )
        self._contents = checkpoint(join_lookup(basket_items, self._items, ["item"]))

    def widespread_pairs(self, k: int) -> DataFrame:
        """Pair each item with the ``k`` most frequent items in each of its baskets."""
        most_frequent = get_top_k(
            self._contents, [desc("reach"), "item"], k, per=["number"]
        )
        pairs = join_lookup(
            self._contents,
            most_frequent.selectExpr("number", "item AS companion"),
            ["number"],
        )
        return pairs.select("item", "companion")

    def add_shared(self, pairs: DataFrame) -> DataFrame:
        """Increment each distinct pair's ``shared`` count by the number of large baskets containing both items."""
        with_item_bits = join_lookup(pairs, self._bitmaps, ["item"], "left").fillna(
            {"word": -1}
        )
        with_pair_bits = join_lookup(
            with_item_bits,
            self._bitmaps.toDF("companion", "word", "other_bits"),
            ["companion", "word"],
            "left",
        )
        overlap_expr = "coalesce(sum(bit_count(bits & other_bits)), 0)"
        return with_pair_bits.groupBy("item", "companion").agg(
            *aliased_columns(shared=f"max(shared) + {overlap_expr}")
        )

    def search(
        self, thresholds: DataFrame, k: int, default_threshold: int
    ) -> DataFrame:
        """Return a superset of each item's top ``k`` pairs (self included) whose large-basket count reaches ``bar``."""
        query_items = checkpoint(
            self._items.join(thresholds, "item", "left")
            .fillna({"bar": default_threshold})
            .filter("reach >= bar")
        )
        # Items with the same signature always tie, so only the first k can rank and the first can represent them all.
        top_per_signature = checkpoint(
            get_top_k(self._items, ["item"], k, per=["twins"])
        )
        representatives = checkpoint(
            top_per_signature.filter("position = 1").select("item", "twins")
        )
        min_thresholds = query_items.groupBy("twins").agg(
            *aliased_columns(bar="min(bar)")
        )
        pair_counts = self._count_candidates(representatives, min_thresholds, k)

        # Expand representatives back into their group's items, first on the companion side, then on the query side.
        matches = join_lookup(
            pair_counts, representatives.toDF("companion", "twins"), ["companion"]
        ).drop("companion")
        matches = join_lookup(
            matches,
            top_per_signature.selectExpr("twins", "item AS companion"),
            ["twins"],
        ).drop("twins")
        top_pairs = get_top_k(
            matches, [desc("shared"), "companion"], k, per=["item"]
        ).join(representatives, "item")
        return join_lookup(query_items, top_pairs.drop("item"), ["twins"]).select(
            "item", "companion", "shared"
        )

    def _count_candidates(
        self, representatives: DataFrame, thresholds: DataFrame, k: int
    ) -> DataFrame:
        """Count representative pairs, covering the top ``k`` qualifying pairs of each representative with a threshold."""
        word_exprs = {
            f"bits{word}": f"coalesce(max(if(word = {word}, bits, NULL)), 0)"
            for word in _INLINE_BITMAP_WORDS
        }
        overflow_count_expr = f"sum(if(word < {len(word_exprs)}, 0, bit_count(bits)))"
        inline_bitmaps = self._bitmaps.groupBy("item").agg(
            *aliased_columns(**word_exprs, uncarried=overflow_count_expr)
        )
        basket_items = checkpoint(
            join_lookup(
                self._contents,
                inline_bitmaps.join(representatives, "item", "left_semi"),
                ["item"],
            )
        )
        ranked_by_size = build_ordered_groups(
            join_lookup(basket_items, thresholds, ["twins"]), ["item"], ["number"]
        ).measure(place=rank())
        probes = checkpoint(
            ranked_by_size.rows()
            .filter("place >= bar")
            .select("number", "item", "bar", "uncarried", *word_exprs)
        )
        # The join fans out, so repartition first to spread the work across all tasks.
        candidates = basket_items.repartition(
            get_shuffle_partitions(basket_items.sparkSession), "item"
        ).selectExpr(
            "number",
            "item AS companion",
            *(f"{name} AS other_{name}" for name in ("uncarried", *word_exprs)),
        )

        intersections = [f"{name} & other_{name}" for name in word_exprs]
        overlap_expr = f"({' + '.join(f'bit_count({bits})' for bits in intersections)})"
        # A pair can match in several baskets, always including its smallest shared one. Count it only there.
        is_last_shared_basket = " AND ".join(
            f"({bits} & {_later_baskets_mask(word)}) = 0"
            for word, bits in enumerate(intersections)
        )
        inline_pairs = join_lookup(candidates, probes, ["number"]).filter(
            f"least(uncarried, other_uncarried) = 0 AND {overlap_expr} >= bar AND {is_last_shared_basket}"
        )
        top_pairs = _top_pairs_per_item(
            inline_pairs.select(
                "item", "companion", *aliased_columns(shared=overlap_expr)
            ),
            k,
            0,
        ).drop("position")

        # If both items have baskets beyond the inline bitmap, the inline count is only a lower bound.
        # Compute the exact count when the upper bound reaches the threshold.
        overflow_pairs = join_lookup(
            candidates.filter("other_uncarried > 0"),
            probes.filter("uncarried > 0"),
            ["number"],
        )
        overflow_pairs = overflow_pairs.filter(
            f"{overlap_expr} + least(uncarried, other_uncarried) >= bar"
        ).select("item", "companion")
        return top_pairs.unionByName(
            self.add_shared(overflow_pairs.distinct().withColumn("shared", lit(0)))
        )


def _later_baskets_mask(word: int) -> str:
    """Build a SQL bitmask selecting the baskets in one bitmap word that come after the row's ``number``."""
    return f"if(number div 64 = {word}, shiftleft(-2L, int(number & 63)), if(number div 64 < {word}, -1L, 0L))"


def _count_item_pairs(small_basket_items: DataFrame) -> DataFrame:
    return (
        small_basket_items.repartition(
            get_shuffle_partitions(small_basket_items.sparkSession), "basket"
        )
        .groupBy("basket")
        .agg(*aliased_columns(items="collect_list(item)"))
        .selectExpr("explode(items) AS item", "items")
        .selectExpr("item", "explode(items) AS companion")
        .filter("item != companion")
        .groupBy("item", "companion")
        .agg(*aliased_columns(shared="count(*)"))
    )


def _max_count_per_pair(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("item != companion")
        .groupBy("item", "companion")
        .agg(*aliased_columns(shared="max(shared)"))
    )


def _top_pairs_per_item(pairs: DataFrame, k: int, min_shared: int) -> DataFrame:
    return get_top_k(
        pairs.filter(f"shared >= {min_shared}"),
        [desc("shared"), "companion"],
        k,
        per=["item"],
    )
