"""Document fingerprints as bottom-k sketches: the ``k`` smallest distinct hashes of a text's shingles.

The smallest hashes of a union are among the smallest of its parts, so sketches merge losslessly. A sketch is also a
uniform sample of the shingles, used to estimate Jaccard similarity (resemblance), containment and the distinct shingle
count (Broder, "On the resemblance and containment of documents", 1997; Beyer et al., SIGMOD 2007).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tilltrail.llm.arrays import run_start_mask
from tilltrail.llm.batches import ship_package
from tilltrail.llm.shingles import hash_shingles
from tilltrail.llm.tables import to_utf8_bytes
from tilltrail.plans.ranking import get_top_k

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches, which are ascending arrays of at most ``k`` non-negative hashes.

    All estimates are exact for texts with fewer than ``k`` distinct shingles. Otherwise, the standard error is at most
    ``0.5 / sqrt(k)`` for Jaccard similarity and about ``1 / sqrt(k)``, in relative terms, for distinct counts.
    """

    k: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column | str) -> Column:
        """Sketch a whole text of any length. Equal texts get equal sketches; null or blank texts get an empty one."""
        ship_package(SparkSession.active())

        @arrow_udf("array<bigint>")
        def bottom_k(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._smallest_hashes(text.as_py()) for text in texts],
                pa.list_(pa.int64()),
            )

        return bottom_k(to_utf8_bytes(text))

    def fingerprints(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``sketch`` and estimated ``n_shingles`` for every row, including null or duplicate ids."""
        sketches_df = docs_df.select("doc_id", self.sketch("text").alias("sketch"))
        return sketches_df.withColumn("n_shingles", self.distinct_count(col("sketch")))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches. Chunks of the same text should overlap by ``shingle_words - 1`` words."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_groups(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the merged ``sketch`` for each group. No task collects more than ``k`` hashes per group."""
        hashes_df = df.select(
            struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
        ).distinct()
        bottom_k_df = get_top_k(
            hashes_df, [asc_nulls_last("hash")], self.k, per=["key"]
        )
        merged_df = bottom_k_df.groupBy("key").agg(
            sort_array(collect_list("hash")).alias("sketch")
        )
        return merged_df.select("key.*", "sketch")

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = try_divide(lit((self.k - 1) * float(_MAX_HASH)), self._reach(sketch))
        return when(size(sketch) < self.k, size(sketch).cast("double")).otherwise(
            estimate
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
        return self._shared_part(array_union(left, right), left, right)

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of shingles in ``part`` that also occur in ``whole``; 1 if ``part`` is empty.

        Returns null if ``whole`` is so much larger that every hash in ``part`` is above its sketch's threshold.
        """
        return self._shared_part(part, part, whole)

    @staticmethod
    def as_text(sketch: Column) -> Column:
        """Format a sketch as a string of 16 lowercase hex digits per hash."""
        return lower(
            array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
        )

    def _smallest_hashes(self, text: bytes) -> np.ndarray:
        hashes = np.sort(hash_shingles(text, self.shingle_words) >> np.uint64(1))
        return hashes[run_start_mask(hashes)][: self.k].astype(np.int64)

    def _reach(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every hash of its text."""
        return coalesce(get(sketch, self.k - 1), lit(_MAX_HASH))

    def _shared_part(self, hashes: Column, left: Column, right: Column) -> Column:
        threshold = least(self._reach(left), self._reach(right))
        sampled = size(F.filter(hashes, lambda value: value <= threshold))
        return when(size(hashes) == 0, 1.0).otherwise(
            try_divide(size(array_intersect(left, right)), sampled)
        )
