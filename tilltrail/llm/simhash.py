"""SimHash near-duplicate detection, using deletion-variant signatures for the Hamming distance search.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment differs
in at most one bit. Replacing that bit with a wildcard makes the two segments equal. Each fingerprint is therefore
indexed under all single-wildcard variants of its segments, and an equi-join finds every similar pair (Zhang et al.,
"HmSearch", SSDBM 2013). Exact duplicates share a fingerprint and are indexed once.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from tilltrail.functions.columns import aliased_columns
from tilltrail.llm.batches import map_chunks
from tilltrail.llm.shingles import hash_shingles
from tilltrail.llm.tables import select_id_and_bytes, row_key
from tilltrail.operators.graphs.components import connected_components
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint, get_size
from tilltrail.plans.ranking import get_top_k
from tilltrail.plans.sizing import broadcast_if_small, estimate_partition_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_HASH_BATCH_SIZE = 2**15
_SAMPLES_PER_FULL_BUCKET = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null, empty and blank texts have fingerprint 0, which is matched normally.
    Texts are never truncated, and duplicate rows are preserved. Null ids are ignored when labelling a component, so
    ``component_id`` is null only if every id in the component is null.
    """
    labelled_docs = _with_components(docs, shingle_words, max_distance)
    component_ids = labelled_docs.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(labelled_docs, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    labelled_docs = _with_components(docs, shingle_words, max_distance)
    canonical_keys = labelled_docs.groupBy("component").agg(
        F.min(row_key(col("text_hash"))).alias("key")
    )
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("key"))
    return (
        get_top_k(keyed_docs, ["key.id"], 1, per=["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``fingerprint`` (bits set in over half of its shingle hashes)."""

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        bits = [
            _majority_bits(hash_shingles(text, shingle_words))
            for text in chunk["text"].to_pylist()
        ]
        packed = np.packbits(bits).view(np.int64)
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "fingerprint": packed,
        }

    texts = select_id_and_bytes(docs).withColumn("text_hash", xxhash64("text"))
    return map_chunks(
        texts, fingerprint_chunk, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def find_similar_pairs(
    df: DataFrame, max_distance: int = MAX_DISTANCE, max_bucket_size: int = 256
) -> DataFrame:
    """Return all ``fingerprint`` pairs (``source`` < ``target``) within Hamming distance ``max_distance``.

    Skewed signatures, with more than about ``max_bucket_size`` fingerprints, are not joined directly. Their
    fingerprints are reindexed on the bits outside the shared segment, which splits the bucket without losing pairs.
    """
    num_segments, width = max_distance // 2 + 1, _BITS
    df = checkpoint(df)
    # Each fingerprint explodes into 64 entries, so partitions must hold far fewer rows than their byte size suggests.
    distinct_fingerprints = checkpoint(
        df.select("fingerprint").distinct().repartition(estimate_partition_count(df))
    )
    pending = distinct_fingerprints.select(
        "fingerprint",
        *aliased_columns(rest="fingerprint", signature="0L", hidden="0L", sought="0L"),
    )
    joinable_entries = []
    while True:
        segment_bits = -(-width // num_segments)
        entries = _generate_wildcard_signatures(pending, width, segment_bits)
        next_width = (num_segments - 1) * segment_bits
        skewed_signatures = (
            _find_skewed_signatures(entries, max_bucket_size)
            if 0 < next_width < width
            else None
        )
        if skewed_signatures is None:
            joinable_entries.append(entries)
            return _verify_candidate_pairs(
                reduce(DataFrame.unionByName, joinable_entries), max_distance
            )
        joinable_entries.append(
            entries.join(skewed_signatures, "signature", "left_anti")
        )
        pending = checkpoint(entries.join(skewed_signatures, "signature", "left_semi"))
        width = next_width


def _with_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    doc_fingerprints = checkpoint(fingerprints(docs, shingle_words))
    components = connected_components(
        find_similar_pairs(doc_fingerprints, max_distance)
    ).withColumnRenamed("vertex", "fingerprint")
    labelled_docs = join_lookup(doc_fingerprints, components, ["fingerprint"], "left")
    return checkpoint(
        labelled_docs.withColumn("component", coalesce("component", "fingerprint"))
    )


def _majority_bits(hashes: np.ndarray) -> np.ndarray:
    set_bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        set_bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return 2 * set_bit_counts > len(hashes)


def _generate_wildcard_signatures(
    df: DataFrame, width: int, segment_bits: int
) -> DataFrame:
    """Generate one index entry per bit of ``rest``, whose ``signature`` hashes the bit's segment with that bit masked.

    Identical segments would match on every variant. To avoid redundant pairs, each entry stores its masked bit in
    ``hidden`` and joins only to entries with the opposite bit, except at a segment's first bit, where either matches.
    """
    exploded = df.selectExpr("*", f"explode(sequence(0, {width - 1})) AS place").select(
        "*",
        *aliased_columns(
            low=f"place - place % {segment_bits}", bit="getbit(rest, place)"
        ),
    )
    segment_mask = f"shiftrightunsigned(-1L, {_BITS - segment_bits})"
    variant = f"shiftrightunsigned(rest & ~shiftleft(1L, place), low) & {segment_mask}"
    low_bits_mask = "(~shiftleft(-1L, low))"
    return exploded.select(
        "fingerprint",
        *aliased_columns(
            rest=f"(rest & {low_bits_mask}) | (shiftrightunsigned(rest, {segment_bits}) & ~{low_bits_mask})",
            signature=f"xxhash64(signature, place, {variant})",
            hidden="shiftleft(hidden, 1) | if(place = low, 0, bit)",
            sought="shiftleft(sought, 1) | if(place = low, 0, 1 - bit)",
        ),
    )


def _find_skewed_signatures(
    entries: DataFrame, max_bucket_size: int
) -> DataFrame | None:
    """Return the signatures to split, or None. Bucket sizes are estimated by sampling, which affects only the plan."""
    stride = max(1, max_bucket_size // _SAMPLES_PER_FULL_BUCKET)
    sample_counts = (
        entries.filter(f"pmod(xxhash64(fingerprint), {stride}) = 0")
        .groupBy("signature")
        .count()
    )
    skewed_signatures = checkpoint(
        sample_counts.filter(col("count") * stride > max_bucket_size).select(
            "signature"
        )
    )
    return (
        broadcast_if_small(skewed_signatures)
        if get_size(skewed_signatures).rows
        else None
    )


def _verify_candidate_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left = entries.filter("hidden <= sought").select(
        *aliased_columns(key="signature ^ hidden", one="fingerprint")
    )
    right = entries.filter("hidden >= sought").select(
        *aliased_columns(key="signature ^ sought", other="fingerprint")
    )
    similar_pairs = left.join(right, "key").filter(
        f"bit_count(one ^ other) BETWEEN 1 AND {max_distance}"
    )
    return similar_pairs.select(
        *aliased_columns(source="least(one, other)", target="greatest(one, other)")
    ).distinct()
