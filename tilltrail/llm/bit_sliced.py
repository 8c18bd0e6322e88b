"""Exact top-k search by integer inner product on a bit-sliced index.

A block of rows is stored as one bitmap per dimension and bit of the quantised components. Scores for the whole block
are summed with bitwise operations, 64 rows per machine word, and the top rows are then selected starting from the
most significant bit of the sum (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", SIGMOD 2001).

Neither side is broadcast. The index and the queries are each partitioned into stripes, an equi-join pairs every index
stripe with every query stripe to form a tile, and each block emits at most ``k`` rows per query.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from tilltrail.functions.columns import aliased_columns
from tilltrail.llm.batches import ship_package
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ranking import get_top_k
from tilltrail.plans.sizing import get_shuffle_partitions

SCALE = 256
INDEX_BLOCK_ROWS = 8192
QUERY_BLOCK_ROWS = 2048

_BLOCK_SCHEMA = "stripe int, ids binary, dimensions int, base bigint, content binary"
_MATCH_SCHEMA = "query_id bigint, query_key bigint, vec_id bigint, score bigint"
_TILES_PER_TASK = 4
_WORD_BITS = 64
_WORDS_PER_CHUNK = 512
# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_LENGTH = 9.2e18


def quantise(vectors_df: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantised to integer ``components`` as ``floor(scale * x)``.

    Drops rows with a null id or vector, null or non-finite components, or values large enough that a score could
    overflow 64 bits.
    """
    squared_length = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    valid_df = vectors_df.filter(
        f"vec_id IS NOT NULL AND {squared_length} < {_MAX_SQUARED_LENGTH}"
    )
    components = f"transform(embedding, x -> floor({scale} * double(x)))"
    return valid_df.select(
        *aliased_columns(vec_id="bigint(vec_id)", components=components)
    )


def build_index(
    quantised_df: DataFrame, block_rows: int = INDEX_BLOCK_ROWS
) -> DataFrame:
    """Build a bit-sliced index with one row per block. It can be written as a table and searched later."""
    return _build_blocks(quantised_df, block_rows, _build_index_block)


def search(
    index_df: DataFrame, query_df: DataFrame, k: int, block_rows: int = QUERY_BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` top matches for each quantised query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Candidates with the query's id are excluded, and ties go to the smaller id. Shorter vectors are treated as
    zero-padded. Duplicate candidates each take a rank. Identical queries are deduplicated, while different queries
    that share an id are ranked separately.
    """
    index_df = checkpoint(index_df)
    distinct_df = checkpoint(
        query_df.select(
            "vec_id", "components", xxhash64("components").alias("key")
        ).distinct()
    )
    query_blocks_df = checkpoint(
        _build_blocks(distinct_df, block_rows, _build_query_block)
    )
    # Each side is replicated once per stripe of the other, so use only enough stripes to keep all tasks busy.
    tasks = get_shuffle_partitions(index_df.sparkSession)
    query_stripes = min(
        _count_stripes(query_blocks_df), math.isqrt(_TILES_PER_TASK * tasks)
    )
    index_stripes = min(
        _count_stripes(index_df), _TILES_PER_TASK * tasks // query_stripes
    )

    def replicate(
        blocks_df: DataFrame, alias: str, copies: int, tile: str
    ) -> DataFrame:
        df = blocks_df.selectExpr(
            "stripe",
            f"struct(*) AS {alias}",
            f"explode(sequence(0L, {copies - 1})) AS copy",
        )
        # Tiles are small but compute-heavy, so the partition count must not be derived from data size.
        return df.selectExpr(alias, f"{tile} AS tile").repartition(
            min(tasks, index_stripes * query_stripes), "tile"
        )

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index_block, query_block in zip(
                batch["candidates"], batch["questions"]
            ):
                yield _search_block(index_block.as_py(), query_block.as_py(), k)

    left = replicate(
        index_df,
        "candidates",
        query_stripes,
        f"copy * {index_stripes} + stripe % {index_stripes}",
    )
    right = replicate(
        query_blocks_df,
        "questions",
        index_stripes,
        f"stripe % {query_stripes} * {index_stripes} + copy",
    )
    matches_df = left.join(right.hint("merge"), "tile").mapInArrow(
        search_tiles, _MATCH_SCHEMA
    )
    top_k_df = get_top_k(
        matches_df, [desc("score"), "vec_id"], k, per=["query_id", "query_key"]
    )
    return top_k_df.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _build_blocks(
    vectors_df: DataFrame, block_rows: int, build_fn: Callable[[pa.RecordBatch], tuple]
) -> DataFrame:
    ship_package(vectors_df.sparkSession)

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripe = pa.array([TaskContext.get().partitionId()], pa.int32())
        for batch in batches:
            ids, dimensions, base, content = build_fn(batch)
            yield pa.record_batch(
                {
                    "stripe": stripe,
                    "ids": [ids.tobytes()],
                    "dimensions": pa.array([dimensions], pa.int32()),
                    "base": [base],
                    "content": [content.tobytes()],
                }
            )

    return vectors_df.repartition(vectors_df.count() // block_rows + 1).mapInArrow(
        build_blocks, _BLOCK_SCHEMA
    )


def _count_stripes(blocks_df: DataFrame) -> int:
    return blocks_df.selectExpr("coalesce(max(stripe), 0) + 1").first()[0]


def _to_matrix(components: pa.Array) -> np.ndarray:
    lengths = components.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        components.flatten().to_numpy()
    )
    return matrix


def _build_index_block(rows: pa.RecordBatch) -> tuple:
    """Sort rows by id and encode each component's delta from the block minimum as bitmaps by bit and dimension."""
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows["components"])
    base = int(matrix.min())
    deltas = np.ascontiguousarray(matrix.T) - base
    slices = [
        _bitmaps((deltas >> bit) & 1 == 1)
        for bit in range(max(1, int(deltas.max()).bit_length()))
    ]
    return rows["vec_id"].to_numpy(), matrix.shape[1], base, np.stack(slices)


def _build_query_block(rows: pa.RecordBatch) -> tuple:
    matrix = _to_matrix(rows["components"])
    return (
        np.column_stack([rows["vec_id"].to_numpy(), rows["key"].to_numpy()]),
        matrix.shape[1],
        0,
        matrix,
    )


def _bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % _WORD_BITS)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _search_block(index_block: dict, query_block: dict, k: int) -> pa.RecordBatch:
    ids = np.frombuffer(index_block["ids"], np.int64)
    words = -(-len(ids) // _WORD_BITS)
    dims = min(index_block["dimensions"], query_block["dimensions"])
    slices = np.frombuffer(index_block["content"], np.uint64).reshape(
        -1, index_block["dimensions"], words
    )[:, :dims]
    query_keys = np.frombuffer(query_block["ids"], np.int64).reshape(-1, 2)
    weights = np.frombuffer(query_block["content"], np.int64).reshape(
        len(query_keys), -1
    )[:, :dims]

    # Negative weights use the inverted bitmaps, and the trailing zero bitmap pads the addend lists. The inversion
    # and the block's base each add a constant offset to all of a query's scores.
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    offsets = index_block["base"] * weights.sum(axis=1) + (
        2 ** len(slices) - 1
    ) * np.minimum(weights, 0).sum(axis=1)

    matches = []
    chunk_size = max(1, _WORDS_PER_CHUNK // words)
    for start in range(0, len(query_keys), chunk_size):
        chunk = slice(start, start + chunk_size)
        sums = _weighted_sums(operands, weights[chunk])
        selected, tied = _select_top_k(sums, _bitmaps(ids != query_keys[chunk, :1]), k)
        for query_idx, (query_key, offset) in enumerate(
            zip(query_keys[chunk], offsets[chunk])
        ):
            # Tied rows have the same score and are already sorted by id.
            rows = np.concatenate(
                [
                    _bitmap_to_indices(selected[query_idx]),
                    _bitmap_to_indices(tied[query_idx]),
                ]
            )[:k]
            scores = _read_values(sums[:, query_idx], rows) + offset
            matches.append(
                np.column_stack([np.tile(query_key, (len(rows), 1)), ids[rows], scores])
            )
    return pa.record_batch(
        dict(
            zip(["query_id", "query_key", "vec_id", "score"], np.concatenate(matches).T)
        )
    )


def _weighted_sums(operands: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's weighted sum as bitmaps by bit and query, using shift-and-add multiplication."""
    dimensions = weights.shape[1]
    magnitudes = np.abs(weights)
    operand_indices = np.arange(dimensions) + dimensions * (weights < 0)
    indices_by_bit = []
    for bit in range(int(magnitudes.max()).bit_length()):
        has_bit = (magnitudes >> bit) & 1
        padded = np.sort(np.where(has_bit, operand_indices, 2 * dimensions), axis=1)
        indices_by_bit.append(padded[:, : has_bit.sum(axis=1).max()].T)

    zeros = np.zeros((1, len(weights), operands.shape[2]), np.uint64)
    sums, carries = [], []
    while carries or len(sums) < len(operands) + len(indices_by_bit):
        aligned = [
            (len(sums) - bit, indices) for bit, indices in enumerate(indices_by_bit)
        ]
        shifted = [
            operands[bit][indices]
            for bit, indices in aligned
            if 0 <= bit < len(operands)
        ]
        total, carries = _carry_save_add(np.concatenate([zeros, *shifted, *carries]))
        sums.append(total)
    return np.stack(sums)


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps at one bit position using full adders. Return the sum bitmap and the carries to the next position."""
    carries = []
    while len(addends) > 1:
        if len(addends) == 2:
            addends = np.concatenate([addends, np.zeros_like(addends[:1])])
        third = len(addends) // 3
        a = addends[:third]
        b = addends[third : 2 * third]
        c = addends[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        addends = addends[2 * third :]
        if third > 1 or carry.any():
            carries.append(carry)
    return addends[0], carries


def _select_top_k(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-query bitmaps of the rows guaranteed to be in the top ``k`` and those tied for the remaining ranks."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in sums[::-1]:
        candidates = selected | (tied & bit_slice)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    return selected, tied


def _read_values(slices: np.ndarray, rows: np.ndarray) -> np.ndarray:
    bits = (
        slices[:, rows // _WORD_BITS] >> (rows % _WORD_BITS).astype(np.uint64)
    ) & np.uint64(1)
    return (
        (bits << np.arange(len(slices), dtype=np.uint64)[:, None])
        .sum(axis=0)
        .view(np.int64)
    )
