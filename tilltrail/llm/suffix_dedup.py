"""Exact substring deduplication across documents using a suffix array.

A byte is removed if it lies in a *window* of ``min_bytes`` that also occurs in a document with a smaller id. Suffix
sorting shuffles about 50 bytes per input byte, so two steps first shrink the input without changing the result:

- Identical texts, and later identical passages, are deduplicated, keeping the smallest id.
- Identical windows have the same anchor, so windows whose anchor occurs in no other text are filtered out.

The remaining passages are sorted into a single suffix array, where identical windows are adjacent.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, sha2, struct, unhex

from tilltrail.functions.columns import aliased_columns
from tilltrail.llm.anchors import MIN_WINDOW, find_anchors
from tilltrail.llm.arrays import (
    run_start_mask,
    dense_ranks,
    lengths_to_offsets,
    concat_ranges,
)
from tilltrail.llm.batches import get_byte_buffers, split_at_offsets, to_list_array
from tilltrail.llm.blocks import Responses, Block, Requests, Table, Workspace, workspace
from tilltrail.llm.suffix_sort import RANGE_SYMBOLS, find_later_occurrences
from tilltrail.llm.tables import row_key, to_utf8_bytes, with_text
from tilltrail.plans.lineage import checkpoint

MIN_BYTES = 50

# Anchors are sparse, so a text block can be larger than a suffix block for the same amount of work.
_TEXT_BLOCK_FACTOR = 8
_TEXT_BLOCKS_PER_PARTITION = 2
# With about a million anchors per partition, roughly 1 in 10,000 collides and is treated as shared. This only adds work.
_ANCHOR_BITS = 34
_ANCHORS_PER_PASSAGE = 16
_MAX_PASSAGE_WINDOWS = 2**16


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = RANGE_SYMBOLS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``spans`` of UTF-8 bytes to remove, and ``kept`` bytes.

    Windows never cross document boundaries and are matched against the original input. Null text is treated as empty,
    and texts shorter than a window are unchanged. Matches within a text or between rows with the same id, including
    duplicate rows, are ignored. Null ids sort last. ``block_bytes`` sets the task size and does not affect the result.
    """
    docs_with_spans = _with_spans(docs, min_bytes, block_bytes)
    output_columns = aliased_columns(
        n_bytes="bigint(length(bytes))",
        spans="spans",
        kept=f"binary({_deduplicated_text_expr()})",
    )
    return docs_with_spans.select("row.doc_id", *output_columns)


def remove_duplicate_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = RANGE_SYMBOLS
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from each document, preserving all columns.

    Characters only partly covered by a span are kept, so texts remain valid UTF-8. Fully covered documents are dropped.
    """

    def is_continuation_byte_expr(offset: str) -> str:
        return f"substring(data, {offset} + 1, 1) BETWEEN X'80' AND X'BF'"

    def char_boundary_expr(offset: str, sign: str) -> str:
        when_clauses = " ".join(
            f"WHEN NOT {is_continuation_byte_expr(f'{offset} {sign} {n}')} THEN {n}"
            for n in range(3)
        )
        return f"{offset} {sign} CASE {when_clauses} ELSE 3 END"

    aligned_span_expr = f"named_struct('start', {char_boundary_expr('s.start', '+')}, 'end', {char_boundary_expr('s.end', '-')})"
    docs_with_spans = _with_spans(docs, min_bytes, block_bytes)
    retained_docs = docs_with_spans.filter(
        "get(spans, 0).end - get(spans, 0).start IS DISTINCT FROM length(bytes)"
    )
    aligned_docs = retained_docs.withColumn(
        "spans", expr(_bind_row_bytes(f"transform(spans, s -> {aligned_span_expr})"))
    )
    deduplicated_row = col("row").withField(
        "text", expr(f"if(size(spans) = 0, row.text, {_deduplicated_text_expr()})")
    )
    return with_text(
        aligned_docs.select(deduplicated_row.alias("row")).select("row.*"), col("text")
    )


def _deduplicated_text_expr() -> str:
    gap_bounds = (
        "concat(array(0), spans.end), concat(spans.start, array(length(bytes)))"
    )
    return _bind_row_bytes(
        f"array_join(zip_with({gap_bounds}, (low, high) -> string(substring(data, low + 1, high - low))), '')"
    )


def _bind_row_bytes(expression: str) -> str:
    """Bind ``data`` to the row's bytes. Referencing the column directly would copy the whole text for every span."""
    return f"transform(array(bytes), data -> {expression})[0]"


def _with_spans(docs: DataFrame, window_size: int, block_bytes: int) -> DataFrame:
    """Return each input ``row`` with its text as ``bytes`` and the ``spans`` to remove."""
    if window_size < MIN_WINDOW:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW}")
    texts = docs.select(row_key().alias("key"), to_utf8_bytes().alias("text"))
    canonical_keys = checkpoint(
        texts.groupBy(unhex(sha2("text", 256)))
        .agg(*aliased_columns(id="min(key.id)", text_hash="min(key.text_hash)"))
        .select(struct("id", "text_hash").alias("key"))
    )
    with workspace(docs.sparkSession) as ws:
        candidates = _find_candidate_passages(
            ws, texts.join(canonical_keys, "key", "left_semi"), window_size, block_bytes
        )
        spans = _merge_spans_by_text(
            candidates.rows,
            _find_passage_duplicates(
                ws, candidates.rows, window_size, block_bytes
            ).rows,
        )
        canonical_spans = checkpoint(
            canonical_keys.join(spans, "key", "left").select(
                "key", *aliased_columns(spans="coalesce(spans, array())")
            )
        )

    # A row without a canonical key is an exact duplicate of an earlier document.
    full_span_expr = f"if(length(bytes) < {window_size}, array(), array(named_struct('start', 0, 'end', length(bytes))))"
    joined = docs.select(struct("*").alias("row"), row_key().alias("key")).join(
        canonical_spans, "key", "left"
    )
    return joined.withColumn("bytes", to_utf8_bytes("row.text")).withColumn(
        "spans", coalesce("spans", expr(full_span_expr))
    )


def _find_candidate_passages(
    ws: Workspace, texts: DataFrame, window_size: int, block_bytes: int
) -> Table:
    """Return passages that together contain, exactly once, every window whose anchor also occurs in another text."""
    blocks = ws.blocks(
        texts.select("key.*", "text"),
        _build_text_block,
        _TEXT_BLOCK_FACTOR * block_bytes,
    )
    num_partitions = (
        blocks.size // (_TEXT_BLOCKS_PER_PARTITION * _TEXT_BLOCK_FACTOR * block_bytes)
        + 1
    )

    def build_anchor_requests(block: Block) -> Requests:
        anchors = block.derived(
            "anchors",
            lambda: find_anchors(block["bytes"], block["offsets"], window_size),
        )
        anchor_ranks, first_indices = dense_ranks(anchors.hash)
        in_multiple_texts = np.zeros(len(first_indices), bool)
        in_multiple_texts[
            anchor_ranks[anchors.text != anchors.text[first_indices][anchor_ranks]]
        ] = True
        distinct_hashes = anchors.hash[first_indices]
        truncated_hashes = distinct_hashes & (2**_ANCHOR_BITS - 1)
        return Requests(
            (distinct_hashes >> _ANCHOR_BITS) % num_partitions,
            [2 * truncated_hashes + in_multiple_texts],
            anchor_ranks,
        )

    def flag_shared_anchors(columns: list[np.ndarray]) -> Responses:
        anchor_ranks, _ = dense_ranks(columns[0] >> 1)
        return Responses(
            [(np.bincount(anchor_ranks) > 1)[anchor_ranks] | (columns[0] & 1)]
        )

    def extract_passages(
        block: Block, requests: Requests, is_shared: np.ndarray
    ) -> dict:
        anchors = block.derived(
            "anchors",
            lambda: find_anchors(block["bytes"], block["offsets"], window_size),
        )
        text_indices, starts_in_block, window_counts, anchor_hashes = (
            column[is_shared[requests.of_item] > 0] for column in anchors
        )
        starts_in_text = starts_in_block - block["offsets"][text_indices]
        # Content-defined chunking makes near-duplicate texts produce identical passages.
        is_passage_start = run_start_mask(anchor_hashes) & (
            anchor_hashes % _ANCHORS_PER_PASSAGE == 0
        )
        is_passage_start |= run_start_mask(
            starts_in_block - lengths_to_offsets(window_counts)[:-1]
        ) | run_start_mask(starts_in_text // _MAX_PASSAGE_WINDOWS)
        lengths = (
            np.diff(
                lengths_to_offsets(window_counts)[np.append(is_passage_start, True)]
            )
            + window_size
            - 1
        )
        return {
            "id": block["id"][text_indices[is_passage_start]],
            "text_hash": block["text_hash"][text_indices[is_passage_start]],
            "start": starts_in_text[is_passage_start].astype(np.int32),
            "least_anchor": np.minimum.reduceat(
                anchor_hashes, np.flatnonzero(is_passage_start)
            ),
            "text": split_at_offsets(
                block["bytes"][
                    concat_ranges(starts_in_block[is_passage_start], lengths)
                ],
                lengths_to_offsets(lengths),
            ).cast(pa.binary()),
        }

    schema = "id bigint, text_hash bigint, start int, least_anchor bigint, text binary"
    return blocks.consult(build_anchor_requests, flag_shared_anchors).into_rows(
        extract_passages, schema
    )


def _build_text_block(texts: pa.RecordBatch) -> Block:
    data, offsets = get_byte_buffers(texts["text"])
    return Block(
        bytes=data,
        offsets=offsets,
        id=texts["id"].to_numpy(),
        text_hash=texts["text_hash"].to_numpy(),
    )


def _find_passage_duplicates(
    ws: Workspace, candidates: DataFrame, window_size: int, block_bytes: int
) -> Table:
    """Return each distinct passage's ``digest``, smallest ``id``, and ``spans`` that also occur under a smaller id."""

    def build_passage_block(passages: pa.RecordBatch) -> Block:
        data, offsets = get_byte_buffers(passages["text"])
        is_window_start = np.ones(len(data), bool)
        is_window_start[offsets[1:, None] - np.arange(1, window_size)] = False
        return Block(
            symbols=data,
            wanted=is_window_start,
            offsets=offsets,
            id=passages["id"].to_numpy(),
        )

    def get_window_doc_ids(block: Block) -> np.ndarray:
        return np.repeat(block["id"], np.diff(block["offsets"]) - window_size + 1)

    def build_passage_spans(block: Block, duplicate_positions: np.ndarray) -> dict:
        offsets = block["offsets"]
        is_span_start = run_start_mask(
            duplicate_positions - np.arange(len(duplicate_positions))
        )
        first_positions = duplicate_positions[is_span_start]
        last_positions = duplicate_positions[np.roll(is_span_start, -1)]
        passage_indices = np.searchsorted(offsets, first_positions, "right") - 1
        bounds = [
            (positions - offsets[passage_indices]).astype(np.int32)
            for positions in (first_positions, last_positions + window_size)
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return {
            "digest": [
                hashlib.sha256(text).digest()
                for text in split_at_offsets(block["symbols"], offsets).to_pylist()
            ],
            "id": block["id"],
            "spans": to_list_array(
                spans, np.bincount(passage_indices, minlength=len(offsets) - 1)
            ),
        }

    # Overlapping passages tend to share a minimum anchor. Co-locating them lets a block emit identical windows once.
    distinct_passages = candidates.groupBy("text").agg(
        *aliased_columns(id="min(id)", least_anchor="min(least_anchor)")
    )
    blocks = ws.blocks(
        distinct_passages.orderBy("least_anchor", "id"),
        build_passage_block,
        block_bytes,
    )
    schema = "digest binary, id bigint, spans array<struct<start: int, end: int>>"
    return find_later_occurrences(
        blocks,
        window_size,
        get_window_doc_ids,
        build_passage_spans,
        schema,
        block_bytes,
    )


def _merge_spans_by_text(candidates: DataFrame, passage_spans: DataFrame) -> DataFrame:
    """Merge spans into maximal spans per ``key``. A passage that also occurs under a smaller id is covered in full."""
    hashed_passages = candidates.select(
        "*", *aliased_columns(digest="unhex(sha2(text, 256))", size="length(text)")
    )
    explode_spans_expr = (
        "explode(coalesce(spans, array(named_struct('start', 0, 'end', size))))"
    )
    spans = hashed_passages.join(passage_spans, ["digest", "id"], "left").select(
        "id", "text_hash", "start", *aliased_columns(span=explode_spans_expr)
    )
    spans = spans.select(
        *aliased_columns(
            key="struct(id, text_hash)",
            span="named_struct('start', start + span.start, 'end', start + span.end)",
        )
    )
    # Spans consist of distinct fixed-length windows, so sorting by start also sorts by end.
    spans_by_key = spans.groupBy("key").agg(
        *aliased_columns(spans="sort_array(collect_set(span))")
    )
    starts_expr = (
        "filter(spans, (s, i) -> coalesce(get(spans, i - 1).end < s.start, true))"
    )
    ends_expr = (
        "filter(spans, (s, i) -> coalesce(s.end < get(spans, i + 1).start, true))"
    )
    merged_spans_expr = f"zip_with({starts_expr}, {ends_expr}, (a, b) -> named_struct('start', a.start, 'end', b.end))"
    return spans_by_key.select("key", *aliased_columns(spans=merged_spans_expr))
