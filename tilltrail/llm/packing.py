"""Best-fit packing of documents into training sequences, planned on the histogram of their lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on counts: it fills whole runs of
identically packed sequences at a time, and its cost and plan size depend only on the sequence length. Each piece is
then assigned the slot that matches its rank among the pieces of its length (based on Krell et al., "Efficient sequence
packing without cross-contamination", 2021).
"""

import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tilltrail.functions.columns import aliased_columns
from tilltrail.llm.arrays import lengths_to_offsets, concat_ranges, sequence_indices
from tilltrail.llm.batches import to_list_array, map_chunks
from tilltrail.llm.numbering import add_group_row_number
from tilltrail.llm.tables import select_id_and_bytes
from tilltrail.llm.tokenizing import make_text_encoder
from tilltrail.llm.word_cache import CACHED_CHUNK_BYTES
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


class Slots(NamedTuple):
    """Slots for ``per_sequence`` equal-length pieces, starting at ``first_offset``, in each sequence of a run."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize the documents, end each with ``end_id``, and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split, into full pieces and a remainder. Returns one row per piece with
    ``doc_id``, ``piece`` (0-based), ``start`` (in its document), ``length``, ``ids_crc32`` (over little-endian 32-bit
    ids), ``ids`` (if ``with_ids``), ``sequence_id`` and ``offset`` (in the sequence, without gaps). A null or empty
    text yields only the end token. Every row is packed, including duplicates and rows with a null id.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(chunk: pa.RecordBatch) -> dict:
        pieces = _split_into_pieces(
            chunk["doc_id"], encode(chunk["text"]), capacity, end_id
        )
        return {
            name: column for name, column in pieces.items() if with_ids or name != "ids"
        }

    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    texts = select_id_and_bytes(docs, make_valid_utf8("text"))
    return _assign_pieces_to_slots(
        map_chunks(texts, tokenize_and_split, schema, CACHED_CHUNK_BYTES), capacity
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed ``with_ids`` into rows of ``sequence_id``, ``ids`` and piece start ``offsets``."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        *aliased_columns(parts="sort_array(collect_list(struct(`offset`, ids)))")
    )
    return grouped_df.select(
        "sequence_id",
        *aliased_columns(ids="flatten(parts.ids)", offsets="parts.`offset`"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Each length splits at most two runs of identically packed sequences and opens at most two, regardless of its count.
    """
    plan: list[Slots] = []
    runs: list[tuple[int, int, int]] = (
        []
    )  # (free tokens, first sequence, number of sequences), in ascending order
    num_sequences = 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            remaining = num_pieces - rank
            best_fit_idx = bisect_left(runs, (length,))
            if best_fit_idx < len(runs):
                free_tokens, run_start, run_size = runs.pop(best_fit_idx)
            else:
                free_tokens = capacity
                run_start = num_sequences
                run_size = max(1, remaining // (capacity // length))
                num_sequences += run_size
            # Adding a piece only reduces a sequence's free space, so it stays the best fit until no more pieces fit.
            per_sequence = min(free_tokens // length, remaining)
            num_filled = min(run_size, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    run_start,
                    num_filled,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            insort(runs, (free_tokens - per_sequence * length, run_start, num_filled))
            if num_filled < run_size:
                insort(
                    runs, (free_tokens, run_start + num_filled, run_size - num_filled)
                )
            rank += num_filled * per_sequence
    return plan


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> dict:
    counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(counts), end_id).astype(
        "<i4", copy=False
    )
    pieces_per_doc = counts // capacity + 1
    doc_idx = sequence_indices(pieces_per_doc)
    piece_idx = concat_ranges(np.zeros_like(counts), pieces_per_doc)
    lengths = np.minimum(capacity, counts[doc_idx] + 1 - piece_idx * capacity)
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * capacity,
        "length": lengths,
        "ids_crc32": np.fromiter(
            map(zlib.crc32, np.split(ids, lengths_to_offsets(lengths)[1:-1])), np.int64
        ),
        "ids": to_list_array(ids, lengths),
    }


def _assign_pieces_to_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    pieces = checkpoint(pieces)
    histogram = dict(
        pieces.groupBy("length").count().collect()
    )  # at most ``capacity`` rows
    plan_rows = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Slots._fields, plan_rows.T)))
    )
    ranked_df = add_group_row_number(
        pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank"
    )
    joined_df = join_lookup(ranked_df, plan_df, ["length"])
    return joined_df.filter(
        "rank >= first_rank AND rank < first_rank + sequences * per_sequence"
    ).select(
        *pieces.columns,
        *aliased_columns(
            sequence_id="first_sequence + (rank - first_rank) div per_sequence",
            offset="first_offset + (rank - first_rank) % per_sequence * length",
        ),
    )
