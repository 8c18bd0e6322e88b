"""Scores documents with an n-gram model that is counted over the whole corpus, without pruning.

The model is as large as the corpus, so it stays distributed. Each block of documents fetches the global counts of
only the n-grams it contains. These define exactly the states and arcs of the backoff automaton that are reachable
from its texts, so the block can be scored locally.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from xxhash import xxh3_128_digest

from tilltrail.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    concat_ranges,
    hash_rows,
    sequence_sums,
    composite_sort_key,
)
from tilltrail.llm.backoff import END, START, Ngrams, compile_automaton
from tilltrail.llm.batches import lower_ascii, split_on_whitespace
from tilltrail.llm.blocks import Responses, Block, Blocks, Requests, Replies, workspace
from tilltrail.llm.tables import to_utf8_bytes
from tilltrail.plans.lineage import checkpoint

ORDER = 3
BLOCK_BYTES = 5 * 2**20

# Token strings for START and END. Words never contain a space, so these cannot collide with one.
_BOUNDARY_TOKENS = [b" start", b" end"]
# Words are identified by 91 bits of their hash, so collisions are negligible even among hundreds of billions.
_HASH_BITS = (63, 28)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


class _BlockNgrams(NamedTuple):
    """The distinct n-grams of a block's stream, in lexicographic order. Those that span two texts are never counted."""

    ending_at: np.ndarray  # index of the n-gram ending at each token
    one_end: np.ndarray
    context: np.ndarray
    word: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, and score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the base-10 log-probabilities
    ``base_score`` (add-one unigrams) and ``score`` (the n-gram model), and the model's ``perplexity``.

    A null or empty text yields only the end token, and long texts are not truncated. A null ``held_out`` is treated as
    true. Duplicate rows are each counted and scored. Without training data, all scores are 0.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes().alias("text"), is_held_out
    )
    with workspace(docs.sparkSession) as ws:
        blocks = ws.blocks(texts, _build_token_block, block_bytes)
        num_shards = blocks.size // block_bytes + 1
        blocks = _assign_word_ids(blocks, num_shards)
        discounts: list[float] = []
        for n in range(order, 1, -1):
            replies = _count_ngrams(blocks, n, num_shards)
            _, _, num_singletons, num_doubletons = _get_ngram_totals(replies)
            discounts.insert(
                0, (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
            )
            blocks = replies.into_blocks(partial(_store_counts, n), width=3)

        replies = _count_ngrams(blocks, 1, num_shards)
        total_tokens, num_distinct, _, _ = _get_ngram_totals(replies)

        def store_and_score(*args) -> dict:
            return _score_block(
                _store_counts(1, *args), discounts, total_tokens, num_distinct
            )

        scores = checkpoint(
            replies.into_rows(store_and_score, _SCORE_SCHEMA, width=3).rows
        )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _build_token_block(texts: pa.RecordBatch) -> Block:
    """Encode the texts as one stream of block-local word ids, with each text wrapped in START and END."""
    words, counts = split_on_whitespace(lower_ascii(texts["text"]))
    encoded = words.dictionary_encode()
    # Frequent words get small ids, which compress better.
    by_frequency = np.argsort(-np.bincount(encoded.indices.to_numpy()), kind="stable")
    offsets = lengths_to_offsets(counts + 2)
    stream = np.full(offsets[-1], END, np.int32)
    stream[offsets[:-1]] = START
    stream[concat_ranges(offsets[:-1] + 1, counts)] = (
        len(_BOUNDARY_TOKENS) + np.argsort(by_frequency)[encoded.indices.to_numpy()]
    )
    digests = b"".join(
        map(
            xxh3_128_digest,
            _BOUNDARY_TOKENS + encoded.dictionary.take(by_frequency).to_pylist(),
        )
    )
    high, low = (
        half & (2**bits - 1)
        for half, bits in zip(
            np.frombuffer(digests, "<i8").reshape(-1, 2).T, _HASH_BITS
        )
    )
    return Block(
        doc_id=texts["doc_id"].fill_null(0).to_numpy(),
        no_id=texts["doc_id"].is_null().to_numpy(zero_copy_only=False),
        held_out=texts["held_out"].to_numpy(zero_copy_only=False),
        offsets=offsets,
        stream=stream,
        credited=np.zeros(len(stream), bool),
        high=high,
        low=low,
    )


def _assign_word_ids(blocks: Blocks, num_shards: int) -> Blocks:
    """Add global ``word_ids`` to every block, assigning smaller ids to more frequent words."""

    def build_requests(block: Block) -> Requests:
        return Requests(
            block["high"] % num_shards,
            [block["high"], block["low"], np.bincount(block["stream"])],
        )

    def rank_by_frequency(columns: list[np.ndarray]) -> Responses:
        *digest, count = columns
        word_idx, _ = dense_ranks(composite_sort_key(digest))
        return Responses(
            [
                np.argsort(np.argsort(-np.bincount(word_idx, count), kind="stable"))[
                    word_idx
                ]
            ]
        )

    def store_word_ids(block: Block, requests: Requests, rank: np.ndarray) -> Block:
        return block.updated(
            {"word_ids": rank * num_shards + requests.owners}, drop=["high", "low"]
        )

    return blocks.consult(build_requests, rank_by_frequency).into_blocks(store_word_ids)


def _get_block_ngrams(block: Block, n: int) -> _BlockNgrams:
    def compute_ngrams() -> _BlockNgrams:
        stream = block["stream"]
        vocab_size = len(block["word_ids"])
        if n == 1:
            end_positions = np.empty(vocab_size, np.int64)
            end_positions[stream] = np.arange(len(stream))
            return _BlockNgrams(
                stream,
                end_positions,
                np.zeros(vocab_size, np.int64),
                np.arange(vocab_size),
            )
        keys = (
            np.roll(_get_block_ngrams(block, n - 1).ending_at, 1) * np.int64(vocab_size)
            + stream
        )
        ending_at, end_positions = dense_ranks(keys)
        distinct_keys = keys[end_positions]
        context = distinct_keys // vocab_size
        return _BlockNgrams(
            ending_at.astype(np.int32),
            end_positions,
            context,
            distinct_keys - context * vocab_size,
        )

    return block.derived(f"ngrams{n}", compute_ngrams)


def _get_ngram_word_ids(block: Block, n: int) -> list[np.ndarray]:
    """Return the global word ids of each distinct n-gram, as one array per word position."""
    if not n:
        return []
    ngrams = _get_block_ngrams(block, n)
    return [
        *(ids[ngrams.context] for ids in _get_ngram_word_ids(block, n - 1)),
        block["word_ids"][ngrams.word],
    ]


def _count_ngrams(blocks: Blocks, n: int, num_shards: int) -> Replies:
    """Sum each n-gram's training count and distinct follower count across all blocks.

    The owning shard also credits each distinct n-gram to exactly one block, which counts it as a follower of its
    context when the next lower order is aggregated.
    """

    def build_requests(block: Block) -> Requests:
        ngrams = _get_block_ngrams(block, n)
        word_ids = _get_ngram_word_ids(block, n)
        train_mask = np.repeat(~block["held_out"], np.diff(block["offsets"]))
        for lag in range(n - 1):
            train_mask &= np.roll(block["stream"] != START, lag)
        selections = (
            ngrams.ending_at.compress(mask) for mask in (train_mask, block["credited"])
        )
        counts = [
            np.bincount(indices, minlength=len(ngrams.word)) for indices in selections
        ]
        return Requests(hash_rows(word_ids) % num_shards, word_ids + counts)

    def aggregate_counts(columns: list[np.ndarray]) -> Responses:
        ngram_idx, unique_idx = dense_ranks(composite_sort_key(columns[:n]))
        count, followers = (
            np.bincount(ngram_idx, column).astype(np.int64) for column in columns[n:]
        )
        credited = np.zeros(len(ngram_idx), bool)
        credited[unique_idx[count > 0]] = True
        totals = [count.sum(), *map(np.count_nonzero, (count, count == 1, count == 2))]
        return Responses([count[ngram_idx], followers[ngram_idx], credited], totals)

    return blocks.consult(build_requests, aggregate_counts)


def _get_ngram_totals(replies: Replies) -> tuple[int, int, int, int]:
    """Return one order's training totals: occurrences, distinct n-grams, n-grams seen once and n-grams seen twice."""
    return tuple(
        replies.tallies()
        .selectExpr(*(f"coalesce(sum(tally[{i}]), 0)" for i in range(4)))
        .first()
    )


def _store_counts(
    n: int,
    block: Block,
    _: Requests,
    count: np.ndarray,
    followers: np.ndarray,
    credit: np.ndarray,
) -> Block:
    credited = np.zeros(len(block["stream"]), bool)
    credited[_get_block_ngrams(block, n).one_end.compress(credit) - 1] = True
    return block.updated(
        {f"count{n}": count, f"followers{n}": followers, "credited": credited}
    )


def _score_block(
    block: Block, discounts: list[float], total_tokens: int, num_distinct: int
) -> dict:
    stream, count = block["stream"], block["count1"]
    train_tokens = total_tokens - count[START]
    vocab_size = num_distinct - bool(count[START])
    unigram_probs = (count + 1) / (train_tokens + vocab_size + 1)

    orders = []
    for n in range(1, len(discounts) + 2):
        ngrams = _get_block_ngrams(block, n)
        suffix = (
            _get_block_ngrams(block, n - 1).ending_at[ngrams.one_end]
            if n > 1
            else ngrams.context
        )
        orders.append(
            Ngrams(
                ngrams.context,
                suffix,
                ngrams.word,
                block[f"count{n}"],
                block[f"followers{n}"],
            )
        )
    automaton = compile_automaton(orders, unigram_probs, discounts)

    tokens = stream[stream != START]
    lengths = np.diff(block["offsets"]) - 1
    return {
        "doc_id": pa.array(block["doc_id"], mask=block["no_id"]),
        "held_out": block["held_out"],
        "n_tokens": lengths,
        "n_known": sequence_sums((count > 0)[tokens], lengths),
        "train_tokens": np.full(len(lengths), train_tokens),
        "base_score": sequence_sums(np.log10(unigram_probs)[tokens], lengths),
        "score": sequence_sums(automaton.log_probabilities(tokens), lengths),
    }
