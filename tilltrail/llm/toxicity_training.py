"""Train the toxicity model on labelled documents by learning additional insult terms and calibrating the score."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    make_valid_utf8,
    xxhash64,
)

from tilltrail.functions.columns import aliased_columns
from tilltrail.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    concat_ranges,
    sequence_indices,
    composite_sort_key,
)
from tilltrail.llm.batches import to_list_array, map_chunks
from tilltrail.llm.tables import select_id_and_bytes
from tilltrail.llm.toxicity import (
    PRIOR_COEFFICIENTS,
    ToxicityModel,
    WordBatch,
    find_term_matches,
    build_score_features,
    split_words,
    extract_terms_of_length,
)
from tilltrail.llm.toxicity_grammar import Symbol
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ranking import get_top_k

MAX_LABELLED = 20_000

_TERM_LENGTHS = range(4, 13)
_COUNTING_CHUNK_BYTES = 4 * 2**20
# Larger pages use more memory but need fewer Spark jobs. The page size does not affect which terms are selected.
_TERMS_PER_PAGE = 1_000
_MIN_PRECISION = 0.6
# Three toxic documents with one match each are not enough to select a term. False positives carry a small penalty,
# because a single match is not enough to flag a clean document.
_MIN_GAIN = 1.6
_FALSE_POSITIVE_COST = 0.5
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 50


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Train on at most ``max_labelled`` documents, sampled by hash from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null labels and ids are ignored, a document is toxic if any of its labels is positive, and texts are deduplicated.
    With no labels, the result is the default model.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="max(toxic) > 0"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_labelled)
    labelled = select_id_and_bytes(docs, make_valid_utf8("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    labelled = labelled.withColumn("text_hash", xxhash64("text"))
    deduped_by_id = get_top_k(labelled, ["text_hash"], 1, per=["doc_id"]).drop(
        "position"
    )
    deduped_by_text = get_top_k(deduped_by_id, [desc("toxic")], 1, per=["text_hash"])
    examples = checkpoint(deduped_by_text.select("text_hash", "text", "toxic"))
    model = ToxicityModel(_select_terms(examples, _find_candidate_terms(examples)))
    return replace(model, coefficients=_calibrate(examples, model))


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    """Return each ``term`` that occurs mainly in toxic documents, with its ``lead`` (toxic minus clean matches)."""

    def count_terms(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        text_idx, word_idx = _find_unclassified_words(words)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        toxic_counts, clean_counts = (
            np.bincount(word_idx[mask], minlength=len(words.distinct))
            for mask in (is_toxic, ~is_toxic)
        )
        source_word_idx, encoded = _extract_all_terms(words)
        sums = (
            np.bincount(encoded.indices.to_numpy(), count[source_word_idx]).astype(
                np.int64
            )
            for count in (toxic_counts, clean_counts)
        )
        return {
            "term": encoded.dictionary.cast(pa.string()),
            "toxic": next(sums),
            "clean": next(sums),
        }

    counts = map_chunks(
        examples,
        count_terms,
        "term string, toxic bigint, clean bigint",
        _COUNTING_CHUNK_BYTES,
    )
    totals = counts.groupBy("term").agg(
        *aliased_columns(toxic="sum(toxic)", clean="sum(clean)")
    )
    candidates = totals.filter(
        f"toxic > 2 * {_MIN_GAIN} AND toxic >= {_MIN_PRECISION} * (toxic + clean)"
    )
    return candidates.selectExpr("term", "toxic - clean AS lead")


def _with_matches(examples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each candidate's matching text hashes (``texts``) and its coverage of each text (``explained``)."""

    def find_matches(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        text_idx, word_idx = _find_unclassified_words(words)
        source_word_idx, encoded = _extract_all_terms(words)
        terms_per_word = np.bincount(source_word_idx, minlength=len(words.distinct))
        term_idx = encoded.indices.to_numpy()[np.argsort(source_word_idx)][
            concat_ranges(
                lengths_to_offsets(terms_per_word)[word_idx], terms_per_word[word_idx]
            )
        ]
        text_idx = np.repeat(text_idx, terms_per_word[word_idx])
        pair_ids, first_indices = dense_ranks(composite_sort_key([term_idx, text_idx]))
        texts_per_term = np.bincount(
            term_idx[first_indices], minlength=len(encoded.dictionary)
        )
        return {
            "term": encoded.dictionary.cast(pa.string()),
            "texts": to_list_array(
                chunk["text_hash"].to_numpy()[text_idx[first_indices]], texts_per_term
            ),
            "explained": to_list_array(
                1 - 0.5 ** np.bincount(pair_ids), texts_per_term
            ),
        }

    matches = map_chunks(
        examples,
        find_matches,
        "term string, texts array<bigint>, explained array<double>",
    )
    by_term = join_lookup(matches, candidates, ["term"]).groupBy("term", "lead")
    aggregated = by_term.agg(
        *aliased_columns(parts="collect_list(struct(texts, explained))")
    )
    return aggregated.select(
        "term",
        "lead",
        *aliased_columns(
            texts="flatten(parts.texts)", explained="flatten(parts.explained)"
        ),
    )


def _select_terms(examples: DataFrame, candidates: DataFrame) -> list[str]:
    """Greedily select the terms with the highest marginal gain in coverage of the toxic documents.

    Each match halves a toxic document's residual weight. This quickly reduces the gain of words that merely co-occur
    with insults or are shared by near-duplicates of one toxic document.

    Spark ranks all candidates by gain, and the top page is collected to the driver. Gains never increase, so the page's
    best term is the global best until it falls below the page's cutoff. At that point all candidates are reranked.
    """

    def compute_doc_weights(chunk: pa.RecordBatch) -> dict:
        residual = 0.5 ** ToxicityModel().examine(split_words(chunk["text"])).evidence
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        return {
            "text_hash": chunk["text_hash"],
            "worth": np.where(is_toxic, residual, -_FALSE_POSITIVE_COST),
        }

    weight_table = (
        map_chunks(examples, compute_doc_weights, "text_hash bigint, worth double")
        .toArrow()
        .sort_by("text_hash")
    )
    hashes, doc_weights = (column.to_numpy().copy() for column in weight_table.columns)
    matches = checkpoint(_with_matches(examples, candidates))
    selected = []
    while len(page := _fetch_top_candidates(matches, hashes, doc_weights, selected)):
        terms, texts, coverage_lists = (
            page[name].combine_chunks() for name in ("term", "texts", "explained")
        )
        term_idx, doc_idx, coverage = _flatten_matches(texts, coverage_lists, hashes)
        page_cutoff = min((gain, -i) for i, gain in enumerate(page["gain"].to_pylist()))
        is_last_page = len(page) < _TERMS_PER_PAGE
        available = np.ones(len(page), bool)
        while True:
            gains = _compute_term_gains(
                term_idx, doc_weights[doc_idx] * coverage, available
            )
            best = int(gains.argmax())
            if is_last_page and gains[best] < _MIN_GAIN:
                return selected
            if not is_last_page and (gains[best], -best) < page_cutoff:
                break
            selected.append(terms[best].as_py())
            is_toxic_match = (term_idx == best) & (doc_weights[doc_idx] > 0)
            doc_weights[doc_idx[is_toxic_match]] *= 1 - coverage[is_toxic_match]
            available &= _no_prefix_overlap_mask(terms, selected[-1:])
    return selected


def _fetch_top_candidates(
    matches: DataFrame, hashes: np.ndarray, worth: np.ndarray, selected: list[str]
) -> pa.Table:
    """Collect one page of eligible candidates with the highest ``gain``, sorted in tie-break order."""

    @arrow_udf("double")
    def compute_gain(
        terms: pa.Array, texts: pa.Array, coverage_lists: pa.Array
    ) -> pa.Array:
        term_idx, doc_idx, coverage = _flatten_matches(texts, coverage_lists, hashes)
        return pa.array(
            _compute_term_gains(
                term_idx,
                worth[doc_idx] * coverage,
                _no_prefix_overlap_mask(terms, selected),
            )
        )

    tie_breakers = [desc("lead"), desc(F.length("term")), "term"]
    # Mark the UDF nondeterministic so Spark does not evaluate it once for the filter and again for the projection.
    scored = matches.withColumn(
        "gain", compute_gain.asNondeterministic()("term", "texts", "explained")
    )
    top_candidates = (
        scored.filter(col("gain") >= _MIN_GAIN)
        .orderBy(desc("gain"), *tie_breakers)
        .limit(_TERMS_PER_PAGE)
    )
    return top_candidates.orderBy(*tie_breakers).toArrow()


def _flatten_matches(
    texts: pa.Array, coverage_lists: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each match's term index, text index in the sorted ``hashes``, and coverage."""
    term_idx = sequence_indices(texts.value_lengths().to_numpy())
    return (
        term_idx,
        np.searchsorted(hashes, texts.flatten().to_numpy()),
        coverage_lists.flatten().to_numpy(),
    )


def _compute_term_gains(
    term: np.ndarray, match_gains: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Sum the match gains for each available term, rounding so that summation order does not affect ties."""
    return np.bincount(term, match_gains, len(available)).round(9) * available


def _no_prefix_overlap_mask(terms: pa.Array, selected: list[str]) -> np.ndarray:
    """Return a mask of the terms that neither start with a selected term nor are a prefix of one."""
    prefixes = pa.array(
        [term[:length] for term in selected for length in _TERM_LENGTHS], terms.type
    )
    mask = ~pc.is_in(terms, prefixes).to_numpy(zero_copy_only=False)
    mask[find_term_matches(terms, selected)[0]] = False
    return mask


def _calibrate(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression on the grammar match features, L2-regularized towards the prior coefficients."""

    def compute_match_stats(chunk: pa.RecordBatch) -> dict:
        matches = model.examine(split_words(chunk["text"]))
        return {
            "evidence": matches.evidence,
            "tokens": matches.tokens,
            "toxic": chunk["toxic"],
        }

    match_stats = map_chunks(
        examples, compute_match_stats, "evidence double, tokens bigint, toxic boolean"
    ).toArrow()
    evidence, token_counts, is_toxic = (
        column.to_numpy() for column in match_stats.columns
    )
    features = build_score_features(evidence, token_counts)
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (predicted - is_toxic) + _PRIOR_STRENGTH * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def _extract_all_terms(words: WordBatch) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Extract terms of every length from the distinct words. Return source word indices and the encoded terms."""
    word_indices, terms = zip(
        *(extract_terms_of_length(words.distinct, length) for length in _TERM_LENGTHS)
    )
    return np.concatenate(word_indices), pa.concat_arrays(terms).dictionary_encode()


def _find_unclassified_words(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word index) pairs, excluding words that already have a grammar class."""
    text_idx = sequence_indices(words.per_text)
    _, first_indices = dense_ranks(composite_sort_key([text_idx, words.index]))
    first_indices = first_indices[
        ToxicityModel().classify(words.distinct)[words.index[first_indices]]
        == Symbol.WORD
    ]
    return text_idx[first_indices], words.index[first_indices]
