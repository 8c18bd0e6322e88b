"""Score document toxicity with a weighted pattern grammar that detects attacks (insults and threats) per clause."""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct

from tilltrail.llm.arrays import (
    run_start_mask,
    concat_ranges,
    sequence_indices,
    sequence_sums,
)
from tilltrail.llm.batches import (
    find_byte_runs,
    get_byte_buffers,
    chunks,
    extract_byte_ranges,
    repartition_small_input,
    ship_package,
)
from tilltrail.llm.tables import to_utf8_bytes
from tilltrail.llm.toxicity_grammar import SEED_WORDS, Symbol, clause_grammar

THRESHOLD = 0.7
WORD_END = " "
# Intercept, log-evidence and log-length coefficients. With these defaults, two unweighted attacks exceed the threshold.
PRIOR_COEFFICIENTS = (-5.0, 6.0, 0.0)

_TYPICAL_TOKENS = 300
_TYPOGRAPHIC_QUOTES = {"’": "'", "“": '"', "”": '"'}
_SEED_CLASSES = {"\n": Symbol.BREAK} | {
    word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()
}
_IS_WORD_BYTE = np.array([code >= 128 or chr(code).isalnum() for code in range(256)])
_IS_CLAUSE_PUNCTUATION = np.array([chr(code) in _SEED_CLASSES for code in range(256)])


class WordBatch(NamedTuple):
    """Dictionary-encoded tokens (lowercase words and clause punctuation) for a batch of texts."""

    distinct: pa.Array
    index: np.ndarray  # Index of each token in ``distinct``
    per_text: np.ndarray


class GrammarMatches(NamedTuple):
    """Grammar match statistics for each text in a batch."""

    tokens: np.ndarray
    matched_clauses: np.ndarray
    evidence: np.ndarray  # Sum of the matched clauses' scores


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult terms and coefficients. A term is a word prefix, or a whole word if it ends with ``WORD_END``."""

    insult_terms: list[str] = field(default_factory=list)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def examine(self, words: WordBatch) -> GrammarMatches:
        """Run the grammar on each clause, skipping those with no insult or harm word since they cannot match."""
        symbols = self.classify(words.distinct)[words.index]
        text_idx = sequence_indices(words.per_text)
        clause_starts = np.flatnonzero(
            run_start_mask(text_idx) | np.roll(symbols == Symbol.BREAK, 1)
        )
        lengths = np.diff(clause_starts, append=len(symbols))
        is_candidate = (
            sequence_sums(
                (symbols == Symbol.INSULT) | (symbols == Symbol.HARM), lengths
            )
            > 0
        )
        starts = clause_starts[is_candidate]
        lengths = lengths[is_candidate]

        outputs, weights = clause_grammar().run(
            symbols[concat_ranges(starts, lengths)], lengths
        )
        scores = sequence_sums(weights * (outputs == Symbol.ATTACK), lengths)
        clause_counts = np.bincount(text_idx[starts], minlength=len(words.per_text))
        return GrammarMatches(
            words.per_text,
            sequence_sums(scores > 0, clause_counts),
            sequence_sums(scores, clause_counts),
        )

    def probability(self, matches: GrammarMatches) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return 1 / (
            1
            + np.exp(
                -build_score_features(matches.evidence, matches.tokens)
                @ self.coefficients
            )
        )

    def classify(self, words: pa.Array) -> np.ndarray:
        """Map each word to its grammar symbol."""
        seed_idx = pc.index_in(
            words, pa.array(list(_SEED_CLASSES), words.type)
        ).fill_null(len(_SEED_CLASSES))
        symbols = np.array([*_SEED_CLASSES.values(), Symbol.WORD], np.uint8)[
            seed_idx.to_numpy()
        ]
        insult_idx, _ = find_term_matches(words, self.insult_terms)
        symbols[insult_idx[symbols[insult_idx] == Symbol.WORD]] = Symbol.INSULT
        return symbols


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``matched_clauses``, ``evidence`` and ``tokens`` for each input row.

    Scores depend only on the text, so duplicate rows get the same score and null ids have no effect. Null or empty
    texts get zero evidence and a low score. Long texts are not truncated.
    """
    return _with_toxicity_scores(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all input columns."""
    return (
        _with_toxicity_scores(docs, model)
        .filter(col("verdict.score") < threshold)
        .select("row.*")
    )


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize valid UTF-8 texts. An apostrophe between letters is treated as part of the word."""
    lowered = pc.utf8_lower(texts.cast(pa.large_binary()).view(pa.large_string()))
    for typographic, plain in _TYPOGRAPHIC_QUOTES.items():
        lowered = pc.replace_substring(lowered, typographic, plain)
    data, offsets = get_byte_buffers(lowered)
    in_word = _IS_WORD_BYTE.take(data)
    apostrophes = np.setdiff1d(
        np.flatnonzero(data == ord("'")), np.concatenate([offsets, offsets - 1])
    )
    in_word[apostrophes] = in_word[apostrophes - 1] & in_word[apostrophes + 1]
    starts, ends, counts = find_byte_runs(
        in_word, offsets, alone=_IS_CLAUSE_PUNCTUATION.take(data)
    )
    encoded = extract_byte_ranges(data, starts, ends).dictionary_encode()
    return WordBatch(
        encoded.dictionary.view(pa.large_string()), encoded.indices.to_numpy(), counts
    )


def extract_terms_of_length(
    words: pa.Array, length: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of words long enough to yield a term of ``length`` characters, along with those terms."""
    word_idx = np.flatnonzero(
        pc.utf8_length(words).to_numpy() + len(WORD_END) >= length
    )
    return word_idx, pc.utf8_rpad(
        pc.utf8_slice_codeunits(words.take(word_idx), 0, length), length, WORD_END
    )


def find_term_matches(
    words: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and term index of each match."""
    matches = [np.zeros((2, 0), np.int64)]
    for length in set(map(len, terms)):
        word_idx, prefixes = extract_terms_of_length(words, length)
        term_idx = (
            pc.index_in(prefixes, pa.array(terms, words.type)).fill_null(-1).to_numpy()
        )
        matches.append(np.stack([word_idx, term_idx])[:, term_idx >= 0])
    return tuple(np.concatenate(matches, axis=1))


def build_score_features(evidence: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length corrects for chance matches in long texts, so it is zero without evidence."""
    log_length = np.log1p(token_counts / _TYPICAL_TOKENS)
    return np.column_stack(
        [np.ones(len(token_counts)), np.log1p(evidence), (evidence > 0) * log_length]
    )


def _with_toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    @arrow_udf(
        "struct<score: double, tokens: bigint, matched_clauses: bigint, evidence: double>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        chunk_matches = [
            model.examine(split_words(texts[chunk])) for chunk in chunks(texts)
        ]
        matches = GrammarMatches(*map(np.concatenate, zip(*chunk_matches)))
        return pa.StructArray.from_arrays(
            [model.probability(matches), *matches], ["score", *GrammarMatches._fields]
        )

    ship_package(docs.sparkSession)
    return repartition_small_input(docs).select(
        struct("*").alias("row"),
        score_texts(to_utf8_bytes(make_valid_utf8("text"))).alias("verdict"),
    )
