"""Tokenization and word-shape features for PII detection.

A token is an alphanumeric run or a single punctuation character. Its shape encodes its character classes and
approximate length, so ``Mara`` and ``Omar`` share a shape, as do all sixteen-digit numbers.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilltrail.llm.arrays import run_start_mask, sequence_indices
from tilltrail.llm.batches import (
    find_byte_runs,
    get_byte_buffers,
    extract_byte_ranges,
    lower_ascii,
)

# Context words that indicate the type of a nearby value. A matching token uses its cue group as its shape.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof dear mme herr frau señor señora",
    "name": "name signed regards sincerely",
    "phone": "phone tel telephone mobile fax call",
    "card": "card visa mastercard amex",
    "identity": "ssn passport iban",
    "secret": "token secret password passwd apikey key bearer",
    "harmless": "version order invoice isbn commit checksum page",
}

_CUES = pa.array(
    [word.encode() for words in CUE_WORDS.values() for word in words.split()],
    pa.large_binary(),
)
_CUE_GROUP = np.repeat(
    np.arange(len(CUE_WORDS)), [len(words.split()) for words in CUE_WORDS.values()]
)

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_HEX = 8
_MARK = 16
_FORMS = (
    "lower",
    "capitalised",
    "upper",
    "mixed case",
    "number",
    "hexadecimal",
    "code",
)
_LENGTH_CLASS_LOWER_BOUNDS = (1, 2, 3, 4, 5, 7, 9, 11, 13, 15, 17, 20, 32)
_LENGTH_CLASS = (
    np.searchsorted(
        _LENGTH_CLASS_LOWER_BOUNDS,
        np.arange(_LENGTH_CLASS_LOWER_BOUNDS[-1] + 1),
        "right",
    )
    - 1
)

_PUNCTUATION_SHAPE_OFFSET = len(_FORMS) * len(_LENGTH_CLASS_LOWER_BOUNDS)
_CUE_SHAPE_OFFSET = _PUNCTUATION_SHAPE_OFFSET + 128
_PADDING_SHAPE = _CUE_SHAPE_OFFSET + len(CUE_WORDS)
_SHAPE_COUNT = 2 * (
    _PADDING_SHAPE + 1
)  # each shape with and without leading whitespace
_CONTEXT_OFFSETS = (0, -1, 1, -2, 2, -3, 4)
_MAX_SENTENCE_TOKENS = 1024

FEATURE_COUNT = _SHAPE_COUNT * len(_CONTEXT_OFFSETS) + 1


class TokenBatch(NamedTuple):
    """Tokens for a batch of texts. ``start`` and ``end`` are byte offsets within the token's source text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    sentence_lengths: np.ndarray


def tokenize(texts: pa.Array) -> TokenBatch:
    """Split texts into sentences and tokens. A token's features are its shape, its neighbours' shapes and a bias."""
    data, offsets = get_byte_buffers(texts)
    char_classes = _CHARACTER_CLASS.take(data)
    starts, ends, token_counts = find_byte_runs(
        (char_classes > 0) & (char_classes < _MARK),
        offsets,
        alone=char_classes == _MARK,
    )
    text_ids = sequence_indices(token_counts)
    is_text_start = run_start_mask(text_ids)
    no_space_before = (starts == np.roll(ends, 1)) & ~is_text_start
    shapes = (
        2 * _compute_token_shapes(data, char_classes, starts, ends) + no_space_before
    )

    features = np.full((len(_CONTEXT_OFFSETS) + 1, len(starts)), FEATURE_COUNT - 1)
    padding = max(map(abs, _CONTEXT_OFFSETS))
    padded_indices = np.arange(len(starts)) + padding * (text_ids + 1)
    padded_shapes = np.full(
        len(starts) + padding * (len(texts) + 1), 2 * _PADDING_SHAPE
    )
    padded_shapes[padded_indices] = shapes
    for template, context_offset in enumerate(_CONTEXT_OFFSETS):
        features[template] = (
            padded_shapes[padded_indices + context_offset] + template * _SHAPE_COUNT
        )

    is_sentence_start = is_text_start | (
        np.roll(_ENDS_SENTENCE[data[starts]], 1) & ~no_space_before
    )
    after_line_break = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
    is_sentence_start[after_line_break[after_line_break < len(starts)]] = True
    sentence_lengths = _split_long_sentences(is_sentence_start, no_space_before)
    return TokenBatch(
        text_ids,
        starts - offsets[text_ids],
        ends - offsets[text_ids],
        features,
        sentence_lengths,
    )


def _split_long_sentences(
    is_sentence_start: np.ndarray, no_space_before: np.ndarray
) -> np.ndarray:
    """Return sentence lengths after splitting overlong sentences, at whitespace where possible."""
    indices = np.arange(len(no_space_before))
    position_in_sentence = indices - np.maximum.accumulate(indices * is_sentence_start)
    split_candidates = np.flatnonzero(
        ~no_space_before | (position_in_sentence % (4 * _MAX_SENTENCE_TOKENS) == 0)
    )
    is_boundary = (
        run_start_mask(position_in_sentence[split_candidates] // _MAX_SENTENCE_TOKENS)
        | is_sentence_start[split_candidates]
    )
    return np.diff(split_candidates[is_boundary], append=len(no_space_before))


def _compute_token_shapes(
    data: np.ndarray, char_classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Tokens are separated only by whitespace (class 0), so reducing up to the next token's start is safe.
    forms = _FORM_LOOKUP[
        np.bitwise_or.reduceat(char_classes, starts),
        (char_classes[starts] & _UPPER) // _UPPER,
    ]
    shapes = (
        forms * len(_LENGTH_CLASS_LOWER_BOUNDS)
        + _LENGTH_CLASS.take(ends - starts, mode="clip") * _IS_LENGTH_SENSITIVE[forms]
    )
    shapes = np.where(
        char_classes[starts] == _MARK,
        _PUNCTUATION_SHAPE_OFFSET + data[starts].astype(np.int64),
        shapes,
    )
    cue_indices = (
        pc.index_in(lower_ascii(extract_byte_ranges(data, starts, ends)), _CUES)
        .fill_null(-1)
        .to_numpy()
    )
    shapes[cue_indices >= 0] = (
        _CUE_SHAPE_OFFSET + _CUE_GROUP[cue_indices[cue_indices >= 0]]
    )
    return shapes


def _classify_character(code: int) -> int:
    character = chr(code)
    if not character.isascii():
        return _BEYOND_HEX
    if not character.isalnum():
        return _MARK if character in string.punctuation else 0
    char_class = (
        _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
    )
    return char_class if character in string.hexdigits else char_class | _BEYOND_HEX


def _classify_word_form(class_mask: int, starts_with_upper: bool) -> str:
    if class_mask & _DIGIT:
        return (
            "number"
            if class_mask == _DIGIT
            else "code" if class_mask & _BEYOND_HEX else "hexadecimal"
        )
    if not class_mask & _UPPER:
        return "lower"
    return (
        "upper"
        if not class_mask & _LOWER
        else "capitalised" if starts_with_upper else "mixed case"
    )


_CHARACTER_CLASS = np.array(
    [_classify_character(code) for code in range(256)], np.uint8
)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?|"))
_FORM_LOOKUP = np.array(
    [
        [
            _FORMS.index(_classify_word_form(class_mask, upper))
            for upper in (False, True)
        ]
        for class_mask in range(_MARK + 1)
    ]
)
_IS_LENGTH_SENSITIVE = np.isin(_FORMS, ("mixed case", "number", "hexadecimal", "code"))
