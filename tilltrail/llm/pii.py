"""Detects and redacts PII using exact patterns, supplemented by a conditional random field (CRF) over word shapes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8, xxhash64

from tilltrail.llm.batches import (
    get_byte_buffers,
    chunks,
    repartition_small_input,
    ship_package,
)
from tilltrail.llm.crf import Crf, fit_crf
from tilltrail.llm.pii_patterns import PATTERN_KINDS, patterned_spans
from tilltrail.llm.tables import to_utf8_bytes, with_text
from tilltrail.llm.word_shapes import FEATURE_COUNT, tokenize

MAX_EXAMPLES = 5000

Span = tuple[
    str, int, int, bool
]  # kind, start, exclusive end, and whether a pattern found it

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_OUTSIDE_LABEL = 0


@dataclass(frozen=True)
class PiiModel:
    """A BIO tagger. Label 0 is outside any span, ``2k + 1`` begins a span of kind ``k`` and ``2k + 2`` continues it."""

    kinds: tuple[str, ...]
    crf: Crf

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans of each text, with code point offsets, sorted by start and then kind.

        A CRF span is included unless pattern matches already cover it completely.
        """
        data, offsets = get_byte_buffers(texts)
        crf_spans = self._tag(texts)
        candidate_offsets = np.flatnonzero(
            ((data >= ord("0")) & (data <= ord("9"))) | (data == ord("@"))
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in {
            *np.flatnonzero(
                np.diff(np.searchsorted(candidate_offsets, offsets))
            ).tolist(),
            *crf_spans,
        }:
            text = data[offsets[row] : offsets[row + 1]]
            char_offsets = _character_offsets(text)
            covered = np.zeros(len(text), bool)
            for kind, start, end in patterned_spans(text.tobytes().decode()):
                spans[row].append((kind, start, end, True))
                covered[start:end] = True
            for kind, *byte_range in crf_spans.get(row, ()):
                start, end = np.searchsorted(char_offsets, byte_range).tolist()
                if not covered[start:end].all():
                    spans[row].append((kind, start, end, False))
            spans[row].sort(
                key=lambda span: (span[1], self.kinds.index(span[0]), span[2])
            )
        return spans

    def _tag(self, texts: pa.Array) -> dict[int, list[tuple[str, int, int]]]:
        tokens = tokenize(texts)
        labels = self.crf.decode(tokens.features, tokens.sentence_lengths)
        is_inside = (labels != _OUTSIDE_LABEL) & (labels % 2 == 0)
        first_tokens = np.flatnonzero(labels % 2)
        last_tokens = np.flatnonzero(
            (labels != _OUTSIDE_LABEL) & ~np.roll(is_inside, -1)
        )
        spans: dict[int, list[tuple[str, int, int]]] = {}
        for first, last in zip(first_tokens, last_tokens, strict=True):
            span = (
                self.kinds[labels[first] // 2],
                tokens.start[first],
                tokens.end[last],
            )
            spans.setdefault(int(tokens.text[first]), []).append(span)
        return spans


def train_pii_model(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Fit the tagger to a table of short ``text`` with ``spans`` (kind, start, end in code points).

    Uses at most ``max_examples`` rows, sampled by hash. With no examples, the model returns only pattern matches.
    """
    table = (
        examples.select(to_utf8_bytes().alias("text"), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_examples)
        .toArrow()
    )
    texts = table["text"].combine_chunks()
    spans = [row or [] for row in table["spans"].to_pylist()]
    kinds = tuple(
        dict.fromkeys(
            [*PATTERN_KINDS, *sorted({span["kind"] for row in spans for span in row})]
        )
    )

    tokens = tokenize(texts)
    labels = np.full(len(tokens.start), _OUTSIDE_LABEL)
    token_ranges = pairwise(np.searchsorted(tokens.text, np.arange(len(texts) + 1)))
    for text, row, (low, high) in zip(texts.to_pylist(), spans, token_ranges):
        starts = np.searchsorted(
            _character_offsets(np.frombuffer(text, np.uint8)), tokens.start[low:high]
        )
        for span in row:
            first, stop = low + np.searchsorted(starts, [span["start"], span["end"]])
            labels[first:stop] = (
                2 * kinds.index(span["kind"]) + 1 + (np.arange(stop - first) > 0)
            )
    # A span that crosses a sentence boundary restarts with a begin label in the next sentence.
    sentence_starts = np.cumsum(tokens.sentence_lengths) - tokens.sentence_lengths
    label_ids = np.arange(2 * len(kinds) + 1)
    allowed_starts = (label_ids == _OUTSIDE_LABEL) | (label_ids % 2 == 1)
    labels[sentence_starts] -= ~allowed_starts[labels[sentence_starts]]

    allowed_transitions = allowed_starts | (
        (label_ids[:, None] + 1) // 2 == (label_ids + 1) // 2
    )
    crf = fit_crf(
        tokens.features,
        labels,
        tokens.sentence_lengths,
        FEATURE_COUNT,
        allowed_transitions,
        allowed_starts,
    )
    return PiiModel(kinds, crf)


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from :meth:`PiiModel.find` for every row, even with a null or duplicate id.

    A null or empty text has no spans, and long texts are not truncated. Spans of different kinds may overlap.
    """

    @arrow_udf(_SPANS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for chunk in chunks(texts) for spans in model.find(texts[chunk])],
            pa.list_(_ARROW_SPAN_TYPE),
        )

    ship_package(docs.sparkSession)
    return repartition_small_input(docs).select(
        "doc_id", find_spans(to_utf8_bytes(make_valid_utf8("text"))).alias("spans")
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``, keeping all rows and columns.

    Texts without PII are unchanged. Overlapping spans are merged and take the kind of the first.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        spans_per_text = (
            spans for chunk in chunks(texts) for spans in model.find(texts[chunk])
        )
        redacted = [
            _redact_spans(text.as_py().decode(), spans) if spans else None
            for text, spans in zip(texts, spans_per_text)
        ]
        return pa.array(redacted, pa.string())

    ship_package(docs.sparkSession)
    return with_text(
        repartition_small_input(docs),
        coalesce(redact_texts(to_utf8_bytes(make_valid_utf8("text"))), "text"),
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _character_offsets(text: np.ndarray) -> np.ndarray:
    return np.flatnonzero(text & 0xC0 != 0x80)
