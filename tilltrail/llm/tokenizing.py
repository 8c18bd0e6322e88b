"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tilltrail.llm.batches import to_list_array, split_on_whitespace
from tilltrail.llm.word_cache import WordCache

_WHITESPACE_TEST_TEXT = " It's  a\ttest,\r\n\n12 345 .\v.\f(end) "
_WORDS_PER_CALL = 256


def make_text_encoder(spark: SparkSession, path: str) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that encodes valid UTF-8 texts as token id lists, adding no special tokens.

    The tokenizer file is broadcast, so it only needs to exist on the driver.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda texts: _get_cached_encoder(definition).encode(texts)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: Broadcast) -> "_Encoder":
    """Return a cached encoder, so a job's tasks in the same Python worker share one tokenizer and word cache."""
    return _Encoder(definition.value)


class _Encoder:
    """Tokenizer wrapper that encodes each distinct word once when the tokenizer discards whitespace.

    In that case, word-by-word and full-text encoding give the same ids. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _WHITESPACE_TEST_TEXT.split() for token in self._ids(word)
        ]
        self._cache = (
            WordCache(self._encode_words)
            if per_word_ids == self._ids(_WHITESPACE_TEST_TEXT)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._cache is None:
            return pa.array(
                [self._ids(text.as_py().decode()) for text in texts],
                pa.list_(pa.int32()),
            )
        return self._cache.encode_texts(*split_on_whitespace(texts))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.cast(pa.large_string()).to_pylist()
        ids = []
        counts = []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_list_array(np.array(ids, np.int32), np.concatenate(counts))
