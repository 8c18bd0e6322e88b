"""Word-level token cache that avoids re-tokenizing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilltrail.llm.arrays import sequence_sums
from tilltrail.llm.batches import chunks, to_list_array

CACHED_CHUNK_BYTES = 2 * 2**20

_MAX_CACHE_BYTES = 32 * 2**20
_ENCODE_BATCH_BYTES = 2**17


class WordCache:
    """Cache of token ids by word. ``encode`` maps an array of uncached words to an array of token id lists."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_texts(self, words: pa.Array, words_per_text: np.ndarray) -> pa.Array:
        """Return the token ids for each text, given a flat array of the words in all texts."""
        encoded = words.dictionary_encode()
        cache_idx = self._learn(encoded.dictionary)
        ids = self._ids.take(cache_idx[encoded.indices.to_numpy()])
        return to_list_array(
            ids.flatten(), sequence_sums(ids.value_lengths().to_numpy(), words_per_text)
        )

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        # Build the hash table on the chunk's words (the smaller side) and probe it with the cached words.
        chunk_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[chunk_idx[chunk_idx >= 0]] = np.flatnonzero(chunk_idx >= 0)
        missing = np.flatnonzero(cache_idx < 0)
        cache_idx[missing] = len(self._words) + np.arange(len(missing))
        new_words = distinct_words.take(missing)
        new_ids = [
            self._encode(new_words[batch])
            for batch in chunks(new_words, _ENCODE_BATCH_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        # Release the old buffers: they are too small to reuse, but the memory pool would otherwise retain them.
        pa.default_memory_pool().release_unused()
        return cache_idx
