"""Hashing of word shingles (overlapping word n-grams)."""

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's built-in xxhash64, so these hashes can be reproduced in SQL.
_SEED = 42


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the unsigned XXH64 of each space-joined shingle of ``shingle_words`` words, including duplicates.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    produces a single shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
