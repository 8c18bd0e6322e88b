"""Sample content-defined anchor hashes from texts so that identical byte windows always share an anchor.

A window's anchor is a substring of about 70% of its length, at a position determined only by the window's content.
Adjacent windows usually select the same position, so 50-byte windows need about one anchor every 12 bytes (Groot
Koerkamp and Pibiri, "The mod-minimizer", WABI 2024).
"""

from typing import NamedTuple

import numpy as np

from tilltrail.llm.arrays import run_start_mask, hash_rows

MIN_WINDOW = 8

_WORD_BYTES = 8
_NUM_PASSES = 3
_POSITION_BITS = 20
_WINDOWS_PER_CHUNK = 2**15


class Anchors(NamedTuple):
    """Runs of consecutive windows sharing an anchor. Together they cover every window fully contained in a text."""

    text: np.ndarray
    first: np.ndarray  # start offset of the run's first window
    windows: np.ndarray
    hash: np.ndarray


def find_anchors(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Anchors:
    """Find the anchors of all ``window_size``-byte windows in a buffer of concatenated texts."""
    num_windows = max(0, len(data) - window_size + 1)
    start_chunks = [np.zeros(0, np.int64)]
    hash_chunks = [np.zeros(0, np.int64)]
    for chunk_offset in range(0, num_windows, _WINDOWS_PER_CHUNK):
        run_starts, hashes = _find_anchor_runs(
            data[chunk_offset : chunk_offset + _WINDOWS_PER_CHUNK + window_size - 1],
            window_size,
        )
        start_chunks.append(chunk_offset + run_starts)
        hash_chunks.append(hashes)
    run_starts, hashes = np.concatenate(start_chunks), np.concatenate(hash_chunks)

    # The runs so far ignore text boundaries. Split them at each text start and drop windows that cross a boundary.
    text_starts = offsets[offsets < num_windows]
    split_indices = np.searchsorted(run_starts, text_starts, "right")
    run_starts, hashes = np.insert(run_starts, split_indices, text_starts), np.insert(
        hashes, split_indices, hashes[split_indices - 1]
    )
    text_indices = np.searchsorted(offsets, run_starts, "right") - 1
    run_lengths = (
        np.minimum(
            np.append(run_starts[1:], num_windows),
            offsets[text_indices + 1] - window_size + 1,
        )
        - run_starts
    )
    return Anchors(
        *(
            column[run_lengths > 0]
            for column in (text_indices, run_starts, run_lengths, hashes)
        )
    )


def _find_anchor_runs(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    num_candidates = (window_size - _WORD_BYTES) // _NUM_PASSES + 1
    seeds_per_window = _NUM_PASSES * num_candidates
    seed_bytes = window_size - seeds_per_window + 1
    anchor_bytes = window_size - num_candidates + 1
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1).copy()

    # Find each window's leftmost minimum-hash seed with a sliding minimum that doubles its span at each step.
    seeds = words[: len(data) - seed_bytes + 1] << np.uint64(
        8 * (_WORD_BYTES - seed_bytes)
    )
    minimizers = (seeds * np.uint64(0x9E3779B97F4A7C15)).view(np.int64) & -(
        2**_POSITION_BITS
    ) | np.arange(len(seeds))
    span = 1
    while span < seeds_per_window:
        step = min(span, seeds_per_window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    window_starts = np.arange(len(minimizers))
    anchor_offset_by_seed = np.arange(seeds_per_window) % num_candidates
    anchor_starts = (
        window_starts
        + anchor_offset_by_seed[(minimizers & (2**_POSITION_BITS - 1)) - window_starts]
    )
    run_starts = np.flatnonzero(run_start_mask(anchor_starts))
    word_offsets = [
        *range(0, anchor_bytes - _WORD_BYTES, _WORD_BYTES),
        anchor_bytes - _WORD_BYTES,
    ]
    return run_starts, hash_rows(
        [words[anchor_starts[run_starts] + offset] for offset in word_offsets]
    )
