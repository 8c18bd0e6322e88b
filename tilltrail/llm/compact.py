"""Compression and varint encoding of integer arrays, for packing many small records into one row."""

from collections.abc import Sequence

import numpy as np
import zstandard

from tilltrail.llm.arrays import lengths_to_offsets

_VARINT_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 0x80
_RECORDS_PER_CHUNK = 2**13
_BYTES_PER_CHUNK = 2**17


def compress_array(values: np.ndarray) -> bytes:
    """Compress a 1-D array with zstd. Values are first split into byte planes, which compress much better."""
    downcast = values
    if values.dtype == np.int64 and len(values) and values.min() >= 0:
        downcast = values.astype(np.min_scalar_type(values.max()))
    planes = (
        np.ascontiguousarray(downcast).view(np.uint8).reshape(-1, downcast.itemsize).T
    )
    return (values.dtype.char + downcast.dtype.char).encode() + zstandard.compress(
        np.ascontiguousarray(planes), 1
    )


def decompress_array(compressed: bytes) -> np.ndarray:
    """Restore an array compressed by :func:`compress_array`."""
    original_dtype, stored_dtype = (np.dtype(chr(code)) for code in compressed[:2])
    planes = np.frombuffer(zstandard.decompress(compressed[2:]), np.uint8).reshape(
        stored_dtype.itemsize, -1
    )
    return (
        np.stack(planes, axis=1)
        .view(stored_dtype)
        .ravel()
        .astype(original_dtype, copy=False)
    )


def encode_records(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Encode integer records as base-128 varints and return the bytes and the record offsets.

    Any slices of whole records can be concatenated and decoded together.
    """
    encoded_chunks = [np.zeros(0, np.uint8)]
    record_sizes = [np.zeros(0, np.int64)]
    for start in range(0, len(columns[0]), _RECORDS_PER_CHUNK):
        digits, write_masks = [], []
        for column in columns:
            remaining = column[start : start + _RECORDS_PER_CHUNK].astype(np.uint64)
            has_more = np.ones(len(remaining), bool)
            while has_more.any():
                write_masks.append(has_more)
                digit = remaining.astype(np.uint8) & (_CONTINUATION_BIT - 1)
                remaining >>= _VARINT_PAYLOAD_BITS
                has_more = remaining > 0
                digits.append(digit | (has_more.view(np.uint8) << _VARINT_PAYLOAD_BITS))
        encoded_chunks.append(
            np.stack(digits, axis=1)
            .ravel()
            .compress(np.stack(write_masks, axis=1).ravel())
        )
        record_sizes.append(np.sum(write_masks, axis=0, dtype=np.uint16))
    return np.concatenate(encoded_chunks), lengths_to_offsets(
        np.concatenate(record_sizes)
    )


def decode_records(data: np.ndarray, num_records: int) -> list[np.ndarray]:
    """Decode varint-encoded records into columns. ``num_records`` must be at least 1."""
    is_last_byte = data < _CONTINUATION_BIT
    values = np.empty(np.count_nonzero(is_last_byte), np.int64)
    write_pos = read_pos = 0
    while read_pos < len(data):
        ends = np.flatnonzero(is_last_byte[read_pos : read_pos + _BYTES_PER_CHUNK])
        digits = data[read_pos : read_pos + _BYTES_PER_CHUNK] & (_CONTINUATION_BIT - 1)
        lengths = np.diff(ends, prepend=-1)
        starts = ends - lengths + 1
        decoded = digits[starts].astype(np.int64)
        for byte_idx in range(1, lengths.max()):
            digit = digits[byte_idx:].take(starts, mode="clip") * (lengths > byte_idx)
            decoded |= digit.astype(np.int64) << (_VARINT_PAYLOAD_BITS * byte_idx)
        values[write_pos : write_pos + len(ends)] = decoded
        write_pos = write_pos + len(ends)
        read_pos = read_pos + ends[-1] + 1
    return list(values.reshape(num_records, -1).T)
