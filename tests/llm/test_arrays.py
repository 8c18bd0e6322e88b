"""Property-based tests for the array helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tilltrail.llm.anchors import find_anchors
from tilltrail.llm.arrays import dense_ranks, concat_ranges, composite_sort_key
from tilltrail.llm.batches import (
    get_byte_buffers,
    chunks,
    lower_ascii,
    split_on_whitespace,
)
from tilltrail.llm.compact import (
    compress_array,
    decode_records,
    encode_records,
    decompress_array,
)

INTEGERS = st.one_of(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))
RECORDS = st.lists(st.tuples(INTEGERS, INTEGERS, INTEGERS), min_size=1)
TEXTS = st.lists(st.text("aB É\t\n", max_size=90).map(str.encode), max_size=8)

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(RECORDS)
def test_composite_sort_key_matches_tuple_order(records):
    ranks, _ = dense_ranks(composite_sort_key(list(np.array(records).T)))
    assert ranks.tolist() == [sorted(set(records)).index(record) for record in records]


@no_deadline
@given(RECORDS)
def test_decodes_records_from_offset(records):
    data, offsets = encode_records(list(np.array(records).T))
    start = len(records) // 2
    assert (
        list(zip(*decode_records(data[offsets[start] :], len(records) - start)))
        == records[start:]
    )


def test_large_record_batch_round_trips():
    values = (
        np.random.default_rng(0).integers(0, 2**62, 100_000) >> np.arange(100_000) % 62
    )
    assert np.array_equal(
        *decode_records(encode_records([values])[0], len(values)), values
    )


@no_deadline
@given(st.lists(INTEGERS), st.sampled_from([np.int64, np.uint8, bool]))
def test_compression_preserves_values_and_dtype(values, dtype):
    array = np.array(values, np.int64).astype(dtype)
    np.testing.assert_array_equal(
        decompress_array(compress_array(array)), array, strict=True
    )


@no_deadline
@given(TEXTS, st.integers(1, 200))
def test_chunks_contain_each_word_exactly_once(texts, chunk_size):
    array = pa.array(texts, pa.binary())
    split_chunks = [
        split_on_whitespace(lower_ascii(array[chunk]))
        for chunk in chunks(array, chunk_size)
    ]
    assert [
        word for words, _ in split_chunks for word in words.to_pylist()
    ] == b" ".join(texts).lower().split()
    assert [count for _, counts in split_chunks for count in counts] == [
        len(text.split()) for text in texts
    ]


@no_deadline
@given(TEXTS, st.integers(8, 51))
def test_each_window_has_one_content_defined_anchor(texts, window):
    data, offsets = get_byte_buffers(
        pa.array([*texts, b"x".join(texts) * 80], pa.binary())
    )
    anchors = find_anchors(data, offsets, window)
    starts = concat_ranges(anchors.first, anchors.windows)
    assert np.array_equal(
        starts,
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)),
    )
    raw_bytes, anchor_by_window = data.tobytes(), {}
    for start, anchor in zip(
        starts.tolist(), np.repeat(anchors.hash, anchors.windows).tolist()
    ):
        assert (
            anchor_by_window.setdefault(raw_bytes[start : start + window], anchor)
            == anchor
        )
