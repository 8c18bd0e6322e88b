"""Utilities for running NumPy code on Arrow batches of text inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tilltrail.llm.arrays import run_start_mask, lengths_to_offsets
from tilltrail.sources.folders import OwnedFolder, ensure_shared_folder

CHUNK_BYTES = 2**20

_PACKAGE_DIR = Path(__file__).parents[1]
_SMALL_INPUT_BYTES_PER_CORE = 4 * 2**20
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. No-op if it was loaded from an archive, as it is already shipped."""
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = OwnedFolder(spark, ensure_shared_folder(spark), "library")
    folder.create_file(f"{folder.name}.zip", archive.getvalue())
    sc.addPyFile(f"{folder.path}/{folder.name}.zip")
    _shipped_contexts.add(sc)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for the scan to split; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to each chunk of a DataFrame with a binary ``text`` column."""
    ship_package(df.sparkSession)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunks(batch["text"], chunk_bytes):
                yield pa.record_batch(func(batch[chunk_slice]))

    return repartition_small_input(df).mapInArrow(process_batches, schema)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return evenly sized slices of whole texts. A slice exceeds ``chunk_bytes`` by at most its last text."""
    _, offsets = get_byte_buffers(texts)
    total_bytes = int(offsets[-1]) + 1
    chunk_ids = offsets[:-1] * -(-total_bytes // chunk_bytes) // total_bytes
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(texts)]
        )
    ]


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte strings between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the byte string for each range. Ranges must be ascending and non-overlapping."""
    with_gaps = split_at_offsets(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def find_byte_runs(
    mask: np.ndarray, offsets: np.ndarray, alone: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Find runs of bytes selected by ``mask`` within each text and return their starts, ends and count per text.

    Each byte flagged in ``alone`` forms a single-byte run.
    """
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    in_run = mask if alone is None else mask | alone
    starts = np.flatnonzero(in_run & ~continues_run[:-1])
    ends = np.flatnonzero(in_run & ~continues_run[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    data, offsets = get_byte_buffers(texts)
    starts, ends, counts = find_byte_runs(~is_space(data), offsets)
    return extract_byte_ranges(data, starts, ends), counts


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z in each byte string."""
    data, offsets = get_byte_buffers(texts)
    return split_at_offsets(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
