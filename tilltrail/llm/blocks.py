"""Corpus-wide grouping of items too small and numerous to store as one Spark row each, such as n-grams and suffixes.

The corpus is a table of *blocks*, each holding a few NumPy arrays. To look up corpus-wide values for its items, a block
pre-aggregates them into distinct *requests* and assigns each an *owner*, which is the shuffle key. Requests are packed
into one row per block and owner. Spark groups these rows by owner, each group is processed as one batch, and a cogroup
joins the responses back to their block. A hot key thus costs its owner one record per block, and nothing is broadcast.

Every step writes a table to the shared folder, so losing an executor reruns at most one step's tasks.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tilltrail.llm.arrays import run_start_mask, lengths_to_offsets
from tilltrail.llm.batches import get_byte_buffers, split_at_offsets, map_chunks
from tilltrail.llm.compact import (
    compress_array,
    decode_records,
    encode_records,
    decompress_array,
)
from tilltrail.session import temporary_settings
from tilltrail.sources.folders import OwnedFolder, scratch_folder

_BLOCK_SCHEMA = "block bigint, arrays map<string, binary>"
_REQUEST_SCHEMA = "block bigint, owner bigint, records bigint, content binary"
_RESPONSE_SCHEMA = f"{_REQUEST_SCHEMA}, tally array<bigint>"
_STEP_CONF = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
_LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**22,
    "parquet.page.size.row.check.min": 1,
}


class Block:
    """Named 1-D arrays, stored compressed and decompressed lazily on access."""

    def __init__(self, **arrays: np.ndarray | bytes):
        self._arrays = arrays
        self._derived: dict[str, Any] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        array = self._arrays[name]
        return (
            self.derived(name, lambda: decompress_array(array))
            if isinstance(array, bytes)
            else array
        )

    def derived(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Compute a value once and cache it for the current step. It is not persisted with the block."""
        if name not in self._derived:
            self._derived[name] = compute_fn()
        return self._derived[name]

    def updated(
        self, arrays: dict[str, np.ndarray], drop: Sequence[str] = ()
    ) -> "Block":
        """Return a new block with ``arrays`` added and the arrays named in ``drop`` removed."""
        return Block(
            **{name: array for name, array in self._arrays.items() if name not in drop}
            | arrays
        )

    def as_column(self) -> pa.Array:
        """Serialise the block as a single-row Arrow map column of compressed arrays."""
        entries = [
            (name, a if isinstance(a, bytes) else compress_array(a))
            for name, a in self._arrays.items()
        ]
        return pa.array([entries], pa.map_(pa.string(), pa.binary()))


class Requests(NamedTuple):
    """A block's requests, each a record of integers."""

    owners: np.ndarray
    columns: list[np.ndarray]
    of_item: np.ndarray | None = None  # Request index for each item in the block


class Responses(NamedTuple):
    """An owner's responses: one record per request, plus aggregate statistics for :meth:`Replies.tallies`."""

    columns: list[np.ndarray]
    tally: Sequence[int] = ()


class Table(NamedTuple):
    """An intermediate table materialised in a :class:`Workspace`."""

    name: str
    rows: DataFrame


class Workspace:
    """Manages intermediate tables in a dedicated folder."""

    def __init__(self, folder: OwnedFolder):
        self._folder = folder

    def write(self, rows: DataFrame) -> Table:
        """Materialise ``rows`` as a Parquet table."""
        name = uuid.uuid4().hex
        path = f"{self._folder.path}/{name}"
        rows.write.options(**_LARGE_ROW_OPTIONS).parquet(path)
        return Table(name, rows.sparkSession.read.schema(rows.schema).parquet(path))

    def release(self, *tables: Table) -> None:
        """Delete the given tables, which must not be read by any later step."""
        for table in tables:
            self._folder.remove(table.name)

    def blocks(
        self,
        rows: DataFrame,
        build_fn: Callable[[pa.RecordBatch], Block],
        block_bytes: int,
    ) -> "Blocks":
        """Build one block per chunk of ``rows``, which must have a binary ``text`` column."""

        def to_block_row(chunk: pa.RecordBatch) -> dict:
            return {
                "size": [len(get_byte_buffers(chunk["text"])[0]) + len(chunk)],
                "arrays": build_fn(chunk).as_column(),
            }

        blocks_df = map_chunks(
            rows, to_block_row, "size bigint, arrays map<string, binary>", block_bytes
        )
        table = self.write(blocks_df.withColumn("block", monotonically_increasing_id()))
        return Blocks(
            self, table, table.rows.selectExpr("coalesce(sum(size), 0)").first()[0]
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace. Results must be checkpointed before the context exits."""
    with scratch_folder(spark, "blocks") as folder, temporary_settings(
        spark, _STEP_CONF
    ):
        yield Workspace(folder)


@dataclass(frozen=True)
class Blocks:
    """A table of blocks built from ``size`` bytes of text."""

    space: Workspace
    table: Table
    size: int

    def rows(self, func: Callable[[Block], dict], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return self._map(lambda _, block: func(block), schema)

    def consult(
        self,
        request: Callable[[Block], Requests],
        respond: Callable[[list[np.ndarray]], Responses],
    ) -> "Replies":
        """Resolve every block's requests. ``request`` is rerun when responses arrive, so it must be deterministic."""

        def encode_requests(block_id: int, block: Block) -> dict:
            requests = request(block)
            order = _argsort_by_owner(requests)
            data, offsets = encode_records(
                [column[order] for column in requests.columns]
            )
            owners = requests.owners[order].astype(np.int64)
            bounds = np.append(np.flatnonzero(run_start_mask(owners)), len(owners))
            return {
                "block": np.full(len(bounds) - 1, block_id),
                "owner": owners[bounds[:-1]],
                "records": np.diff(bounds),
                "content": split_at_offsets(data, offsets[bounds]).cast(pa.binary()),
            }

        def handle_requests(group: pa.Table) -> pa.Table:
            responses = respond(_decode_rows(group))
            data, offsets = encode_records(responses.columns)
            content = split_at_offsets(
                data, offsets[lengths_to_offsets(group["records"].to_numpy())]
            ).cast(pa.binary())
            tally = pa.array(
                [responses.tally] + [None] * (len(group) - 1), pa.list_(pa.int64())
            )
            return (
                group.drop_columns("content")
                .append_column("content", content)
                .append_column("tally", tally)
            )

        df = (
            self._map(encode_requests, _REQUEST_SCHEMA)
            .groupBy("owner")
            .applyInArrow(handle_requests, _RESPONSE_SCHEMA)
        )
        return Replies(self, request, self.space.write(df))

    def _map(self, func: Callable[[int, Block], dict], schema: str) -> DataFrame:
        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, arrays in zip(batch["block"], batch["arrays"]):
                    yield pa.record_batch(
                        func(block_id.as_py(), Block(**dict(arrays.as_py())))
                    )

        return self.table.rows.mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class Replies:
    """Responses for all blocks. They can be consumed only once, as doing so deletes them and the requesting blocks.

    The consuming callback receives a block, its requests, and the response columns in request order.
    """

    askers: Blocks
    ask: Callable[[Block], Requests]
    table: Table

    def tallies(self) -> DataFrame:
        """Return the ``tally`` of each ``owner`` that received at least one request."""
        return self.table.rows.filter("tally IS NOT NULL").select("owner", "tally")

    def into_blocks(self, update_fn: Callable[..., Block], width: int = 1) -> Blocks:
        """Compute each block's next state from its responses, which have ``width`` columns."""

        def to_block_row(block_id: int, *args) -> dict:
            return {"block": [block_id], "arrays": update_fn(*args).as_column()}

        return replace(
            self.askers, table=self._take_up(to_block_row, _BLOCK_SCHEMA, width)
        )

    def into_rows(
        self, func: Callable[..., dict], schema: str, width: int = 1
    ) -> Table:
        """Build output rows by applying ``func`` to each block and its responses, which have ``width`` columns."""
        return self._take_up(lambda _, *args: func(*args), schema, width)

    def _take_up(self, func: Callable[..., dict], schema: str, width: int) -> Table:
        build_requests = self.ask

        def apply_responses(block_rows: pa.Table, response_rows: pa.Table) -> pa.Table:
            block = Block(**dict(block_rows["arrays"][0].as_py()))
            requests = build_requests(block)
            responses = np.empty((width, len(requests.owners)), np.int64)
            if len(response_rows):
                order = _argsort_by_owner(requests)
                for column, values in zip(
                    responses, _decode_rows(response_rows.sort_by("owner")), strict=True
                ):
                    column[order] = values
            return pa.table(
                func(block_rows["block"][0].as_py(), block, requests, *responses)
            )

        cogrouped = self.askers.table.rows.groupBy("block").cogroup(
            self.table.rows.drop("tally").groupBy("block")
        )
        result = self.askers.space.write(
            cogrouped.applyInArrow(apply_responses, schema)
        )
        self.askers.space.release(self.askers.table, self.table)
        return result


def _argsort_by_owner(requests: Requests) -> np.ndarray:
    downcast_owners = requests.owners.astype(
        np.min_scalar_type(requests.owners.max(initial=0))
    )
    return np.argsort(downcast_owners, kind="stable")


def _decode_rows(rows: pa.Table) -> list[np.ndarray]:
    data, _ = get_byte_buffers(rows["content"].cast(pa.large_binary()).combine_chunks())
    return decode_records(data, rows["records"].to_numpy().sum())
