"""Input batches for jobs that incrementally update a stored table."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tilltrail.functions.times import epoch_seconds
from tilltrail.plans.lineage import checkpoint, get_size
from tilltrail.sources.folders import Folder, scratch_folder
from tilltrail.sources.store import Store
from tilltrail.sources.tables import SCHEMAS

REPLAY_BATCHES = 3
FILES_PER_BATCH = 10_000

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


@dataclass(frozen=True)
class Batch:
    """A batch of rows and the input names that a store uses to record it as applied."""

    rows: DataFrame
    names: tuple[str, ...]

    def is_in(self, store: Store) -> bool:
        """Return whether this batch is already applied to the store. Raise ValueError if it is partially applied."""
        applied_names = store.applied_among(self.names)
        if applied_names and applied_names != set(self.names):
            raise ValueError(
                f"Part of the batch is applied already: {sorted(applied_names)}"
            )
        return applied_names == set(self.names)


def discover_new_file_batches(
    store: Store, path: str, table_name: str, files_per_batch: int = FILES_PER_BATCH
) -> Iterator[Batch]:
    """Yield batches of unprocessed Parquet files found recursively under ``path``. Files are identified by path.

    New files are found by an anti-join with the store's applied inputs, and fetched one batch at a time.
    """
    files_df = (
        store.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
    )
    new_files_df = checkpoint(
        files_df.selectExpr("path AS name").join(store.applied(), "name", "left_anti")
    )
    last_name = ""
    for _ in range(0, get_size(new_files_df).rows, files_per_batch):
        names = tuple(
            name
            for (name,) in new_files_df.filter(col("name") > last_name)
            .orderBy("name")
            .take(files_per_batch)
        )
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", name) for name in names]
        yield Batch(
            store.spark.read.schema(SCHEMAS[table_name]).parquet(*escaped_paths), names
        )
        last_name = names[-1]


def split_by_arrival(rows: DataFrame, count: int = REPLAY_BATCHES) -> list[Batch]:
    """Split a table's history into batches covering equal ``arrived_at`` intervals, in chronological order.

    Batch names are derived from the intervals, so a table that has since grown must be replayed into a new store.
    """
    boundaries = _compute_arrival_boundaries(rows, count)
    batch_number_expr = _build_batch_number_expr(boundaries)
    return [
        Batch(
            rows.filter(f"{batch_number_expr} = {i}"),
            (f"arrivals-{boundaries[i]}-{boundaries[i + 1]}-{i}",),
        )
        for i in range(count)
    ]


@contextmanager
def files_by_arrival(
    rows: DataFrame, count: int = REPLAY_BATCHES
) -> Iterator[Iterator[str]]:
    """Replay a table's history into a temporary folder for use as a streaming file source.

    Each iteration atomically adds the next batch's files and yields the folder's path.
    """
    batched_df = rows.selectExpr(
        "*",
        f"{_build_batch_number_expr(_compute_arrival_boundaries(rows, count))} AS batch",
    )
    with scratch_folder(rows.sparkSession, "deliveries") as folder:
        batched_df.write.partitionBy("batch").parquet(f"{folder.path}/waiting")
        yield _release_staged_batches(folder)


def _release_staged_batches(folder: Folder) -> Iterator[str]:
    for batch_number in sorted(
        int(name.removeprefix("batch=")) for name in folder.list("waiting")
    ):
        folder.move(f"waiting/batch={batch_number}", f"arrived/{batch_number}")
        yield f"{folder.path}/arrived"


def _compute_arrival_boundaries(rows: DataFrame, count: int) -> list[int]:
    """Return ``count + 1`` evenly spaced boundaries in epoch seconds, from the first arrival to just after the last."""
    bound_exprs = [
        f"coalesce({epoch_seconds(f'{agg_func}(arrived_at)')}, 0)"
        for agg_func in ("min", "max")
    ]
    first_arrival, last_arrival = rows.selectExpr(*bound_exprs).first()
    return [
        first_arrival + (last_arrival + 1 - first_arrival) * i // count
        for i in range(count + 1)
    ]


def _build_batch_number_expr(boundaries: list[int]) -> str:
    return " + ".join(
        [
            "0",
            *(
                f"int({epoch_seconds('arrived_at')} >= {boundary})"
                for boundary in boundaries[1:-1]
            ),
        ]
    )
