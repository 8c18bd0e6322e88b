"""Parquet storage with atomic multi-table commits.

Overwriting Parquet folders in place is unsafe: a failure between two folder writes, or between writing the data
and marking the batch as applied, loses or duplicates rows. Instead, every write goes to a new folder, and a small
commit file then records the added folders, dropped partitions and applied inputs::

    ROOT/data/write-TIME-ID/table=NAME/part=VALUE/*.parquet
    ROOT/commits/0000000107.parquet

The commit files form an append-only table, the manifest, which Spark queries for the live folders and applied
inputs. Readers rely only on the manifest, so they never see uncommitted data from a failed job. A store
serves one job and supports one writer at a time.
"""

import copy
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, from_json, inline, lit
from pyspark.sql.types import StructType

from tilltrail.plans.lineage import checkpoint
from tilltrail.sources.folders import Folder, OwnedFolder

# Each row records an added folder, a dropped partition (null folder), an applied input, or commit metadata (notes).
_MANIFEST_SCHEMA = "commit bigint, table string, partition string, folder string, input string, notes map<string, bigint>"


@dataclass(frozen=True)
class Table:
    """A stored table's definition. ``partition_by`` is an expression over its columns that returns a date or integer.

    Files are sorted by the ``cluster_by`` columns to enable data skipping when filtering on them.
    """

    name: str
    schema: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.schema)
        }

    @property
    def partition_name(self) -> str:
        """The SQL expression for a row's partition name."""
        return (
            f"coalesce(string({self.partition_by}), 'none')"
            if self.partition_by
            else "'all'"
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in ``df``."""
        return [
            name for (name,) in df.selectExpr(self.partition_name).distinct().collect()
        ]


@dataclass
class _ManifestState:
    """The state of the store after applying the first ``commits`` commits."""

    commits: int = 0
    folders: dict[str, dict[str, list[str]]] = field(
        default_factory=dict
    )  # keyed by table, then by partition
    notes: dict[str, int] = field(default_factory=dict)

    def add(self, table: str, partition: str, folder: str) -> None:
        self.folders.setdefault(table, {}).setdefault(partition, []).append(folder)

    def drop(self, table: str, partition: str) -> None:
        self.folders.get(table, {}).pop(partition, None)


@dataclass(frozen=True)
class _PartitionWrite:
    """The files added to a table partition by a single write."""

    write: OwnedFolder
    table: str
    partition: str

    @property
    def subfolder(self) -> str:
        return f"table={self.table}/part={self.partition}"

    @property
    def folder(self) -> str:
        return f"{self.write.name}/{self.subfolder}"


class _Snapshot:
    """Read access to the tables as of a given commit."""

    def __init__(self, spark: SparkSession, root: Folder, state: _ManifestState):
        self.spark = spark
        self.root = root
        self._state = state

    @property
    def notes(self) -> dict[str, int]:
        """Integer metadata committed with the tables, such as a stream's progress."""
        return self._state.notes

    def partitions(self, table: Table) -> list[str]:
        """Return the table's sorted partition names."""
        return sorted(self._state.folders.get(table.name, {}))

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Return an empty DataFrame if nothing is stored."""
        folders_by_partition = self._state.folders.get(table.name, {})
        selected_partitions = folders_by_partition if partitions is None else partitions
        return self._read_folders(
            table,
            [
                folder
                for name in selected_partitions
                for folder in folders_by_partition.get(name, [])
            ],
        )

    def _used_folders(self) -> set[str]:
        tables = self._state.folders.values()
        return {
            folder
            for partitions in tables
            for folders in partitions.values()
            for folder in folders
        }

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            null_columns = [
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in table.types.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.root.path}/data/{name}" for name in folders)
        )


class Store(_Snapshot):
    """The tables under ``path``, as of the latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, path)
        super().__init__(spark, root, _load_latest_state(spark, root))
        self._last_use: dict[_PartitionWrite, int] = (
            {}
        )  # last commit to use each folder written by this instance

    def applied(self) -> DataFrame:
        """Return the ``name`` of each input that has been applied to the tables."""
        manifest_df = _read_manifest(self.spark, self.root).filter(
            col("commit") <= self._state.commits
        )
        return manifest_df.filter("input IS NOT NULL").selectExpr("input AS name")

    def applied_among(self, inputs: Sequence[str]) -> set[str]:
        """Return the subset of ``inputs`` that has already been applied."""
        if not self._state.commits:
            return set()
        return {
            name
            for (name,) in self.applied()
            .join(_create_names_df(self.spark, inputs), "name", "left_semi")
            .collect()
        }

    def begin(self) -> "Change":
        """Begin a transaction. Its writes are not visible in the store until :meth:`commit`."""
        return Change(self.spark, self.root, copy.deepcopy(self._state))

    def commit(self, change: "Change", inputs: Sequence[str] = ()) -> None:
        """Commit a change and record its inputs as applied. Fails if another writer has committed in the meantime."""
        state = change._state
        live_folders = change._used_folders()
        new_writes = [
            write for write in change._additions if write.folder in live_folders
        ]
        entries = [
            {"notes": state.notes},
            *(
                {"table": table, "partition": partition}
                for table, partition in change._dropped
            ),
            *(
                {
                    "table": write.table,
                    "partition": write.partition,
                    "folder": write.folder,
                }
                for write in new_writes
            ),
            *({"input": name} for name in inputs),
        ]
        _publish_commit(self.spark, self.root, state.commits + 1, entries)
        state.commits += 1
        self._state = state
        live_writes = [
            write for write in self._last_use if write.folder in live_folders
        ]
        self._last_use |= dict.fromkeys(live_writes + change._additions, state.commits)

    def compact(self, table: Table) -> None:
        """Rewrite each partition that spans multiple folders as one folder of evenly sized files."""
        fragmented_partitions = [
            name
            for name, folders in self._state.folders.get(table.name, {}).items()
            if len(folders) > 1
        ]
        if fragmented_partitions:
            change = self.begin()
            change.drop(table, fragmented_partitions)
            change.append(
                table, self.read(table, fragmented_partitions), rebalance=True
            )
            self.commit(change)

    def unused_folders(self) -> list[str]:
        """Return the data folders that no table references. They are safe to delete while no job is using the store."""
        all_folders = {
            f"{write_name}/{name}"
            for write_name in self.root.list("data")
            for name in _list_partition_folders(
                Folder(self.spark, f"{self.root.path}/data/{write_name}")
            )
        }
        return [
            f"{self.root.path}/data/{folder}"
            for folder in sorted(all_folders - self._used_folders())
        ]

    def discard_own_unused_folders(self, retention_commits: int = 0) -> None:
        """Delete unreferenced folders written by this instance. Folders from other runs are not affected.

        Folders are retained for ``retention_commits`` further commits so that in-flight reads can finish.
        """
        for partition_write, last_used_commit in list(self._last_use.items()):
            if last_used_commit + retention_commits < self._state.commits:
                partition_write.write.remove(partition_write.subfolder)
                del self._last_use[partition_write]


class Change(_Snapshot):
    """An open transaction on a store. Reads include its own uncommitted writes."""

    def __init__(self, spark: SparkSession, root: Folder, state: _ManifestState):
        super().__init__(spark, root, state)
        self._additions: list[_PartitionWrite] = []
        self._dropped: list[tuple[str, str]] = []

    def read_added(self, table: Table) -> DataFrame:
        """Read back the rows that this change wrote to a table."""
        return self._read_folders(
            table,
            [write.folder for write in self._additions if write.table == table.name],
        )

    def added_partitions(self, table: Table) -> list[str]:
        """Return the partitions that this change wrote rows to."""
        return sorted(
            {write.partition for write in self._additions if write.table == table.name}
        )

    def route(
        self, df: DataFrame, conditions: Mapping[Table, str], rebalance: bool = False
    ) -> None:
        """Append each row to every table whose condition it matches, in a single pass over ``df``.

        Each task writes a file to every partition it has rows for. Setting ``rebalance`` adds a shuffle but produces
        fewer, evenly sized files.
        """
        routed_df = _route_to_tables(df, conditions)
        if rebalance:
            routed_df = routed_df.hint("rebalance", "table", "part")
        if cluster_columns := [
            column for table in conditions for column in table.cluster_by
        ]:
            routed_df = routed_df.sortWithinPartitions(
                "table", "part", *cluster_columns
            )
        write_folder = OwnedFolder(self.spark, f"{self.root.path}/data", "write")
        routed_df.write.partitionBy("table", "part").parquet(write_folder.path)
        for subfolder in _list_partition_folders(write_folder):
            partition_write = _PartitionWrite(
                write_folder,
                *(segment.split("=")[1] for segment in subfolder.split("/")),
            )
            self._state.add(
                partition_write.table, partition_write.partition, partition_write.folder
            )
            self._additions.append(partition_write)

    def append(self, table: Table, df: DataFrame, rebalance: bool = False) -> None:
        """Append rows to a table."""
        self.route(df, {table: "true"}, rebalance)

    def drop(self, table: Table, partitions: Iterable[str] | None = None) -> None:
        """Drop the given partitions from a table, or all partitions by default."""
        for name in self.partitions(table) if partitions is None else partitions:
            self._state.drop(table.name, name)
            self._dropped.append((table.name, name))

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> None:
        """Overwrite the given partitions, or the entire table by default, with ``df``."""
        self.drop(table, partitions)
        self.append(table, df, rebalance=table.partition_by is not None)

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the affected partitions, applying ``merge_fn`` to the union of their rows and ``updates_df``."""
        affected_partitions = None
        if table.partition_by:
            updates_df = checkpoint(updates_df)
            affected_partitions = table.partitions_of(updates_df)
        self.replace(
            table,
            merge_fn(self.read(table, affected_partitions).unionByName(updates_df)),
            affected_partitions,
        )


def _read_manifest(spark: SparkSession, root: Folder) -> DataFrame:
    if not root.exists("commits"):
        return _create_manifest_df(spark, [])
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .option("ignoreCorruptFiles", False)
        .parquet(f"{root.path}/commits")
    )


def _load_latest_state(spark: SparkSession, root: Folder) -> _ManifestState:
    """Load the latest state from the manifest. A folder is live unless a later commit dropped its partition."""
    if not root.exists("commits"):
        return _ManifestState()
    if root.exists(f"commits/{1:010d}.json"):
        raise ValueError(
            f"The store {root.path} has JSON commits; load its inputs into a new store"
        )
    manifest_df = _read_manifest(spark, root)
    drops_by_partition = manifest_df.filter(
        "partition IS NOT NULL AND folder IS NULL"
    ).groupBy("table", "partition")
    latest_drops_df = drops_by_partition.agg(F.max("commit")).toDF(
        "dropped_table", "dropped_partition", "dropped_at"
    )
    is_dropped = expr(
        "`table` = dropped_table AND partition = dropped_partition AND commit < dropped_at"
    )
    live_folders_df = manifest_df.filter("folder IS NOT NULL").join(
        latest_drops_df, is_dropped, "left_anti"
    )
    latest_entry = (
        manifest_df.filter("notes IS NOT NULL").orderBy(desc("commit")).first()
    )
    state = (
        _ManifestState(latest_entry.commit, notes=latest_entry.notes)
        if latest_entry
        else _ManifestState()
    )
    for _, *folder_entry in sorted(
        live_folders_df.select("commit", "table", "partition", "folder").collect()
    ):
        state.add(*folder_entry)
    return state


def _publish_commit(
    spark: SparkSession, root: Folder, commit_number: int, entries: list[dict]
) -> None:
    """Append to the manifest with a single file rename, which fails if the commit number already exists."""
    commit_df = _create_manifest_df(
        spark, [{"commit": commit_number, **entry} for entry in entries]
    )
    staging_folder = OwnedFolder(spark, root.path, "_draft")
    try:
        commit_df.write.option("maxRecordsPerFile", 0).parquet(staging_folder.path)
        (file_name,) = staging_folder.list()
        root.move(
            f"{staging_folder.name}/{file_name}",
            f"commits/{commit_number:010d}.parquet",
        )
    finally:
        staging_folder.remove()


def _create_manifest_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    entries_array = from_json(
        lit(json.dumps(entries)),
        f"array<struct<{_MANIFEST_SCHEMA}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(inline(entries_array))


def _create_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    names_array = from_json(lit(json.dumps(names)), "array<string>")
    return spark.range(1, numPartitions=1).select(explode(names_array).alias("name"))


def _route_to_tables(df: DataFrame, conditions: Mapping[Table, str]) -> DataFrame:
    """Return one row per input row and matching table, with nulls for columns outside that table's schema."""
    target_structs = [
        f"struct('{table.name}', {table.partition_name}, {condition})"
        for table, condition in conditions.items()
    ]
    tables_by_column: dict[tuple[str, str], list[str]] = {}
    for table in conditions:
        for column in table.types.items():
            tables_by_column.setdefault(column, []).append(f"'{table.name}'")
    columns = [
        f"CAST(if(`table` IN ({', '.join(tables)}), `{name}`, NULL) AS {data_type}) AS `{name}`"
        for (name, data_type), tables in tables_by_column.items()
    ]
    exploded_df = df.selectExpr(
        "*", f"inline(array({', '.join(target_structs)})) AS (`table`, part, is_taken)"
    )
    return exploded_df.filter("is_taken").selectExpr(*columns, "`table`", "part")


def _list_partition_folders(write_folder: Folder) -> list[str]:
    return [
        f"{table}/{partition}"
        for table in write_folder.list()
        for partition in write_folder.list(table)
    ]
