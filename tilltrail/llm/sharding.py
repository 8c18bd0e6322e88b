"""Hash sharding over a fixed set of virtual slots.

Each record hashes to a fixed slot out of several thousand, and a small versioned map assigns slots to shards.
Rebalancing or changing the shard count updates that map and moves only the reassigned slots.

Records are hashed by text, so duplicate texts share a shard. The exception is a hot key, a text whose duplicates
alone would exceed a shard's target size: the map lists it, and its hash is salted with ``doc_id``.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tilltrail.llm.numbering import add_group_row_number
from tilltrail.llm.tables import to_utf8_bytes
from tilltrail.plans.lineage import checkpoint
from tilltrail.sources.folders import Folder, OwnedFolder

VIRTUAL_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 8

_MAP_SCHEMA = (
    "version int, shards int, shard_of_slot array<int>, scattered_texts array<bigint>"
)
_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment."""

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered_texts: list[
        int
    ]  # hot keys: text hashes that are salted to spread their rows across all slots

    def rebalanced(
        self, slot_bytes: Sequence[int], shards: int, tolerance: float = 1e-4
    ) -> "SlotMap":
        """Return the next map version, balanced by size across ``shards`` shards.

        All slots of removed shards are unassigned, as are slots that push a shard above the mean load. They are
        reassigned, largest first, to the least loaded shard. The most and least loaded shards then swap slots until
        their gap is within ``tolerance`` times the mean or no swap reduces it. If the shard count is unchanged and
        the balance does not improve, the existing assignment is kept.
        """
        slot_sizes = np.array(slot_bytes)
        old_assignments = np.array(self.shard_of_slot)
        mean_load = slot_sizes.sum() / shards
        assignments = old_assignments % shards
        loads = np.zeros(shards, np.int64)
        unassigned_slots = []
        for slot in np.argsort(-slot_sizes, kind="stable")[
            : np.count_nonzero(slot_sizes)
        ]:
            shard = old_assignments[slot]
            if shard < shards and (
                not loads[shard]
                or loads[shard] + slot_sizes[slot] <= mean_load * (1 + tolerance)
            ):
                loads[shard] += slot_sizes[slot]
            else:
                unassigned_slots.append(slot)
        for slot in unassigned_slots:
            assignments[slot] = loads.argmin()
            loads[assignments[slot]] += slot_sizes[slot]
        _rebalance_by_swapping_slots(
            slot_sizes, assignments, loads, mean_load * tolerance
        )

        if shards == self.shards and np.ptp(
            np.bincount(old_assignments, slot_sizes, shards)
        ) <= max(np.ptp(loads), mean_load * tolerance):
            assignments = old_assignments
        return replace(
            self,
            version=self.version + 1,
            shards=shards,
            shard_of_slot=assignments.tolist(),
        )

    def slot_of(self, text_hash: Column) -> Column:
        """Return the row's virtual slot. Requires a ``doc_id`` column for salting hot keys."""
        salted_hash = when(
            text_hash.isin(self.scattered_texts),
            xxhash64(text_hash, col("doc_id").cast("bigint")),
        )
        return pmod(
            coalesce(salted_hash, text_hash), lit(len(self.shard_of_slot))
        ).cast("int")

    def shard_of(self, slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return get(from_json(lit(str(self.shard_of_slot)), "array<int>"), slot)


class SlotMapHistory:
    """Version history of a slot map, stored in a directory as immutable single-row Parquet tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        """List the stored version numbers, oldest first."""
        names = (
            name for name in self._folder.list() if name.startswith(_VERSION_PREFIX)
        )
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def read(self, version: int) -> SlotMap:
        """Read the given version of the slot map."""
        path = f"{self._folder.path}/{_VERSION_PREFIX}{version}"
        return SlotMap(*self._spark.read.schema(_MAP_SCHEMA).parquet(path).first())

    def latest(self) -> SlotMap | None:
        """Return the latest slot map, or None if the history is empty."""
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def add(self, slot_map: SlotMap) -> None:
        """Commit a new version atomically. Fails if another writer committed that version first."""
        staging_dir = OwnedFolder(self._spark, self._folder.path, "draft")
        self._spark.createDataFrame([astuple(slot_map)], _MAP_SCHEMA).repartition(
            1
        ).write.parquet(staging_dir.path)
        self._folder.move(staging_dir.name, f"{_VERSION_PREFIX}{slot_map.version}")


def assign_shards(
    docs: DataFrame, map_path: str, shards: int, slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Rebalance the slot map at ``map_path`` for ``docs``, save it if it changed, and assign every row to a shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``virtual_slot``, ``shard``, ``position``
    (consecutive from 0 within the shard) and ``map_version``. ``slots`` applies only when creating a new map.
    Null text is treated as empty. Rows with null or duplicate ids are assigned normally, each to a unique position.
    Texts are never split, so one that exceeds the target shard size makes its shard larger than the rest.
    """
    records = checkpoint(
        docs.select(
            "doc_id",
            (
                octet_length(to_utf8_bytes()).cast("bigint") + RECORD_OVERHEAD_BYTES
            ).alias("size"),
            crc32(to_utf8_bytes()).alias("text_crc32"),
            xxhash64(to_utf8_bytes()).alias("text_hash"),
        )
    )
    slot_map = _build_balanced_slot_map(
        records, SlotMapHistory(docs.sparkSession, map_path), shards, slots
    )
    with_slot = records.withColumn("virtual_slot", slot_map.slot_of(col("text_hash")))
    with_shard = with_slot.withColumn("shard", slot_map.shard_of(col("virtual_slot")))
    with_position = add_group_row_number(
        with_shard, "shard", ["doc_id", "text_hash"], "position"
    )
    return with_position.drop("text_hash").withColumn(
        "map_version", lit(slot_map.version)
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents to new ``shard=N`` partitions under ``path``, replacing any existing ``shard`` column.

    Each task writes its own rows, which avoids a shuffle but produces many files per shard.
    """
    shard = slot_map.shard_of(slot_map.slot_of(xxhash64(to_utf8_bytes())))
    docs.withColumn("shard", shard).write.partitionBy("shard").parquet(path)


def _rebalance_by_swapping_slots(
    slot_sizes: np.ndarray, assignments: np.ndarray, loads: np.ndarray, max_gap: float
) -> None:
    """Repeatedly swap the pair of slots that best balances the most and least loaded shards, in place."""
    while (gap := np.ptp(loads)) > max_gap:
        source_shard = loads.argmax()
        target_shard = loads.argmin()
        source_slots = np.flatnonzero(assignments == source_shard)
        target_slots = np.flatnonzero(assignments == target_shard)
        gaps_after_swap = np.abs(
            gap - 2 * (slot_sizes[source_slots, None] - slot_sizes[target_slots])
        )
        if gaps_after_swap.min(initial=gap) >= gap:
            return
        source_idx, target_idx = np.unravel_index(
            gaps_after_swap.argmin(), gaps_after_swap.shape
        )
        assignments[source_slots[source_idx]], assignments[target_slots[target_idx]] = (
            target_shard,
            source_shard,
        )
        load_delta = (
            slot_sizes[source_slots[source_idx]] - slot_sizes[target_slots[target_idx]]
        )
        loads[[source_shard, target_shard]] += [-load_delta, load_delta]


def _build_balanced_slot_map(
    records: DataFrame, history: SlotMapHistory, shards: int, slots: int
) -> SlotMap:
    if shards < 1:
        raise ValueError("There must be at least one shard")
    stored_map = history.latest()
    base_map = stored_map or SlotMap(
        0, shards, [slot % shards for slot in range(slots)], []
    )

    # Fewer than ``shards`` texts can each exceed the target shard size, so the collected list is bounded.
    (total_bytes,) = records.agg(coalesce(F.sum("size"), lit(0))).first()
    hot_keys = (
        records.groupBy("text_hash")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > total_bytes / shards)
    )
    base_map = replace(
        base_map, scattered_texts=sorted(row.text_hash for row in hot_keys.collect())
    )

    slot_bytes = [0] * len(base_map.shard_of_slot)
    for slot, size in (
        records.groupBy(base_map.slot_of(col("text_hash"))).sum("size").collect()
    ):
        slot_bytes[slot] = size
    rebalanced_map = base_map.rebalanced(slot_bytes, shards)
    if stored_map == replace(rebalanced_map, version=base_map.version):
        return stored_map
    history.add(rebalanced_map)
    return rebalanced_map
