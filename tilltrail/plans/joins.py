"""Joins that handle skewed keys on the large side. ``how`` is one of inner, left, left_semi and left_anti."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.sizing import find_skewed_keys, fits_broadcast


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using a broadcast join if it fits, else a salted join."""
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return SaltedRows(rows, keys).join(lookup_df, how)


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming_df`` whose keys are not in ``existing_df``, which may be much larger.

    If the incoming data is small enough, its keys are broadcast to prefilter the existing rows during the scan.
    """
    incoming_df = checkpoint(incoming_df)
    if fits_broadcast(incoming_df):
        existing_df = existing_df.join(
            broadcast(incoming_df.select(*keys)), list(keys), "left_semi"
        )
    return incoming_df.join(existing_df, list(keys), "left_anti")


class SaltedRows:
    """Rows salted once for reuse across joins on ``keys``.

    Each skewed key is spread over several salt buckets. Only the lookup rows for those keys are replicated per bucket.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._rows = checkpoint(rows)
        self._crowded = find_skewed_keys(self._rows, keys)
        if self._crowded is not None:
            # Assign row IDs directly on the checkpoint so that a retried task produces the same salts.
            indexed_df = self._rows.withColumn("_row", monotonically_increasing_id())
            self._rows = self._with_lane(
                indexed_df, "pmod(xxhash64(_row), coalesce(lanes, 1))"
            ).drop("_row")

    def lay_out(self) -> None:
        """Repartition and sort the rows by the join keys so that later joins shuffle only the lookup table.

        Spark tracks this partitioning and ordering only while adaptive query execution is disabled.
        """
        join_keys = self._keys if self._crowded is None else [*self._keys, "_lane"]
        self._rows = checkpoint(
            self._rows.repartition(*join_keys).sortWithinPartitions(*join_keys)
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to a lookup table with few rows per key."""
        if self._crowded is None:
            return self._rows.join(lookup_df, self._keys, how)
        replicated_df = self._with_lane(
            lookup_df, "explode(sequence(0, coalesce(lanes, 1) - 1))"
        )
        return self._rows.join(replicated_df, [*self._keys, "_lane"], how).drop("_lane")

    def _with_lane(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        return (
            rows.join(self._crowded, self._keys, "left")
            .selectExpr("*", f"{salt_expr} AS _lane")
            .drop("lanes")
        )
