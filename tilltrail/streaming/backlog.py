"""Track unprocessed files for streams that limit the number of files per micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.times import epoch_seconds
from tilltrail.plans.lineage import checkpoint
from tilltrail.sources.tables import BACKLOG_FOLDER

# Metadata columns that identify a row's source file.
FILE_COLUMNS = {
    "file": "_metadata.file_path",
    "modified": "_metadata.file_modification_time",
}


class Backlog:
    """Tracks the earliest ``arrived_at`` of each pending source file. Reads only that column, once per file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._files: DataFrame | None = None
        self._newest = 0

    @classmethod
    def of(cls, stream_df: DataFrame) -> "Backlog | None":
        """Return the backlog of a ``stream_table`` stream, or None if every batch reads all available files."""
        source_dir = stream_df.schema["arrived_at"].metadata.get(BACKLOG_FOLDER)
        return cls(stream_df.sparkSession, source_dir) if source_dir else None

    def earliest_arrival_after(self, batch_df: DataFrame) -> int | None:
        """Return the earliest arrival time (epoch seconds) pending after a batch, which must include ``FILE_COLUMNS``.

        Spark reads files oldest first. After a restart, files as old as the batch's are assumed to be pending.
        """
        batch_files = checkpoint(
            batch_df.select(*FILE_COLUMNS).distinct().selectExpr("*", "true AS taken")
        )
        (max_modified_ms,) = batch_files.selectExpr(
            "unix_millis(max(modified))"
        ).first()
        new_arrivals = (
            self._spark.read.schema("arrived_at timestamp_ntz")
            .option("recursiveFileLookup", True)
            .parquet(self._folder)
            .select(*aliased_columns(**FILE_COLUMNS), "arrived_at")
            .filter(
                f"modified >= timestamp_millis({max(max_modified_ms, self._newest)})"
            )
            .unionByName(batch_files, allowMissingColumns=True)
        )
        arrivals = (
            new_arrivals
            if self._files is None
            else new_arrivals.unionByName(self._files)
        )
        self._files = checkpoint(
            arrivals.filter(f"modified >= timestamp_millis({max_modified_ms})")
            .groupBy(*FILE_COLUMNS)
            .agg(*aliased_columns(arrived_at="min(arrived_at)", taken="max(taken)"))
        )
        earliest_pending_expr = epoch_seconds("min(if(taken, NULL, arrived_at))")
        self._newest, earliest_pending = self._files.selectExpr(
            "unix_millis(max(modified))", earliest_pending_expr
        ).first()
        return earliest_pending
