"""Write a stream's micro-batches to a store exactly once."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tilltrail.jobs.runner import Job
from tilltrail.sources.store import Store

# Number of batches to retain obsolete files for, so that in-flight reads can finish before they are deleted.
_READER_GRACE_BATCHES = 100


@dataclass(frozen=True)
class Sink:
    """A stream writer with no trigger set, and the session settings to start it with."""

    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)


def build_store_sink(stream_df: DataFrame, store: Store, name: str, job: Job) -> Sink:
    """Build a sink that runs a job on each micro-batch and commits its changes.

    The batch ID is committed with the changes, making writes idempotent. If Spark stops before checkpointing a
    committed batch and then replays it, the batch is skipped.
    """
    batch_id_key = f"{name}_batch"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(batch_id_key, -1):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        change = store.begin()
        job(change, batch_df)
        change.notes[batch_id_key] = batch_id
        store.commit(change)
        store.discard_own_unused_folders(_READER_GRACE_BATCHES)

    # Keep the checkpoint (offsets and state) inside the store so that it stays in sync with the stored data.
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root.path}/checkpoints/{name}"
    )
    return Sink(writer.foreachBatch(write_batch))


def build_update_sink(
    aggregated_df: DataFrame,
    store: Store,
    name: str,
    job: Job,
    state_settings: Mapping[str, str],
) -> Sink:
    """Wrap :func:`build_store_sink` in update mode, so the job receives only the groups that each batch changed.

    ``state_settings`` configure the state store and its partition count. They are fixed by the first run on ``store``.
    """
    settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **state_settings,
    }
    return Sink(
        build_store_sink(aggregated_df, store, name, job).writer.outputMode("update"),
        settings,
    )
