"""Apply batches to a store with exactly-once semantics.

A job's changes are committed atomically with the batch name, so an already committed batch is skipped. A failed
job commits nothing, so its batch can be safely retried.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilltrail.sources.deliveries import Batch, discover_new_file_batches
from tilltrail.sources.store import Change, Store

# A job processes a batch of rows and stages the resulting table updates in a Change.
Job = Callable[[Change, DataFrame], None]


def apply_batch(job: Job, store: Store, batch: Batch) -> None:
    """Run a job on a batch and commit the result, unless the batch is already committed."""
    if not batch.is_in(store):
        change = store.begin()
        job(change, batch.rows)
        store.commit(change, batch.names)


def apply_new_files(
    spark: SparkSession, job: Job, table_name: str, input_path: str, store_path: str
) -> Store:
    """Run a job on the unprocessed files at ``input_path``, which must have the schema of ``table_name``."""
    store = Store(spark, store_path)
    for batch in discover_new_file_batches(store, input_path, table_name):
        apply_batch(job, store, batch)
    return store
