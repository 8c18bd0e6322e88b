"""Graph representation for iterative algorithms: integer vertex IDs, and edges that are shuffled only once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tilltrail.functions.columns import aliased_columns
from tilltrail.plans.joins import SaltedRows, join_lookup
from tilltrail.plans.lineage import CheckpointFn, checkpoint, scratch_tables
from tilltrail.plans.sizing import estimate_partition_count
from tilltrail.session import temporary_settings


def assign_vertex_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an order-preserving mapping from ``name`` to integer ``vertex`` ID, and the edges using those IDs."""
    edges = checkpoint(edges)
    # Checkpoint the sorted names to fix their positions, so that a retried task assigns the same IDs.
    sorted_names = checkpoint(
        edges.selectExpr("explode(array(source, target)) AS name")
        .distinct()
        .orderBy("name")
    )
    vertex_ids = checkpoint(
        sorted_names.withColumn("vertex", monotonically_increasing_id())
    )
    for endpoint in ("source", "target"):
        edges = (
            join_lookup(edges, vertex_ids.toDF(endpoint, "number"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("number", endpoint)
        )
    return vertex_ids, checkpoint(edges)


@contextmanager
def graph_loop(edges: DataFrame) -> Iterator[CheckpointFn]:
    """Pin the partitioning for a loop over an :class:`Adjacency` and yield a function that checkpoints its state."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(estimate_partition_count(edges)),
        # Iterations have the same plan, so they can reuse generated code and gain nothing from constraint propagation.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
    }
    with temporary_settings(edges.sparkSession, settings), scratch_tables(
        edges.sparkSession
    ) as materialize:
        yield materialize


class Adjacency:
    """Edges (``source``, ``target``, ``weight``), partitioned and sorted by source, with high-degree vertices salted."""

    def __init__(self, edges: DataFrame):
        self._edges = SaltedRows(
            edges.selectExpr("source AS vertex", "target", "weight"), ["vertex"]
        )
        self._edges.lay_out()

    def step(self, state: DataFrame, **aggregates: str) -> DataFrame:
        """Send each vertex's state along its outgoing edges and aggregate the messages per target ``vertex``."""
        aggregated_messages = (
            self._edges.join(state)
            .groupBy("target")
            .agg(*aliased_columns(**aggregates))
        )
        return aggregated_messages.withColumnRenamed("target", "vertex")
