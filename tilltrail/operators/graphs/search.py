"""Breadth-first search with no depth limit.

Each Spark plan explores a few levels, expanding only the *frontier*: the vertices whose depth improved in the previous
step. Most graphs are exhausted within a dozen levels, but a chain of pagination links can be thousands of edges long.
Long-running searches therefore also follow shortcut edges that double in length each sweep (path doubling), so the
number of plans is logarithmic in the chain length. Shortcuts are stored in a separate small table, so the adjacency
structure is built only once.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tilltrail.functions.columns import aliased_columns
from tilltrail.operators.graphs.edges import Adjacency, graph_loop, assign_vertex_ids
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import CheckpointFn, checkpoint

_SWEEP_STEPS = 4
_PLAIN_SWEEPS = 4
# Maximum in- and out-degree of a vertex that a shortcut may pass through. Keeps the number of shortcuts linear.
_CHAIN_DEGREE = 4


def breadth_first(edges: DataFrame, start: str) -> DataFrame:
    """Compute the ``depth`` of each ``vertex`` from ``start`` along directed edges (``source``, ``target``).

    ``parent`` is the smallest predecessor in the previous level. Both columns are null for unreachable vertices.
    """
    # A self-loop ensures the start vertex exists even if it has no edges, without affecting any depth.
    self_loop = edges.sparkSession.range(1).select(lit(start), lit(start))
    vertices, indexed_edges = assign_vertex_ids(
        edges.select("source", "target").union(self_loop).selectExpr("*", "1 AS weight")
    )
    with graph_loop(indexed_edges) as checkpoint_fn:
        graph = Adjacency(indexed_edges)
        depths = _compute_depths(
            graph, indexed_edges, vertices.filter(col("name") == start), checkpoint_fn
        )
        parents = graph.step(depths, parent="min(struct(depth, vertex)).vertex")
        reachable = checkpoint(depths.join(parents, "vertex"))
    bfs_tree = join_lookup(
        reachable, vertices.toDF("parent_name", "parent"), ["parent"]
    )
    return vertices.join(bfs_tree, "vertex", "left").select(
        *aliased_columns(
            vertex="name", depth="depth", parent="if(depth > 0, parent_name, NULL)"
        )
    )


def _compute_depths(
    graph: Adjacency,
    edges: DataFrame,
    start_vertex: DataFrame,
    checkpoint_fn: CheckpointFn,
) -> DataFrame:
    """Compute the ``depth`` of each reachable ``vertex``."""
    visited = frontier = checkpoint_fn(start_vertex.selectExpr("vertex", "0 AS depth"))
    shortcuts, latest_shortcuts = [], edges
    for sweep in count(1):
        previous_depths = visited.toDF("vertex", "was")
        candidates = [visited.selectExpr("*", "false AS is_new")]
        for step in range(1, _SWEEP_STEPS + 1):
            neighbors = graph.step(frontier, depth="min(depth + weight)").join(
                previous_depths, "vertex", "left"
            )
            frontier = neighbors.filter("was IS NULL OR depth < was").drop("was")
            candidates.append(
                frontier.selectExpr("*", f"{step == _SWEEP_STEPS} AS is_new")
            )
        if shortcuts:
            reachable_shortcuts = join_lookup(
                reduce(DataFrame.union, shortcuts),
                visited.toDF("source", "depth"),
                ["source"],
            )
            candidates.append(
                reachable_shortcuts.selectExpr("target", "depth + weight", "true")
            )
        min_depths = (
            reduce(DataFrame.union, candidates)
            .groupBy("vertex")
            .agg(*aliased_columns(best="min(struct(depth, is_new))"))
        )
        state = checkpoint_fn(min_depths.select("vertex", "best.*"))
        visited = state.drop("is_new")
        frontier = state.filter("is_new").drop("is_new")
        if frontier.isEmpty():
            return visited

        if sweep >= _PLAIN_SWEEPS and latest_shortcuts is not None:
            settled = visited.filter(f"depth <= {sweep * _SWEEP_STEPS}").selectExpr(
                "vertex AS target"
            )
            latest_shortcuts = checkpoint_fn(
                _build_two_hop_shortcuts(
                    checkpoint_fn(
                        join_lookup(latest_shortcuts, settled, ["target"], "left_anti")
                    )
                )
            )
            if latest_shortcuts.isEmpty():
                latest_shortcuts = None
            else:
                shortcuts.append(latest_shortcuts)


def _build_two_hop_shortcuts(edges: DataFrame) -> DataFrame:
    """Build shortcut edges for the two-hop paths that pass through a low-degree vertex."""
    chain_vertices = (
        edges.selectExpr("stack(2, source, true, target, false) AS (middle, leaves)")
        .groupBy("middle")
        .agg(
            *aliased_columns(degree="greatest(count_if(leaves), count_if(NOT leaves))")
        )
        .filter(f"degree <= {_CHAIN_DEGREE}")
    )
    second_hops = join_lookup(
        edges.selectExpr("source AS middle", "target", "weight AS rest"),
        chain_vertices,
        ["middle"],
    )
    paths = join_lookup(
        edges.withColumnRenamed("target", "middle"), second_hops, ["middle"]
    ).filter("source != target")
    return paths.selectExpr("source", "target", "weight + rest AS weight").distinct()
