"""Weighted PageRank, iterated until it converges to a given tolerance.

With uniform teleportation, PageRank is the solution of ``x = 1 + damping * (sum of incoming contributions)``,
normalized to sum to 1. This form needs no global aggregation between iterations, so each sweep (a batch of
iterations) runs as a single Spark plan. The result is the linear combination of the last few sweeps that minimizes
the residual (reduced rank extrapolation), which converges in about half as many iterations.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tilltrail.functions.columns import aliased_columns
from tilltrail.operators.graphs.edges import Adjacency, graph_loop, assign_vertex_ids
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import CheckpointFn, checkpoint

_SWEEP_STEPS = 8
_NEXT_VALUE = "1 + sum(weight * x0)"
# Iterates from the most recent sweeps, newest first.
_ITERATE_COLUMNS = [f"x{age}" for age in range(7)]
_RIDGE = 1e-14


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the ``in_degree`` and PageRank ``score`` of each ``vertex``.

    Edges (``source``, ``target``, ``weight``) must be distinct and have positive weights. The L1 error of the
    scores is at most ``tolerance``.
    """
    vertices, edges = assign_vertex_ids(edges)
    out_weights = edges.groupBy("source").agg(
        *aliased_columns(out_weight="sum(weight)")
    )
    transitions = join_lookup(edges, out_weights, ["source"]).selectExpr(
        "source", "target", f"{damping}D * weight / out_weight AS weight"
    )
    # Zero-weight self-loops keep a row for every vertex after each step, even if it has no incoming edges.
    self_loops = vertices.selectExpr(
        "vertex AS source", "vertex AS target", "0D AS weight"
    )
    # Each sweep shrinks the error by at least this factor, and normalizing the scores at most doubles it.
    contraction = damping**_SWEEP_STEPS
    with graph_loop(edges) as checkpoint_fn:
        graph = Adjacency(transitions.unionByName(self_loops))
        ranks = _iterate_until_converged(
            graph,
            vertices,
            checkpoint_fn,
            max_change=tolerance * (1 - contraction) / contraction / 2,
        )
        final_ranks = checkpoint(
            graph.step(ranks, in_degree="count_if(weight > 0)", x0=_NEXT_VALUE).join(
                vertices, "vertex"
            )
        )
    score = col("x0") / final_ranks.selectExpr("sum(x0)").scalar()
    return final_ranks.select(
        col("name").alias("vertex"), "in_degree", score.alias("score")
    )


def _iterate_until_converged(
    graph: Adjacency,
    vertices: DataFrame,
    checkpoint_fn: CheckpointFn,
    max_change: float,
) -> DataFrame:
    """Return each vertex's unnormalized rank ``x0`` once the relative L1 change per sweep is at most ``max_change``."""
    iterates = vertices.selectExpr(
        "vertex",
        "1D AS x0",
        *(f"double(NULL) AS {name}" for name in _ITERATE_COLUMNS[1:]),
    )
    while True:
        ranks = iterates.select("vertex", "x0")
        for _ in range(_SWEEP_STEPS):
            ranks = graph.step(ranks, x0=_NEXT_VALUE)
        history = iterates.selectExpr(
            "vertex",
            *(f"{newer} AS {older}" for newer, older in pairwise(_ITERATE_COLUMNS)),
        )
        iterates = checkpoint_fn(ranks.join(history, "vertex"))

        vertex_count, rank_sum, gram_matrix = _compute_convergence_stats(iterates)
        weights, residual_norm = _solve_extrapolation_weights(gram_matrix)
        if residual_norm * math.sqrt(vertex_count) <= max_change * rank_sum:
            weighted_sum = " + ".join(
                f"{weight}D * {name}" for weight, name in zip(weights, _ITERATE_COLUMNS)
            )
            return iterates.select("vertex", *aliased_columns(x0=weighted_sum))


def _compute_convergence_stats(iterates: DataFrame) -> tuple[int, float, np.ndarray]:
    """Return the vertex count, the sum of ranks, and the Gram matrix of the deltas between recent sweeps."""
    deltas = [f"({newer} - {older})" for newer, older in pairwise(_ITERATE_COLUMNS)]
    inner_products = ", ".join(f"sum(change * {delta})" for delta in deltas)
    rows = sorted(
        iterates.selectExpr(
            "*", f"posexplode(array({', '.join(deltas)})) AS (age, change)"
        )
        .filter("change IS NOT NULL")
        .groupBy("age")
        .agg(
            *aliased_columns(
                vertices="count(*)",
                total="sum(x0)",
                products=f"array({inner_products})",
            )
        )
        .collect()
    )
    if not rows:
        return 0, 0.0, np.zeros((1, 1))
    return (
        rows[0].vertices,
        rows[0].total,
        np.array([row.products[: len(rows)] for row in rows]),
    )


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weights (summing to 1) that minimize the L2 norm of the combined deltas, along with that norm."""
    norms = np.sqrt(np.diag(gram_matrix))
    if not norms.all():
        return np.ones(1), float(norms[0])
    cosines = gram_matrix / np.outer(norms, norms) + _RIDGE * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum(), 1 / math.sqrt(abs(weights.sum()))
