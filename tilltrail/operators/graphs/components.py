"""Connected components by randomised contraction.

Each iteration maps every vertex to the lowest-hash vertex among itself and its neighbours. This removes a constant
fraction of the vertices regardless of topology, so even a long chain takes only O(log n) iterations, each cheaper
than the last (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges (``source``, ``target``) with its ``component``.

    The label is one of the component's vertices.
    """
    mappings = []
    with scratch_tables(edges.sparkSession) as materialize:
        remaining_edges = materialize(edges.select("source", "target"))
        for seed in count():
            mappings.append(checkpoint(_choose_representatives(remaining_edges, seed)))
            remaining_edges = materialize(
                _contract_edges(remaining_edges, mappings[-1])
            )
            if remaining_edges.isEmpty():
                break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping.toDF("origin", "vertex"), labels, ["vertex"], "left"
        )
        labels = checkpoint(
            joined.selectExpr(
                "origin AS vertex", "coalesce(component, vertex) AS component"
            )
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(vertex: str) -> str:
        return f"named_struct('draw', xxhash64({seed}, {vertex}), 'vertex', {vertex})"

    min_key_expr = f"least({build_sort_key('source')}, {build_sort_key('target')})"
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS vertex", f"{min_key_expr} AS winner"
    )
    return endpoints.groupBy("vertex").agg(
        *aliased_columns(component="min(winner).vertex")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints to their representatives, dropping self-loops and duplicate edges."""
    for _ in ("source", "target"):
        # Relabel the first endpoint and swap the columns, so that the second iteration relabels the other.
        edges = join_lookup(edges.toDF("vertex", "other"), mapping, ["vertex"]).select(
            "other", "component"
        )
    ordered_endpoints = aliased_columns(
        source="least(other, component)", target="greatest(other, component)"
    )
    return edges.filter("other != component").select(*ordered_endpoints).distinct()
