"""Test the graph algorithms against simple single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest

from tests.support.frames import create_df, sql_rows, collect_sorted
from tilltrail.operators.graphs import search
from tilltrail.operators.graphs.companions import top_companions
from tilltrail.operators.graphs.components import connected_components
from tilltrail.operators.graphs.edges import Adjacency, graph_loop, assign_vertex_ids
from tilltrail.operators.graphs.pagerank import pagerank
from tilltrail.operators.logs import queries

EDGE_SCHEMA = "source string, target string"


def solve_pagerank(edges):
    vertex_indices = {
        vertex: index
        for index, vertex in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    num_vertices = len(vertex_indices)
    weight_matrix = np.zeros((num_vertices, num_vertices))
    for source, target, weight in edges:
        weight_matrix[vertex_indices[target], vertex_indices[source]] = weight
    weight_matrix[:, weight_matrix.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_vertices) - 0.85 * weight_matrix / weight_matrix.sum(
        axis=0
    )
    return dict(
        zip(
            vertex_indices,
            np.linalg.solve(coefficients, np.full(num_vertices, 0.15 / num_vertices)),
        )
    )


def assert_ranks(ranks_df, edges):
    expected_scores = solve_pagerank(edges)
    in_degrees = Counter(target for _, target, _ in edges)
    rows = collect_sorted(ranks_df)
    assert [row[:2] for row in rows] == [
        (vertex, in_degrees[vertex]) for vertex in sorted(expected_scores)
    ]
    assert (
        sum(abs(score - expected_scores[vertex]) for vertex, _, score in rows) <= 1e-7
    )


def breadth_first_search(edges, start):
    visited, frontier = {start: (0, None)}, {start}
    while frontier:
        frontier_edges = [
            (source, target)
            for source, target in edges
            if source in frontier and target not in visited
        ]
        visited |= {
            target: (visited[source][0] + 1, source)
            for source, target in sorted(frontier_edges, reverse=True)
        }
        frontier = {target for _, target in frontier_edges}
    return [
        (vertex, *visited.get(vertex, (None, None)))
        for vertex in sorted({start}.union(*edges))
    ]


def find_connected_components(edges):
    component_by_vertex = {}
    for edge in edges:
        merged_component = frozenset(edge).union(
            *(component_by_vertex.get(endpoint, ()) for endpoint in edge)
        )
        component_by_vertex |= dict.fromkeys(merged_component, merged_component)
    return set(component_by_vertex.values())


def random_edges(seed, num_vertices, max_edges):
    rng = random.Random(seed)
    return sorted(
        {
            tuple(f"v{endpoint}" for endpoint in rng.sample(range(num_vertices), 2))
            for _ in range(max_edges)
        }
    )


def test_pagerank_on_sample_data(spark, sample_dir):
    edges = [tuple(row.values()) for row in sql_rows("followed_links", sample_dir)]
    assert_ranks(queries.log_page_rank(spark, sample_dir), edges)


def test_pagerank_with_hub_rank_sinks_and_dangling_vertices(spark, tight_limits):
    pairs = [("hub", f"v{i}") for i in range(20)] + random_edges(1, 25, 12)
    pairs += [("v1", "hub"), ("v2", "a"), ("a", "b"), ("b", "a"), ("v3", "")]
    edges = [
        (source, target, 1 + index * index)
        for index, (source, target) in enumerate(pairs)
    ]
    assert_ranks(
        pagerank(create_df(spark, f"{EDGE_SCHEMA}, weight bigint", edges)), edges
    )


@pytest.mark.parametrize("edges", [[("a", "b", 1)], [("a", "b", 1), ("b", "a", 5)]])
def test_pagerank_handles_immediate_convergence(spark, edges):
    assert_ranks(
        pagerank(create_df(spark, f"{EDGE_SCHEMA}, weight bigint", edges)), edges
    )


def test_click_depth_on_sample_data(spark, sample_dir):
    edges = [
        (row["source"], row["target"]) for row in sql_rows("followed_links", sample_dir)
    ]
    assert collect_sorted(
        queries.log_click_depth(spark, sample_dir)
    ) == breadth_first_search(edges, "/")


def test_bfs_with_cycles_and_unreachable_vertices(spark, tight_limits):
    edges = (
        random_edges(2, 60, 70)
        + [("v0", f"v{i}") for i in range(1, 9)]
        + [("v1", "v0"), ("x", "y")]
    )
    assert collect_sorted(
        search.breadth_first(create_df(spark, EDGE_SCHEMA, edges), "v0")
    ) == breadth_first_search(edges, "v0")


def test_bfs_traverses_long_chain_in_few_supersteps(spark, monkeypatch):
    chain = [f"page{i}" for i in range(500)]
    edges = [
        *pairwise(chain),
        *pairwise(reversed(chain)),
        *((page, "home") for page in chain),
    ]
    edges += [
        ("home", "page0"),
        ("page100", "page140"),
        ("page300", "side"),
        ("side", "page302"),
    ]
    step_calls = []
    original_step = search.Adjacency.step
    monkeypatch.setattr(
        search.Adjacency,
        "step",
        lambda *args, **kwargs: step_calls.append(1) or original_step(*args, **kwargs),
    )
    assert collect_sorted(
        search.breadth_first(create_df(spark, EDGE_SCHEMA, edges), "home")
    ) == breadth_first_search(edges, "home")
    assert len(step_calls) < 70


def test_bfs_builds_adjacency_once_for_deep_graph_without_chains(spark, monkeypatch):
    edges = [
        (f"p{a}", f"p{b}") for a, b in permutations(range(121), 2) if abs(a - b) <= 3
    ]
    adjacency_calls = []
    monkeypatch.setattr(
        search,
        "Adjacency",
        lambda edges_df: adjacency_calls.append(1) or Adjacency(edges_df),
    )
    assert collect_sorted(
        search.breadth_first(create_df(spark, EDGE_SCHEMA, edges), "p0")
    ) == breadth_first_search(edges, "p0")
    assert len(adjacency_calls) == 1


def test_superstep_does_not_shuffle_or_sort_edges(spark, any_limits, capsys):
    edges_df = create_df(
        spark, EDGE_SCHEMA, [("hub", f"v{i}") for i in range(30)]
    ).selectExpr("*", "1 AS weight")
    vertices_df, indexed_edges_df = assign_vertex_ids(edges_df)
    with graph_loop(indexed_edges_df):
        Adjacency(indexed_edges_df).step(vertices_df, arrivals="count(*)").explain()
    plan_lines = capsys.readouterr().out.splitlines()
    join_index = next(
        index for index, line in enumerate(plan_lines) if "SortMergeJoin" in line
    )
    edge_scan_index = next(
        index
        for index, line in enumerate(plan_lines)
        if "Scan" in line and "weight" in line
    )
    edge_subplan = "".join(plan_lines[join_index + 1 : edge_scan_index])
    assert (
        join_index < edge_scan_index
        and "Exchange" not in edge_subplan
        and "Sort" not in edge_subplan
    )


def test_connected_components_with_chain_star_and_random_edges(spark, any_limits):
    edges = [
        *pairwise(f"c{i}" for i in range(150)),
        *(("hub", f"s{i}") for i in range(60)),
    ]
    edges += random_edges(3, 90, 50) + [("loop", "loop"), ("s1", "hub")]
    vertices_by_component = defaultdict(set)
    rows = connected_components(create_df(spark, EDGE_SCHEMA, edges)).collect()
    for vertex, component in rows:
        vertices_by_component[component].add(vertex)
    assert set(
        map(frozenset, vertices_by_component.values())
    ) == find_connected_components(edges)
    assert len(rows) == len(set().union(*edges))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_identity_groups_match_reference_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = {
        (("ip", hit["ip"]), ("user", hit["user_name"]))
        for hit in sql_rows("hits", data_dir)
        if hit["user_name"]
    }
    expected = []
    for component in find_connected_components(edges):
        users = [name for kind, name in component if kind == "user"]
        expected += [
            (*vertex, min(users), len(component) - len(users), len(users))
            for vertex in component
        ]
    assert collect_sorted(queries.log_identity_groups(spark, data_dir)) == sorted(
        expected
    )


def assert_top_cooccurrences(spark, seed, small_size, visitors=80):
    rng = random.Random(seed)
    items = [f"p{i}" for i in range(70)]
    popularity = [1 / rank for rank in range(1, 71)]
    baskets = [
        set(rng.choices(items, popularity, k=rng.randrange(1, 6)))
        for _ in range(visitors)
    ]
    baskets += [
        rng.sample(items, size) for size in rng.choices([8, 15, 30, 60, 70], k=2 + seed)
    ] + [["alone"]]

    cooccurrences = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in items:
        top_items = sorted(
            (-count, other)
            for (first, other), count in cooccurrences.items()
            if first == item and count >= 2
        )[:3]
        expected += [
            (item, other, -negated_count, rank)
            for rank, (negated_count, other) in enumerate(top_items, 1)
        ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_df(spark, "basket bigint, item string", rows)
    assert collect_sorted(
        top_companions(basket_items_df, k=3, min_shared=2, small_size=small_size)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("seed", "small_size"), [(0, 100), (0, 6), (1, 20), (3, 6), (6, 6), (2, 0)]
)
def test_top_cooccurrences_are_exact_for_any_basket_size_threshold(
    spark, seed, small_size
):
    assert_top_cooccurrences(spark, seed, small_size)


def test_top_cooccurrences_when_large_baskets_exceed_per_item_limit(spark):
    assert_top_cooccurrences(spark, seed=5, small_size=1, visitors=700)


def test_top_cooccurrences_with_large_data_query_plans(spark, tight_limits):
    assert_top_cooccurrences(spark, seed=4, small_size=6)
