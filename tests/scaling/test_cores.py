"""Tests that k-core decomposition handles long cascades without per-vertex shuffles at each step."""

from itertools import combinations, pairwise

from linkloom.operators import cores
from linkloom.plans.sizing import BLOCK_EDGES, overridden
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_cascade_does_not_shuffle_converged_vertices(spark, make_edges):
    edges = [*[(n, (n + 1) % 3000) for n in range(3000)], *pairwise(range(-50, 1))]
    with traffic_of(spark) as metrics:
        rows = cores.core_numbers(make_edges(edges)).collect()
    assert_same_rows(rows, brute.core_numbers(edges))
    assert metrics.shuffled_rows < 5 * len(edges)


def test_handles_graph_with_only_hubs(make_edges, crowded):
    edges = [*combinations(range(12), 2), *combinations(range(10, 21), 2)]
    assert_same_rows(cores.core_numbers(make_edges(edges)), brute.core_numbers(edges))


def test_handles_hub_with_edgeless_blocks(spark, make_edges, crowded):
    edges = [(0, n) for n in range(1, 10)]
    with overridden(spark, {BLOCK_EDGES.key: 2}):
        assert_same_rows(
            cores.core_numbers(make_edges(edges)), brute.core_numbers(edges)
        )


def test_graph_with_only_self_loop_returns_no_cores(make_edges):
    assert not cores.core_numbers(make_edges([(1, 1)])).collect()
