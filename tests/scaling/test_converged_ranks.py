"""Tests that converging PageRank shuffles arrays between blocks and is partitioning-independent."""

import pytest

from linkloom.operators import rank_variants
from linkloom.plans.sizing import (
    BLOCK_EDGES,
    VERTEX_GROUPING_EDGE_THRESHOLD,
    overridden,
)
from tests import brute
from tests.traffic import traffic_of


def test_iteration_avoids_per_vertex_shuffle(spark, make_edges):
    ring_df = make_edges((n, (n + 1) % 5000) for n in range(5000))
    with traffic_of(spark) as metrics:
        ranks = dict(rank_variants.pagerank_until_converged(ring_df).ranks.collect())
    assert ranks == pytest.approx(dict.fromkeys(range(5000), 1 / 5000))
    assert metrics.shuffled_rows < 5 * 5000


def test_skew_handling_and_vertex_grouping_preserve_ranks(spark, make_edges, crowded):
    edges = brute.random_edges(3, 120, 500)
    with overridden(
        spark, {VERTEX_GROUPING_EDGE_THRESHOLD.key: 0, BLOCK_EDGES.key: 150}
    ):
        ranks = dict(
            rank_variants.pagerank_until_converged(make_edges(edges)).ranks.collect()
        )
    assert ranks == pytest.approx(brute.solve_exact_pagerank(edges), rel=1e-3)


def test_empty_graph_returns_no_ranks(make_edges):
    assert not rank_variants.pagerank_until_converged(make_edges([])).ranks.collect()
