"""Tests that follow recommendations shuffle adjacency lists rather than individual paths."""

import random

from linkloom.operators.neighborhoods import follow_recommendations
from linkloom.plans.sizing import HOT_KEY_ROWS, PAIR_TILE_ROWS, overridden
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_avoids_per_path_shuffle(spark, make_edges):
    rng = random.Random(0)
    edges = [(a, b) for a in range(600) for b in rng.sample(range(600), 20)]
    with traffic_of(spark) as metrics:
        rows = follow_recommendations(make_edges(edges)).collect()
    assert_same_rows(rows, brute.compute_recommendations(edges))
    assert metrics.shuffled_rows < 8 * len(edges)


def test_long_adjacency_list_and_hot_key_add_no_edge_scans(spark, make_edges):
    rng = random.Random(1)
    edges = [(a, b) for a in range(600) for b in rng.sample(range(600), 20)]
    edges += [(0, 600), *((600, b) for b in range(300))]
    skew_conf = {PAIR_TILE_ROWS.key: 64, HOT_KEY_ROWS.key: 2000}
    with overridden(spark, skew_conf), traffic_of(spark) as metrics:
        rows = follow_recommendations(make_edges(edges)).collect()
    assert_same_rows(rows, brute.compute_recommendations(edges))
    assert metrics.read_rows < 4 * len(edges)


def test_ignores_null_endpoints_duplicates_and_self_loops(make_edges, any_skew):
    edges = [(1, 2), (3, 2), (3, 4), (4, 9), (4, 3), *((2, n) for n in range(3, 12))]
    invalid_edges = [(None, 2), (2, None), (None, None), (2, 2), (1, 1)]
    recommendations_df = follow_recommendations(make_edges(2 * edges + invalid_edges))
    assert_same_rows(recommendations_df, brute.compute_recommendations(edges))


def test_empty_graph_returns_no_recommendations(make_edges):
    assert follow_recommendations(make_edges([])).collect() == []
