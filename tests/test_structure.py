"""Check components, k-cores, paths, recommendations and communities against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from linkloom.operators import (
    communities,
    components,
    cores,
    neighborhoods,
    paths,
    triangles,
)
from linkloom.operators.bow_tie import bow_tie_decomposition
from linkloom.operators.graph import Graph
from linkloom.queries import structure
from linkloom.sources.tables import Tables
from tests import brute
from tests.compare import assert_same_rows


def to_component_rows(component_by_vertex: dict) -> list[tuple]:
    return [
        (vertex, min(members), len(members))
        for vertex, members in component_by_vertex.items()
    ]


def make_cycle_edges(start_id: int, length: int) -> list[tuple[int, int]]:
    return list(pairwise([*range(start_id, start_id + length), start_id]))


def test_connected_components_of_long_chain_and_hub(make_edges, crowded):
    edges = [*pairwise(range(1000, 3000)), *[(-n, 0) for n in range(1, 50)], (7, 7)]
    expected = [(n, 1000, 2000) for n in range(1000, 3000)]
    expected += [*[(-n, -49, 50) for n in range(50)], (7, 7, 1)]
    assert_same_rows(
        components.connected_components(Graph.from_edges(make_edges(edges))), expected
    )


def test_strongly_connected_components_of_chained_long_cycles(make_edges, crowded):
    edges = [
        *make_cycle_edges(100, 300),
        *make_cycle_edges(400, 3),
        *make_cycle_edges(500, 2),
        *brute.random_edges(3, 40, 70),
    ]
    edges += [(100, 400), *pairwise([400, *range(600, 640), 500]), (500, 0)]
    actual = components.strongly_connected_components(make_edges(edges))
    assert_same_rows(actual, to_component_rows(brute.strong_components(edges)))


def test_strongly_connected_components_of_long_chain(make_edges):
    actual = components.strongly_connected_components(
        make_edges(pairwise(range(3_000)))
    )
    assert_same_rows(actual, [(n, n, 1) for n in range(3_000)])


def test_strongly_connected_components_of_chained_short_cycles(make_edges):
    edges = [
        edge
        for n in range(300)
        for edge in (*make_cycle_edges(5 * n, 2 + n % 4), (5 * n + 1, 5 * n + 5))
    ]
    actual = components.strongly_connected_components(make_edges(edges))
    assert_same_rows(actual, to_component_rows(brute.strong_components(edges)))


@pytest.mark.parametrize("links", ["", "bb", "yz zy cd dc ic hi do op hx qo ip"])
def test_bow_tie_decomposition_matches_reference(spark, links):
    pairs = list(map(tuple, links.split()))
    zones = bow_tie_decomposition(
        spark.createDataFrame(pairs * 2, "src string, dst string").coalesce(1)
    )
    assert_same_rows(zones, brute.bow_tie(pairs) if pairs else [])


def test_strongly_connected_components_of_edge_lists(spark, tiny_dir):
    expected = to_component_rows(
        brute.strong_components(Tables(spark, tiny_dir).edges().collect())
    )
    assert_same_rows(structure.strong_components(spark, tiny_dir), expected)


def test_rank_sinks_of_crawl_graph(spark, tiny_dir):
    expected = brute.rank_traps(Tables(spark, tiny_dir).links().collect())
    assert expected
    assert_same_rows(structure.rank_traps(spark, tiny_dir), expected)


def test_self_loop_is_rank_sink_but_dangling_vertex_is_not(spark):
    links = [
        ("", "a"),
        ("a", "a"),
        ("", "sink"),
        ("b", "B"),
        ("B", "b"),
        ("c", "c"),
        ("c", "b"),
    ]
    rank_sinks = components.find_rank_sinks(
        spark.createDataFrame(links * 2, "src string, dst string")
    )
    assert_same_rows(rank_sinks, [("a", 1, 1, 1), ("B", 2, 2, 1)])


def test_core_numbers_of_follow_graph(spark, small_dir):
    edges = Tables(spark, small_dir).follows().select("src", "dst").collect()
    assert_same_rows(
        structure.core_numbers(spark, small_dir), brute.core_numbers(edges)
    )


def test_core_numbers_when_counted_levels_are_exhausted(
    make_edges, crowded, monkeypatch
):
    monkeypatch.setattr(cores, "H_INDEX_STEPS", 1)
    monkeypatch.setattr(cores, "COUNTED_LEVELS", 2)
    tree = [(1000 + n // 5, 1000 + n) for n in range(1, 150)]
    edges = [*brute.random_edges(4, 30, 150), *combinations(range(100, 108), 2), *tree]
    assert_same_rows(cores.core_numbers(make_edges(edges)), brute.core_numbers(edges))


def test_recommendations_are_exact_when_long_adjacency_lists_are_only_probed(
    make_edges, crowded
):
    edges = brute.random_edges(5, 70, 600)
    actual = neighborhoods.follow_recommendations(make_edges(edges))
    assert_same_rows(actual, brute.compute_recommendations(edges))


def test_recommendations_avoid_quadratic_blowup_on_hub(spark):
    spokes = spark.range(1, 30_001)
    edges = spokes.selectExpr("id AS src", "0L AS dst").union(
        spokes.selectExpr("0L", "id")
    )
    actual = (
        neighborhoods.follow_recommendations(edges, k=2).groupBy("candidate_id").count()
    )
    assert_same_rows(actual, [(1, 29_999), (2, 29_999), (3, 2)])


def test_triangle_counts_with_hub(make_edges, crowded):
    edges = brute.random_edges(6, 40, 400)
    adjacency = brute.neighbors(edges)
    expected = [
        (v, sum(b in adjacency[a] for a, b in combinations(neighbors, 2)))
        for v, neighbors in adjacency.items()
    ]
    actual = triangles.triangle_counts(make_edges(edges))
    assert_same_rows(actual.select("id", "triangles"), expected)


def test_shortest_path_uses_weighted_distance_not_hop_count(spark):
    rows = [(a, b, 100) for a, b in pairwise(range(16))] + [
        (0, 15, 1),
        (0, 20, 0),
        (0, 21, None),
    ]
    edges = spark.createDataFrame(rows, "src long, dst long, weight int")
    actual = paths.nearest_landmark_distance(
        edges, spark.createDataFrame([(0,), (99,)], "id long")
    )
    assert_same_rows(actual, [*[(n, n / 100) for n in range(16)], (99, 0.0)])


def test_landmark_hops_has_no_depth_limit(spark, make_edges):
    landmarks = spark.createDataFrame([(100,)], "id long")
    actual = paths.landmark_hops(make_edges(pairwise(range(101))), landmarks)
    assert_same_rows(actual, [(100, n, 100 - n) for n in range(101)])


def test_louvain_modularity_is_high_and_matches_reference(spark, small_dir):
    follows = Tables(spark, small_dir).follows().select("src", "dst")
    edges = follows.collect()
    result = communities.louvain_communities(follows)
    community_by_vertex = dict(result.members.collect())
    adjacency = brute.neighbors(edges)
    assert community_by_vertex.keys() == adjacency.keys()
    assert result.modularity == pytest.approx(
        brute.modularity(edges, community_by_vertex)
    )
    assert result.modularity >= 0.5
    for community in set(community_by_vertex.values()):
        members = {
            vertex
            for vertex in community_by_vertex
            if community_by_vertex[vertex] == community
        }
        assert community == min(members)
        assert members <= brute.shortest_distances(adjacency, community).keys()


def test_louvain_finds_each_clique_in_ring_of_cliques(make_edges):
    edges = [pair for n in range(0, 24, 6) for pair in combinations(range(n, n + 6), 2)]
    edges += [(0, 7), (8, 13), (14, 19), (20, 1)]
    members = communities.louvain_communities(make_edges(edges)).members
    assert_same_rows(members, [(n, n // 6 * 6) for n in range(24)])


def test_random_walks_sample_edges_uniformly_and_are_plan_independent(
    spark, make_edges, request
):
    edges = [(n, 0) for n in range(1, 400)] + [(0, 1), (0, 1), (0, 2), (0, -5), (0, 0)]
    walks = paths.random_walks(make_edges(edges), steps=4).collect()
    assert {(w.start_id, w.walk_no) for w in walks} == {
        (n, k) for n in range(400) for k in (1, 2)
    }
    assert all(
        w.walk[0] == w.start_id and (len(w.walk) == 5 or w.walk[-1] == -5)
        for w in walks
    )
    transition_counts = Counter(step for w in walks for step in pairwise(w.walk))
    assert transition_counts.keys() == set(edges) - {(0, 0)}
    counts_from_hub = [transition_counts[0, target] for target in (1, 2, -5)]
    assert max(counts_from_hub) - min(counts_from_hub) < 5 * max(counts_from_hub) ** 0.5
    request.getfixturevalue("crowded")
    random.Random(0).shuffle(edges)
    assert_same_rows(paths.random_walks(make_edges(edges), steps=4), walks)
