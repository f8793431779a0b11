"""Check that approximate results are within their stated error bounds of the exact values."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from linkloom.operators import betweenness, sketches, triangles
from linkloom.queries import estimates
from linkloom.sources.lines import read_link_pairs
from linkloom.sources.tables import Tables
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def follows(spark, small_dir):
    return Tables(spark, small_dir).follows().select("src", "dst").collect()


def test_link_graph_size(spark, small_dir):
    links_by_scope = defaultdict(list)
    for row in read_link_pairs(
        spark, f"{small_dir}/link_lines.parquet"
    ).accepted.collect():
        for scope in (("file", row.file_name), ("all", "")):
            links_by_scope[scope].append((row.src, row.dst))
    rows = estimates.approx_link_graph_size(spark, small_dir).collect()
    assert sorted((row.scope, row.file_name) for row in rows) == sorted(links_by_scope)
    for row in rows:
        pairs = links_by_scope[row.scope, row.file_name]
        assert row.n_links == len(pairs)
        assert row.distinct_links == pytest.approx(len(set(pairs)), rel=0.05)
        assert row.distinct_ids == pytest.approx(
            len({i for p in pairs for i in p}), rel=0.05
        )


def test_link_graph_size_handles_empty_id_and_empty_input(spark):
    links = spark.createDataFrame(
        [("f", "", "a")] * 2, "file_name string, src string, dst string"
    )
    sizes = sketches.estimate_link_graph_size(links)
    assert_same_rows(sizes, [("file", "f", 2, 1, 2), ("all", "", 2, 1, 2)])
    assert_same_rows(
        sketches.estimate_link_graph_size(links.limit(0)), [("all", "", 0, 0, 0)]
    )


def test_heavy_targets(spark, small_dir):
    in_degrees = Counter(row.dst for row in Tables(spark, small_dir).edges().collect())
    actual = dict(estimates.approx_heavy_targets(spark, small_dir).collect())
    total = in_degrees.total()
    assert {
        vertex for vertex, n in in_degrees.items() if n >= 0.001 * total
    } <= actual.keys()
    for vertex, estimate in actual.items():
        assert in_degrees[vertex] >= 0.0008 * total
        assert 0 <= in_degrees[vertex] - estimate <= 0.0002 * total


def test_rank_quantiles(spark, small_dir, follows):
    ranks = sorted(brute.reference_pagerank(follows).values())
    actual = dict(estimates.approx_rank_quantiles(spark, small_dir).collect())
    assert sorted(actual) == [500, 900, 990, 999]
    for per_mille, rank in actual.items():
        target_pos, tolerance = len(ranks) * per_mille / 1000, 0.0002 * len(ranks) + 1
        allowed = [
            value
            for pos, value in enumerate(ranks, 1)
            if abs(pos - target_pos) <= tolerance
        ]
        assert pytest.approx(rank, rel=1e-6) in allowed


def test_two_hop_audience(spark, small_dir, follows):
    followers = brute.successors([(b, a) for a, b in follows if a != b])
    rows = estimates.approx_two_hop_audience(spark, small_dir).collect()
    assert {r.id: r.n_followers for r in rows} == {
        v: len(f) for v, f in followers.items() if f
    }
    n_within_tolerance = 0
    for row in rows:
        direct_followers = followers[row.id]
        audience = direct_followers.union(*(followers[v] for v in direct_followers)) - {
            row.id
        }
        assert row.audience >= row.n_followers
        n_within_tolerance += row.audience == pytest.approx(
            len(audience), rel=0.1, abs=2
        )
    assert n_within_tolerance >= 0.99 * len(rows)


def test_reach_by_hops(spark, small_dir, follows):
    links = {(a, b) for a, b in follows if a != b}
    reachable = {
        vertex: 1 << index for index, vertex in enumerate(brute.successors(links))
    }
    expected = []
    for _ in range(10):
        prev_reachable = dict(reachable)
        for src, dst in links:
            reachable[src] |= prev_reachable[dst]
        expected.append(sum(bitset.bit_count() for bitset in reachable.values()))
    actual = [
        n for _, n in sorted(estimates.approx_reach_by_hops(spark, small_dir).collect())
    ]
    assert actual == pytest.approx(expected, rel=0.1)
    assert actual == sorted(actual)


def test_sampled_triangle_total(spark, small_dir, follows, monkeypatch):
    monkeypatch.setattr(triangles, "FIRST_SAMPLE_TIES", 1_000)
    adjacency = brute.neighbors(follows)
    exact = (
        sum(len(adjacency[a] & adjacency[b]) for a in adjacency for b in adjacency[a])
        / 6
    )
    n_wedges, n_triangles, transitivity = estimates.approx_triangle_total(
        spark, small_dir
    ).first()
    assert n_wedges == sum(len(n) * (len(n) - 1) // 2 for n in adjacency.values())
    assert n_triangles == pytest.approx(exact, rel=0.05)
    assert transitivity == pytest.approx(3 * n_triangles / n_wedges)


def test_transitivity_is_null_without_wedges(make_edges):
    assert_same_rows(
        triangles.estimate_triangle_total(make_edges([(1, 2)])), [(0, 0, None)]
    )


def test_betweenness_is_exact_when_all_pairs_are_searched(make_edges, crowded):
    edges = brute.random_edges(7, 30, 110)
    actual = betweenness.estimate_betweenness(make_edges(edges), pairs=30 * 29)
    assert_same_rows(actual, brute.compute_betweenness(edges).items())


def test_sampled_betweenness_finds_top_vertex_and_correlates_with_exact(
    spark, tiny_dir
):
    exact = brute.compute_betweenness(
        Tables(spark, tiny_dir).follows().select("src", "dst").collect()
    )
    actual = dict(estimates.approx_betweenness(spark, tiny_dir).collect())
    assert max(actual, key=actual.get) == max(exact, key=exact.get)
    assert np.corrcoef([(exact[v], actual[v]) for v in exact], rowvar=False)[0, 1] > 0.9


def test_large_two_hop_audiences_are_within_error_bounds(spark):
    n_hubs, n_followers = 60, 12_000
    follows = spark.range(n_hubs * n_followers).selectExpr(
        "id src", f"-1 - id % {n_hubs} dst"
    )
    second_hop_edges = spark.range(1, n_hubs + 1).selectExpr("-id", f"-{n_hubs} - id")
    audiences = sketches.estimate_two_hop_audience(
        follows.union(second_hop_edges)
    ).collect()
    assert len(audiences) == 2 * n_hubs
    assert all(
        row.audience == pytest.approx(n_followers, rel=0.03) for row in audiences
    )
