"""Check PageRank variants against hand-computed values, invariants and brute-force references."""

import re

import pytest

from linkloom.operators import rank_variants
from linkloom.operators.graph import build_property_graph
from linkloom.operators.pagerank import (
    count_parallel_edges,
    graph_update_rule,
    pagerank_edges,
    pagerank_graph,
    pagerank_links,
    rank_loop,
)
from linkloom.plans import lanes
from linkloom.plans.sizing import ENCODE_IDS_BYTES, overridden
from linkloom.queries import ranking
from linkloom.sources.tables import Tables
from tests import brute
from tests.compare import assert_matches_sql, assert_same_rows

# Includes a duplicate edge, a source with no in-edges, a sink and a self-loop.
MIXED_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 5), (4, 3), (6, 6)]
CHAIN_EDGES = [(1, 2), (2, 3)]
CYCLE_EDGES = [(1, 2), (2, 3), (3, 1)]
UNKNOWN_SOURCE_EDGES = [(-1, 1), (2, 1)]


@pytest.mark.parametrize(
    "edges, iterations, expected",
    [
        (MIXED_EDGES, 0, {1: 1, 2: 1, 3: 1, 4: 1, 6: 1}),
        (MIXED_EDGES, 1, {1: 0.575, 2: 0.575, 3: 2.275, 5: 0.575, 6: 1}),
        (
            MIXED_EDGES,
            20,
            {1: 0.402549368, 2: 0.321118034, 3: 0.594113997, 5: 0.402549368, 6: 1},
        ),
        (CHAIN_EDGES, 2, {3: 1}),
        (CHAIN_EDGES, 3, {}),
        (CYCLE_EDGES, 5, {1: 1, 2: 1, 3: 1}),
        (UNKNOWN_SOURCE_EDGES, 1, {1: 1.85}),
        ([], 2, {}),
    ],
)
def test_link_variant(make_edges, edges, iterations, expected):
    ranks = pagerank_links(make_edges(edges), iterations)
    assert dict(ranks.collect()) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "edges, iterations, reset, expected",
    [
        (MIXED_EDGES, 0, 0.15, [0] * 6),
        (MIXED_EDGES, 2, 0.15, [0.21375, 0.235, 0.32, 0, 0.21375, 0.2775]),
        (MIXED_EDGES, 2, 0.5, [0.625, 2 / 3, 5 / 6, 0, 0.625, 0.75]),
        (
            MIXED_EDGES,
            20,
            0.15,
            [0.396927803, 0.374898813, 0.581079585, 0, 0.396927803, 0.961240469],
        ),
        (CHAIN_EDGES, 3, 0.15, [0, 0.15, 0.2775]),
        (CYCLE_EDGES, 5, 0.15, [1 - 0.85**5] * 3),
        (UNKNOWN_SOURCE_EDGES, 1, 0.15, [0.15, 0.2775, 0]),
    ],
)
def test_multigraph_variant(make_edges, edges, iterations, reset, expected):
    ranks = sorted(pagerank_edges(make_edges(edges), iterations, reset).collect())
    assert [rank for _, rank in ranks] == pytest.approx(expected, abs=1e-9)


def test_pagerank_graph_keeps_isolated_vertices_and_supports_string_ids(spark):
    vertices = spark.createDataFrame([("lone",)], "id string")
    edges = spark.createDataFrame([("a", "b"), ("a", "b")], "src string, dst string")
    ranked_graph = pagerank_graph(build_property_graph(vertices, edges), iterations=2)
    assert_same_rows(
        ranked_graph.vertices.select("id", "rank"),
        [("a", 0.0), ("b", 0.15), ("lone", 0.0)],
    )
    assert_same_rows(ranked_graph.edges, [("a", "b", 0.5)] * 2)


def test_hub_sharding_preserves_ranks(make_edges, crowded):
    edges = brute.random_edges(1, 60, 400)
    assert_same_rows(
        pagerank_edges(make_edges(edges), 12),
        brute.reference_pagerank(edges, 12).items(),
    )


def test_encoding_urls_as_numeric_ids_preserves_scores(spark, tiny_dir):
    with overridden(spark, {ENCODE_IDS_BYTES.key: 0}):
        ranks = ranking.pagerank_links(spark, tiny_dir)
        scores = ranking.hub_authority_scores(spark, tiny_dir)
    assert_matches_sql(ranks, ranking.PAGERANK_LINKS_SQL, tiny_dir)
    assert_matches_sql(scores, ranking.HUB_AUTHORITY_SCORES_SQL, tiny_dir)


def test_rank_loop_continues_after_cache_and_input_loss(spark, make_edges, tmp_path):
    make_edges(MIXED_EDGES).write.parquet(str(tmp_path / "edges"))
    edges = count_parallel_edges(spark.read.parquet(str(tmp_path / "edges")))
    with rank_loop(edges, {"rank": graph_update_rule()}) as loop:
        intermediate_state = loop.advance(11)
        spark.catalog.clearCache()
        (tmp_path / "edges").rename(tmp_path / "elsewhere")
        ranks = loop.finish(loop.advance(2, intermediate_state)).collect()
    assert_same_rows(ranks, brute.reference_pagerank(MIXED_EDGES, 13).items())


def test_invalid_reset_probability_raises(make_edges):
    with pytest.raises(ValueError, match="reset probability"):
        pagerank_edges(make_edges(CHAIN_EDGES), reset_prob=1.5)


def test_converged_ranks_are_within_tolerance(spark, tiny_dir):
    edges = Tables(spark, tiny_dir).follows().select("src", "dst").collect()
    ranks = dict(ranking.pagerank_converged(spark, tiny_dir).collect())
    assert ranks == pytest.approx(brute.solve_exact_pagerank(edges), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1)


def test_raises_when_not_converged_within_max_iterations(make_edges):
    with pytest.raises(rank_variants.NotConvergedError):
        rank_variants.pagerank_until_converged(
            make_edges(MIXED_EDGES), tolerance=1e-12, max_iterations=20
        )


def test_convergence_trace_is_zero_for_empty_graph(make_edges):
    trace = rank_variants.trace_convergence(make_edges([]), 2)
    assert_same_rows(trace, [(1, 0.0, 0.0, 0.0), (2, 0.0, 0.0, 0.0)])


def test_personalized_pagerank_handles_multiple_landmark_batches(
    spark, make_edges, monkeypatch
):
    monkeypatch.setattr(lanes, "LANES", 2)
    landmarks = spark.createDataFrame([(1,), (3,), (9,)], "id long")
    ranks = rank_variants.personalized_pagerank(
        make_edges(CHAIN_EDGES), landmarks, iterations=1
    )
    assert_same_rows(ranks, [(1, 1, 0.15), (1, 2, 0.85), (3, 3, 0.15), (9, 9, 0.15)])
    assert_same_rows(
        rank_variants.personalized_pagerank(
            make_edges(CHAIN_EDGES), landmarks.limit(0), 1
        ),
        [],
    )


def test_rank_report_round_trips(spark, tiny_dir):
    tables = Tables(spark, tiny_dir)
    expected = {row.id: 0.0 for row in tables.accounts().collect()}
    expected |= brute.reference_pagerank(
        tables.follows().select("src", "dst").collect()
    )
    lines = [row.value for row in ranking.rank_report(spark, tiny_dir).collect()]
    matches = [re.fullmatch(r"(-?\d+) has rank: (\S+)\.", line) for line in lines]
    assert_same_rows(
        [(int(match[1]), float(match[2])) for match in matches], expected.items()
    )
