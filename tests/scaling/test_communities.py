"""Tests that a Louvain sweep shuffles each candidate move only once."""

import random

import pytest

from linkloom.operators.communities import louvain_communities
from linkloom.plans.sizing import HOT_KEY_ROWS, overridden
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_candidate_moves_and_edges_are_shuffled_once(spark, make_edges):
    rng = random.Random(0)
    edges = [(rng.randrange(500), rng.randrange(500)) for _ in range(10_000)]
    with traffic_of(spark) as metrics:
        result = louvain_communities(make_edges(edges), min_gain=1, max_sweeps=2)
        members = dict(result.members.collect())
    assert result.modularity == pytest.approx(brute.modularity(edges, members))
    assert metrics.shuffled_rows < 8.5 * len(edges)


def test_edges_are_not_joined_or_copied_before_sweeps(spark, make_edges):
    edges = [(n, (n + step) % 300) for n in range(300) for step in range(1, 21)]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with overridden(spark, no_broadcast_conf), traffic_of(spark) as metrics:
        result = louvain_communities(make_edges(edges), min_gain=1, max_sweeps=2)
        members = dict(result.members.collect())
    assert result.modularity == pytest.approx(brute.modularity(edges, members))
    assert metrics.written_rows < 2.5 * len(edges)
    assert metrics.shuffled_rows < 9.5 * len(edges)


def test_skew_handling_does_not_change_communities(spark, make_edges):
    edges_df = make_edges(
        [*brute.random_edges(5, 80, 200), *((0, n) for n in range(1, 70))]
    )
    expected = louvain_communities(edges_df, min_gain=1, max_sweeps=3).members.collect()
    with overridden(spark, {HOT_KEY_ROWS.key: 6}):
        assert_same_rows(
            louvain_communities(edges_df, min_gain=1, max_sweeps=3).members, expected
        )
