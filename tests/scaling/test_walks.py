"""Tests that random walks do not reshuffle the edges at each step."""

from linkloom.operators.paths import random_walks
from linkloom.plans.sizing import overridden
from tests.traffic import traffic_of


def test_walk_step_does_not_shuffle_edges(spark, make_edges):
    edges = [(a, b) for a in range(100) for b in range(100) if a != b]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with overridden(spark, no_broadcast_conf), traffic_of(spark) as metrics:
        walks = random_walks(make_edges(edges)).collect()
    assert [len(row.walk) for row in walks] == [11] * 200
    assert metrics.shuffled_rows < 7 * len(edges)
