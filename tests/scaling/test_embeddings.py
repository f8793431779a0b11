"""Tests that embeddings pre-aggregate co-located neighbors and are partitioning-independent."""

import numpy as np

from linkloom.learning.embeddings import compute_vertex_embeddings
from linkloom.plans.sizing import VERTEX_GROUPING_EDGE_THRESHOLD, overridden
from tests import brute
from tests.traffic import traffic_of


def test_clique_vectors_are_summed_in_one_task(spark):
    vertices_df = spark.range(18_000, numPartitions=2).toDF("src")
    edges_df = vertices_df.selectExpr(
        "src", "explode(sequence(src - src % 18, src)) AS dst"
    )
    with overridden(spark, {VERTEX_GROUPING_EDGE_THRESHOLD.key: 0}), traffic_of(
        spark
    ) as metrics:
        assert compute_vertex_embeddings(edges_df).count() == 18_000
    assert metrics.shuffled_bytes < 4 * 18_000 * 32 * 8


def test_skew_handling_does_not_change_embeddings(make_edges, request):
    edges_df = make_edges(brute.random_edges(1, 60, 300))
    expected = dict(compute_vertex_embeddings(edges_df, smoothings=2).collect())
    request.getfixturevalue("crowded")
    actual = compute_vertex_embeddings(edges_df, smoothings=2).collect()
    assert len(actual) == len(expected)
    assert all(
        np.allclose(vector, expected[vertex], atol=1e-6) for vertex, vector in actual
    )
