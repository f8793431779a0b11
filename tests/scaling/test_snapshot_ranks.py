"""Tests that per-period PageRank shuffles arrays between blocks, not one row per message."""

import pytest
from pyspark.sql.functions import col

from linkloom.operators import rank_variants
from linkloom.plans.sizing import VERTEX_GROUPING_EDGE_THRESHOLD, overridden
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_iteration_avoids_per_vertex_shuffle(spark, make_edges):
    edges = [(n, (3 * n + 1) % 2000) for n in range(-1, 2000)]
    with traffic_of(spark) as metrics:
        rows = rank_variants.pagerank_by_period(
            make_edges(edges), col("dst") % 3
        ).collect()
    snapshots = [
        brute.reference_pagerank([e for e in edges if e[1] % 3 <= period])
        for period in range(3)
    ]
    expected = [(n, *row) for n, ranks in enumerate(snapshots) for row in ranks.items()]
    assert_same_rows(rows, expected)
    assert metrics.shuffled_rows < 12 * len(edges)


def test_vertex_grouping_avoids_per_edge_shuffle(spark, make_edges):
    edges = [(n, n // 10 * 10 + k) for n in range(500) for k in range(10)] + [
        (-1, 3),
        (7, 902),
    ]
    large_graph_conf = {
        VERTEX_GROUPING_EDGE_THRESHOLD.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, large_graph_conf), traffic_of(spark) as metrics:
        rows = rank_variants.pagerank_by_period(
            make_edges(edges), col("dst") % 3
        ).collect()
    snapshots = [
        brute.reference_pagerank([e for e in edges if e[1] % 3 <= period])
        for period in range(3)
    ]
    expected = [(n, *row) for n, ranks in enumerate(snapshots) for row in ranks.items()]
    assert_same_rows(rows, expected)
    assert metrics.shuffled_rows < 1.5 * len(edges)


@pytest.mark.parametrize(("iterations", "receiver"), [(0, 0.0), (1, 0.15)])
def test_snapshot_contains_only_endpoints_of_its_edges(spark, iterations, receiver):
    dated_edges = [(1, 2, 10), (3, 4, 20), (3, 4, 20), (5, 6, None), (None, 7, 30)]
    edges_df = spark.createDataFrame(dated_edges, "src long, dst long, day int")
    ranks_df = rank_variants.pagerank_by_period(edges_df, col("day"), iterations)
    snapshot_vertices = [(10, 1), (10, 2), (20, 1), (20, 2), (20, 3), (20, 4)]
    assert_same_rows(
        ranks_df, [(day, n, 0.0 if n % 2 else receiver) for day, n in snapshot_vertices]
    )
