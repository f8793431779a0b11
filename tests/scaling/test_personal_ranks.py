"""Tests that personalized PageRank shuffles arrays between blocks, not one row per message."""

from linkloom.operators import rank_variants
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_iteration_avoids_per_vertex_shuffle(spark, make_edges):
    ring_df = make_edges((n, (n + 1) % 5000) for n in range(5000))
    landmarks_df = spark.createDataFrame([(0,), (100,), (-7,)], "id long")
    with traffic_of(spark) as metrics:
        rows = rank_variants.personalized_pagerank(ring_df, landmarks_df).collect()
    ranks_by_hops = [0.85**hops * (0.15 if hops < 20 else 1) for hops in range(21)]
    expected = [
        (n, n + hops, rank) for n in (0, 100) for hops, rank in enumerate(ranks_by_hops)
    ]
    assert_same_rows(rows, [*expected, (-7, -7, 0.15)])
    assert metrics.shuffled_rows < 5 * 5000
