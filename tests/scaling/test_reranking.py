"""Tests that ranking before and after a change feed shuffles arrays, not one row per message."""

from datetime import datetime

from linkloom.jobs.ranking import rerank_after_changes
from linkloom.sources import schemas
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_iteration_avoids_per_vertex_shuffle(spark, make_edges, tmp_path):
    edges = [(n, (n + 1) % 2000) for n in range(-1, 2000)]
    timestamp = datetime(2026, 1, 1)
    changes = [
        (1, -1, 0, "remove", timestamp, timestamp),
        (2, 5, 7000, "add", timestamp, timestamp),
    ]
    changes_df = spark.createDataFrame(changes, schemas.EDGE_CHANGES_SCHEMA)
    with traffic_of(spark) as metrics:
        rows = rerank_after_changes(
            make_edges(edges), changes_df, str(tmp_path)
        ).collect()
    old_ranks = brute.reference_pagerank(edges)
    new_ranks = brute.reference_pagerank([*edges[1:], (5, 7000)])
    assert_same_rows(
        rows, [(n, old_ranks.get(n), new_ranks.get(n)) for n in old_ranks | new_ranks]
    )
    assert metrics.shuffled_rows < 15 * len(edges)


def test_edges_shared_by_both_graphs_are_written_once(spark, make_edges, tmp_path):
    edges = [(99, 98), *((n // 70, n % 70) for n in range(4900))]
    timestamp = datetime(2026, 1, 1)
    changes = [(1, 99, 98, "remove"), (2, 500, 501, "remove"), (3, 600, 5, "add")]
    changes_df = spark.createDataFrame(
        [(*row, timestamp, timestamp) for row in changes], schemas.EDGE_CHANGES_SCHEMA
    )
    with traffic_of(spark) as metrics:
        rows = rerank_after_changes(
            make_edges(edges), changes_df, str(tmp_path)
        ).collect()
    old_ranks = brute.reference_pagerank(edges)
    new_ranks = brute.reference_pagerank([*edges[1:], (600, 5)])
    assert_same_rows(
        rows, [(n, old_ranks.get(n), new_ranks.get(n)) for n in old_ranks | new_ranks]
    )
    assert metrics.written_rows < 1.5 * len(edges)
