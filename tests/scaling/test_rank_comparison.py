"""Tests that running both PageRank variants together matches separate runs with less shuffling."""

import pytest
from pyspark.sql.functions import spark_partition_id

from linkloom.operators import rank_variants
from linkloom.operators.edges import repartition_by_pair
from linkloom.operators.pagerank import pagerank_links
from linkloom.plans.sizing import (
    BLOCK_EDGES,
    VERTEX_GROUPING_EDGE_THRESHOLD,
    HOT_KEY_ROWS,
    MERGE_EDGES_PER_TASK,
    overridden,
)
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_iteration_avoids_per_vertex_shuffle(spark, make_edges, request):
    edges = [*[(n, n + 1) for n in range(2000)], *brute.random_edges(2, 40, 300)]
    edges += [(-1, n) for n in range(30)]
    link_ranks = dict(pagerank_links(make_edges(edges)).collect())
    request.getfixturevalue("crowded")
    with traffic_of(spark) as metrics:
        rows = rank_variants.compare_pagerank_variants(make_edges(edges)).collect()
    expected = [
        (n, rank, link_ranks.get(n))
        for n, rank in brute.reference_pagerank(edges).items()
    ]
    assert_same_rows(rows, expected)
    assert metrics.shuffled_rows < 12 * len(edges)


@pytest.mark.parametrize(("id_type", "as_id"), [("long", int), ("string", str)])
def test_partitioning_hubs_and_groups_avoids_per_edge_shuffle(
    spark, make_edges, id_type, as_id
):
    edges = [(n, n // 6 * 6 + k) for n in range(600) for k in (0, 1, 2, 3, 4, 4)]
    edges += [edge for n in range(300) for edge in ((-1, n), (2 * n, 9000))]
    link_ranks = dict(pagerank_links(make_edges(edges)).collect())
    edges_df = make_edges(edges).selectExpr(
        *(f"CAST({c} AS {id_type}) {c}" for c in ("src", "dst"))
    )
    large_graph_conf = {
        VERTEX_GROUPING_EDGE_THRESHOLD.key: 0,
        BLOCK_EDGES.key: 1000,
        HOT_KEY_ROWS.key: 100,
    }
    large_graph_conf["spark.sql.autoBroadcastJoinThreshold"] = -1
    with overridden(spark, large_graph_conf), traffic_of(spark) as metrics:
        rows = rank_variants.compare_pagerank_variants(edges_df).collect()
    expected = [
        (as_id(n), rank, link_ranks.get(n))
        for n, rank in brute.reference_pagerank(edges).items()
    ]
    assert_same_rows(rows, expected)
    assert metrics.shuffled_rows < 2 * len(edges)


def test_edges_exceeding_task_memory_are_merged_without_spilling(spark, make_edges):
    edges = [(n % 100, n // 100) for n in range(9000) if n % 7] + [
        (3, 4),
        (3, 4),
        (-1, 5),
    ]
    link_ranks = dict(pagerank_links(make_edges(edges), 3).collect())
    # Simulate hash aggregation running out of memory after 1,500 rows.
    low_memory_conf = {
        "spark.sql.TungstenAggregate.testFallbackStartsAt": "1, 1500",
        MERGE_EDGES_PER_TASK.key: 1000,
    }
    with overridden(spark, low_memory_conf), traffic_of(spark) as metrics:
        rows = rank_variants.compare_pagerank_variants(make_edges(edges), 3).collect()
    ranks = brute.reference_pagerank(edges, iterations=3)
    assert_same_rows(rows, [(n, rank, link_ranks.get(n)) for n, rank in ranks.items()])
    assert metrics.spilled_bytes == 0


def test_vertex_grouping_has_bounded_io_per_edge(spark):
    endpoint_exprs = "pmod(hash(id), 10000L) AS src", "pmod(hash(id, 1), 10000L) AS dst"
    edges_df = spark.range(0, 80_000, 1, 2).selectExpr(*endpoint_exprs)
    with overridden(spark, {VERTEX_GROUPING_EDGE_THRESHOLD.key: 0}), traffic_of(
        spark
    ) as metrics:
        assert rank_variants.compare_pagerank_variants(edges_df, 1).count() == 10_000
    assert metrics.shuffled_bytes + metrics.written_bytes < 45 * 80_000


def test_hot_edge_duplicates_are_split_across_partitions_and_all_counted(
    spark, make_edges
):
    edges = [(1, 2)] * 3000 + brute.random_edges(4, 40, 300)
    link_ranks = dict(pagerank_links(make_edges(edges), 3).collect())
    edges_df = make_edges(edges).repartition(12)
    with overridden(spark, {MERGE_EDGES_PER_TASK.key: 300, HOT_KEY_ROWS.key: 200}):
        partition_sizes = (
            repartition_by_pair(edges_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        rows = rank_variants.compare_pagerank_variants(edges_df, 3).collect()
    assert max(size for _, size in partition_sizes) < len(edges) / 2
    ranks = brute.reference_pagerank(edges, iterations=3)
    assert_same_rows(rows, [(n, rank, link_ranks.get(n)) for n, rank in ranks.items()])
