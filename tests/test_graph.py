"""Test property graph operators with a duplicate edge, a self-loop and a missing vertex."""

import pytest
from pyspark.sql.functions import col, lit

from linkloom.operators import graph as ops
from linkloom.operators import profiles
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def graph(spark, make_edges):
    vertices = spark.createDataFrame(
        [(1, 10), (3, None), (4, 40)], "id long, size long"
    )
    return ops.Graph(vertices, make_edges([(1, 2), (1, 2), (1, 1), (3, 1)]))


def test_missing_vertices_get_defaults_and_existing_nulls_are_preserved(graph):
    property_graph = ops.build_property_graph(graph.vertices, graph.edges, {"size": 0})
    expected = [(1, 10, False), (2, 0, True), (3, None, False), (4, 40, False)]
    assert_same_rows(property_graph.vertices, expected)


def test_duplicate_vertex_id_raises(graph):
    property_graph = ops.build_property_graph(
        graph.vertices.union(graph.vertices.filter("id = 3")), graph.edges
    )
    with pytest.raises(Exception, match="repeated vertex id 3"):
        ops.triplets(property_graph).collect()


def test_join_vertices_preserves_unmatched_vertices_and_ignores_unknown_ids(
    spark, graph
):
    updates = spark.createDataFrame([(1, 5), (4, None), (9, 9)], "id long, extra long")
    updated = ops.join_vertices(graph, updates, size=col("size") + col("extra"))
    assert_same_rows(updated.vertices, [(1, 15), (3, None), (4, None)])


def test_triplets_preserve_all_edges(graph):
    expected = [(1, 2, 10, None), (1, 2, 10, None), (1, 1, 10, 10), (3, 1, None, 10)]
    assert_same_rows(ops.triplets(graph), expected)


def test_neighbor_aggregation_skips_null_messages(graph):
    assert_same_rows(
        ops.aggregate_neighbor_attribute(graph, "size"), [(1, 1, 10), (2, 2, 20)]
    )


def test_subgraph_keeps_isolated_vertices_and_drops_dangling_edges(graph):
    subgraph = ops.subgraph(graph, col("size") > 0, lit(True))
    assert_same_rows(subgraph.vertices, [(1, 10), (4, 40)])
    assert_same_rows(subgraph.edges, [(1, 1)])


def test_degrees(graph):
    assert_same_rows(ops.out_degrees(graph), [(1, 3), (3, 1)])
    assert_same_rows(
        ops.vertex_degrees(graph), [(1, 3, 2), (2, 0, 2), (3, 1, 0), (4, 0, 0)]
    )


def test_graph_summary(graph, make_edges):
    assert_same_rows(profiles.graph_summary(graph.edges), [(3, 4, 3, 1, 0, 1, 1, 3, 2)])
    assert_same_rows(profiles.graph_summary(make_edges([])), [(0,) * 9])
