"""The property graph and its vertex, edge and triplet operators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    when,
)

from linkloom.operators.edges import edge_endpoints, directed_degrees
from linkloom.plans.skew import lookup

ENDPOINT_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class Graph:
    """A directed multigraph of ``vertices(id, ...)`` (unique ids) and ``edges(src, dst, ...)``."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph whose vertices are the endpoints of ``edges``."""
        return cls(edge_endpoints(edges), edges)


def build_property_graph(
    vertices: DataFrame, edges: DataFrame, defaults: Mapping[str, Any] | None = None
) -> Graph:
    """Build a graph in which every edge endpoint has a vertex row.

    Endpoints missing from ``vertices`` are added with the ``defaults`` (null where none is given)
    and with ``is_default`` set. Isolated vertices are kept. A duplicate id in ``vertices`` fails
    the job that reads the graph, since joins would duplicate every edge incident to that vertex.
    """
    defaults = defaults or {}
    attributes = [first(name).alias(name) for name in vertices.columns if name != "id"]
    duplicate_error = concat(lit("repeated vertex id "), col("id").cast("string"))
    validated = (
        vertices.groupBy("id")
        .agg(*attributes, count("*").alias("_n_rows"))
        .filter(assert_true(col("_n_rows") == 1, duplicate_error).isNull())
        .drop("_n_rows")
        .withColumn("is_default", lit(False))
    )
    is_missing = col("is_default").isNull()
    filled = {
        name: when(is_missing, v).otherwise(col(name)) for name, v in defaults.items()
    }
    all_vertices = validated.join(edge_endpoints(edges), "id", "full")
    return Graph(all_vertices.withColumns({**filled, "is_default": is_missing}), edges)


def map_vertices(graph: Graph, **columns: Column) -> Graph:
    """Add or recompute vertex attributes."""
    return replace(graph, vertices=graph.vertices.withColumns(columns))


def filter_vertices(graph: Graph, condition: Column) -> DataFrame:
    """Return the vertices that satisfy ``condition``. To filter a graph, use :func:`subgraph`."""
    return graph.vertices.filter(condition)


def outer_join_vertices(
    graph: Graph, attributes: DataFrame, defaults: Mapping[str, Any] | None = None
) -> Graph:
    """Left join ``attributes(id, ...)`` onto the vertices, filling nulls from ``defaults``."""
    filled = {
        name: coalesce(name, lit(value)) for name, value in (defaults or {}).items()
    }
    return replace(
        graph,
        vertices=graph.vertices.join(attributes, "id", "left").withColumns(filled),
    )


def join_vertices(graph: Graph, updates: DataFrame, **columns: Column) -> Graph:
    """Update the attributes of vertices matched in ``updates``, leaving the others unchanged.

    ``updates`` must have one row per id, and its column names must not collide with the vertex
    attributes. The expressions may reference columns from both sides.
    """
    matched = col("_matched").isNotNull()
    updated = {
        name: when(matched, new).otherwise(col(name)) for name, new in columns.items()
    }
    joined = graph.vertices.join(
        updates.withColumn("_matched", lit(True)), "id", "left"
    )
    return replace(
        graph, vertices=joined.withColumns(updated).select(graph.vertices.columns)
    )


def triplets(
    graph: Graph, endpoints: Sequence[str] = ENDPOINT_COLUMNS, how: str = "left"
) -> DataFrame:
    """Join each edge to the attributes of its ``endpoints``, as ``src_<name>`` and ``dst_<name>``.

    An endpoint with no matching vertex gets null attributes; with ``how="inner"`` its edge is
    dropped instead. Requesting only one endpoint saves a join.
    """
    attributes = [name for name in graph.vertices.columns if name != "id"]
    joined = graph.edges
    output_cols = list(graph.edges.columns)
    for endpoint in endpoints:
        prefixed = [f"{endpoint}_{name}" for name in attributes]
        endpoint_attrs = graph.vertices.select("id", *attributes).toDF(
            endpoint, *prefixed
        )
        joined = lookup(joined, endpoint_attrs, endpoint, how, like=graph.edges)
        output_cols += prefixed
    return joined.select(output_cols)


def map_triplets(
    graph: Graph, endpoints: Sequence[str] = ENDPOINT_COLUMNS, **columns: Column
) -> Graph:
    """Add or recompute edge attributes from the columns of :func:`triplets`."""
    edge_cols = list(dict.fromkeys([*graph.edges.columns, *columns]))
    return replace(
        graph, edges=triplets(graph, endpoints).withColumns(columns).select(edge_cols)
    )


def relabel_edges(edges: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Replace both endpoints of every edge with their ``label_col`` from ``labels(id, ...)``."""
    graph = Graph(labels.select("id", label_col), edges)
    return map_triplets(
        graph, src=col(f"src_{label_col}"), dst=col(f"dst_{label_col}")
    ).edges


def filter_triplets(graph: Graph, condition: Column) -> DataFrame:
    """Return the triplets that satisfy ``condition``."""
    return triplets(graph).filter(condition)


def subgraph(graph: Graph, vertex_condition: Column, edge_condition: Column) -> Graph:
    """Filter the vertices and edges by their conditions and drop any dangling edges."""
    vertices = filter_vertices(graph, vertex_condition)
    candidates = Graph(vertices.select("id"), graph.edges.filter(edge_condition))
    return Graph(vertices, triplets(candidates, how="inner"))


def aggregate_messages(
    graph: Graph,
    message: Column,
    endpoints: Sequence[str] = ("src",),
    **aggregations: Column,
) -> DataFrame:
    """Send ``message`` along every edge and aggregate the messages by destination.

    ``message`` is an expression over the triplet; null messages are dropped. Each of
    ``aggregations`` is an aggregate over the ``message`` column. Vertices that receive no
    messages are omitted.
    """
    return (
        triplets(graph, endpoints)
        .select(col("dst").alias("id"), message.alias("message"))
        .filter(col("message").isNotNull())
        .groupBy("id")
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregations.items()])
    )


def aggregate_neighbor_attribute(graph: Graph, attribute: str) -> DataFrame:
    """Return ``(id, n_neighbors, total)``: each vertex's in-neighbour count and attribute sum."""
    message = col(f"src_{attribute}")
    return aggregate_messages(
        graph, message, n_neighbors=count("*"), total=F.sum("message")
    )


def out_degrees(graph: Graph) -> DataFrame:
    """Return ``(id, out_degree)``, counting parallel edges. Sinks are omitted."""
    return graph.edges.groupBy(col("src").alias("id")).agg(
        count("*").alias("out_degree")
    )


def vertex_degrees(graph: Graph) -> DataFrame:
    """Return ``(id, out_degree, in_degree)`` for every vertex and endpoint, defaulting to 0."""
    return (
        graph.vertices.select("id")
        .join(directed_degrees(graph.edges), "id", "full")
        .fillna(0)
    )


def with_transition_weights(graph: Graph) -> Graph:
    """Set each edge's ``weight`` to the reciprocal of its source's out-degree."""
    degree_graph = Graph(out_degrees(graph), graph.edges)
    weighted = map_triplets(degree_graph, ["src"], weight=1.0 / col("src_out_degree"))
    return replace(graph, edges=weighted.edges)
