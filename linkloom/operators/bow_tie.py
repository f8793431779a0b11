"""Bow-tie decomposition of a link graph into its core, in, out and remaining zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, nvl, when

from linkloom.operators.components import (
    connected_components,
    strongly_connected_components,
)
from linkloom.operators.edges import (
    symmetrize_edges,
    deduplicate_edges,
    edge_endpoints,
    simple_edges,
)
from linkloom.operators.encoding import encode_vertex_ids
from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph, relabel_edges
from linkloom.plans.scratch import stage, stage_with_metrics
from linkloom.plans.skew import lookup

ZONES = ("core", "in", "out", "attached", "apart")


def bow_tie_decomposition(links: DataFrame) -> DataFrame:
    """Return ``(id, zone, zone_size)`` for every link endpoint. Ids may be of any type.

    The ``core`` is the largest strongly connected component, with ties broken by the smallest id.
    Of the other vertices, ``in`` can reach the core, ``out`` are reachable from it, ``attached``
    are only weakly connected to it, and ``apart`` are disconnected from it.
    """
    vertices, edges = encode_vertex_ids(deduplicate_edges(links))
    edges = stage(edges)
    components = stage(strongly_connected_components(edges))
    vertex_components = stage(
        vertices.join(components.withColumnRenamed("id", "number"), "number")
    )
    largest_component = vertex_components.orderBy(desc("component_size"), "id").first()
    core = lit(largest_component["component"] if largest_component else 0).cast("long")
    condensed_edges = stage(simple_edges(relabel_edges(edges, components, "component")))

    weakly_connected = _get_component_members(
        core, stage(connected_components(Graph.from_edges(condensed_edges)))
    )
    component_zones = weakly_connected.join(
        _label_by_reachability(core, condensed_edges), "id", "left"
    ).fillna("attached")
    zone = when(col("component") == core, "core").otherwise(nvl("zone", lit("apart")))
    labeled_vertices = lookup(
        vertex_components,
        stage(component_zones.toDF("component", "zone")),
        "component",
        "left",
    )
    vertex_zones, zone_sizes = stage_with_metrics(
        labeled_vertices.select("id", zone.alias("zone")),
        **{name: count_if(col("zone") == name) for name in ZONES},
    )
    zone_size = coalesce(
        *[when(col("zone") == name, n) for name, n in zone_sizes.items()]
    )
    return vertex_zones.withColumn("zone_size", zone_size.cast("long"))


def _get_component_members(vertex: Column, components: DataFrame) -> DataFrame:
    component_id = components.filter(col("id") == vertex).select("component").scalar()
    return components.filter(col("component") == component_id).select("id")


def _label_by_reachability(core: Column, edges: DataFrame) -> DataFrame:
    """Return ``(id, zone)`` for the vertices of a DAG that reach or are reachable from ``core``.

    After adding a back edge from every vertex to the core, the vertices reachable from the core
    form its strongly connected component, which is fast to compute regardless of path length. Even
    ids encode the original graph and odd ids the reversed graph, so one run covers both directions.
    """
    encoded_endpoints = [
        2 * endpoint + ((endpoint != core) & ~col("forward")).cast("long")
        for endpoint in map(col, ENDPOINT_COLUMNS)
    ]
    doubled_edges = (
        symmetrize_edges(edges, "forward")
        .select(encoded_endpoints)
        .toDF(*ENDPOINT_COLUMNS)
    )
    back_edges = edge_endpoints(doubled_edges).select("id", 2 * core)
    reachable = _get_component_members(
        2 * core, stage(strongly_connected_components(doubled_edges.union(back_edges)))
    )
    return reachable.selectExpr("id div 2 AS id", "IF(id % 2 = 0, 'out', 'in') AS zone")
