"""Triangle counting and related clustering metrics. Edge direction and duplicates are ignored.

Each undirected edge is oriented from its lower-degree endpoint to the other. With m edges, every
vertex, including hubs, then has out-degree at most sqrt(2m), so its adjacency list fits in a row.
Intersecting the adjacency lists of each edge's endpoints finds every triangle exactly once.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from linkloom.functions.numbers import seeded_uniform
from linkloom.operators.edges import undirected_degrees, to_undirected_edges
from linkloom.operators.graph import Graph, triplets
from linkloom.plans.scratch import stage, stage_with_count
from linkloom.plans.sizing import repartition_small_scan
from linkloom.plans.skew import lookup

FIRST_SAMPLE_TIES = 100_000
FEWEST_SAMPLED_HITS = 1_000
SAMPLE_GROWTH = 4


@dataclass(frozen=True)
class OrientedTies:
    """An undirected graph, oriented by degree for triangle enumeration.

    ``ties(src, dst, is_mutual, src_degree, dst_degree)`` holds the edges, with ``src < dst``.
    ``lists(low, above_low)`` holds each vertex's adjacency list of higher-degree neighbors.
    """

    ties: DataFrame
    n_ties: int
    degrees: DataFrame
    lists: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> "OrientedTies":
        """Deduplicate directed edges into undirected edges and orient them by degree."""
        is_mutual = F.min("forward") != F.max("forward")
        undirected_edges, n_edges = stage_with_count(
            to_undirected_edges(edges, is_mutual=is_mutual)
        )
        degrees = stage(undirected_degrees(undirected_edges))
        undirected_edges = triplets(Graph(degrees, undirected_edges))
        oriented_edges = undirected_edges.selectExpr(
            "IF(src_degree <= dst_degree, src, dst) AS low",
            "IF(src_degree <= dst_degree, dst, src) AS high",
        )
        adjacency_lists = stage(
            oriented_edges.groupBy("low").agg(collect_list("high").alias("above_low"))
        )
        return cls(undirected_edges, n_edges, degrees, adjacency_lists)

    def closed(self, keep: Column | None = None) -> DataFrame:
        """Return ``(low, high, apexes)``: the triangles based on each edge that matches ``keep``."""
        wedge_centers = repartition_small_scan(
            self.lists.filter(size("above_low") > 1), "low"
        )
        base_edges = wedge_centers.withColumn("high", explode("above_low"))
        if keep is not None:
            base_edges = base_edges.filter(keep)
        joined = lookup(
            base_edges, self.lists.toDF("high", "above_high"), "high", "left"
        )
        return joined.selectExpr(
            "low", "high", "array_intersect(above_low, above_high) AS apexes"
        )

    def triangles(self) -> DataFrame:
        """Return one row ``(low, high, apex)`` per triangle."""
        # With a plain explode, Spark would infer a filter that recomputes each intersection.
        exploded = self.closed().select(
            "low", "high", explode_outer("apexes").alias("apex")
        )
        return exploded.filter("apex IS NOT NULL")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, triangles, clustering)`` for every vertex with a neighbor."""
    graph = OrientedTies.of(edges)
    triangle_vertices = graph.triangles().select(
        explode(array("low", "high", "apex")).alias("id")
    )
    counts = triangle_vertices.groupBy("id").agg(count("*").alias("triangles"))
    degree = col("degree")
    clustering = when(
        degree > 1, 2.0 * col("triangles") / degree / (degree - 1)
    ).otherwise(0.0)
    return (
        graph.degrees.join(counts, "id", "left")
        .fillna(0)
        .withColumn("clustering", clustering)
    )


def edge_neighbor_overlap(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, n_common, overlap, is_mutual)`` for each undirected edge.

    ``overlap`` is the Jaccard index of the endpoints' neighbor sets.
    """
    graph = OrientedTies.of(edges)
    triangle_edges = [
        struct(least(a, b).alias("src"), greatest(a, b).alias("dst"))
        for a, b in (("low", "high"), ("low", "apex"), ("high", "apex"))
    ]
    counts = (
        graph.triangles()
        .select(inline(array(*triangle_edges)))
        .groupBy("src", "dst")
        .count()
    )
    n_common = coalesce("count", lit(0))
    overlap = n_common / (col("src_degree") + col("dst_degree") - n_common)
    return graph.ties.join(counts, ["src", "dst"], "left").select(
        "src", "dst", n_common.alias("n_common"), overlap.alias("overlap"), "is_mutual"
    )


def estimate_triangle_total(
    edges: DataFrame, standard_error: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return one row ``(n_wedges, n_triangles, transitivity)``; the wedge count is exact.

    Triangles are estimated by intersecting adjacency lists for a sample of the edges. The sample
    grows, up to the full edge set, until its estimated relative standard error meets the target.
    """
    graph = OrientedTies.of(edges)
    sample_rate = min(1.0, FIRST_SAMPLE_TIES / max(graph.n_ties, 1))
    triangles_per_edge = array_size("apexes").cast("double")
    while True:
        sample = graph.closed(seeded_uniform(seed, "low", "high") < sample_rate).select(
            triangles_per_edge.alias("found")
        )
        total, sum_squares = (
            sample.agg(F.sum("found"), F.sum(F.pow("found", 2))).fillna(0.0).first()
        )
        meets_error_target = (
            math.sqrt((1 - sample_rate) * sum_squares) <= standard_error * total
        )
        if sample_rate == 1.0 or (meets_error_target and total >= FEWEST_SAMPLED_HITS):
            break
        sample_rate = min(1.0, sample_rate * SAMPLE_GROWTH)
    n_triangles = lit(round(total / sample_rate)).cast("long")
    n_wedges = coalesce(F.sum(expr("degree * (degree - 1) div 2")), lit(0))
    return graph.degrees.agg(
        n_wedges.alias("n_wedges"),
        n_triangles.alias("n_triangles"),
        try_divide(3 * n_triangles, n_wedges).alias("transitivity"),
    )
