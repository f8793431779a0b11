"""Operators on an edge table ``(src, dst, ...)`` with non-null endpoints."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
)

from linkloom.plans.ordering import (
    with_global_row_number,
    collect_sorted_pages,
    collect_sorted_sets,
)
from linkloom.plans.sizing import MERGE_EDGES_PER_TASK, choose_num_partitions
from linkloom.plans.skew import SHARD, HotKeys


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of every source and destination."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def deduplicate_edges(edges: DataFrame, **aggs: Column) -> DataFrame:
    """Return one row per ``(src, dst)`` pair, aggregating parallel edges with ``aggs``."""
    if not aggs:
        return edges.select("src", "dst").distinct()
    return edges.groupBy("src", "dst").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )


def repartition_by_pair(edges: DataFrame) -> DataFrame:
    """Repartition edges so that :func:`deduplicate_edges` can aggregate each partition in memory.

    With few duplicates, map-side aggregation saves nothing, and large tasks spill every edge on
    both sides of the shuffle. The edges are counted and sampled first. Hot pairs are salted across
    partitions, in which case deduplication needs a shuffle of its own.
    """
    spark, keys = edges.sparkSession, ["src", "dst"]
    n_rows = edges.count()
    rows_per_task = MERGE_EDGES_PER_TASK.of(spark)
    if n_rows <= rows_per_task:
        return edges
    n_partitions = max(
        choose_num_partitions(spark, n_rows), math.ceil(n_rows / rows_per_task)
    )
    if hot_keys := HotKeys.find(edges, keys, n_rows=n_rows):
        return hot_keys.split(edges).repartition(n_partitions, *keys, SHARD).drop(SHARD)
    return edges.repartition(n_partitions, *keys)


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, excluding self-loops."""
    return deduplicate_edges(edges.filter(col("src") != col("dst")))


def to_undirected_edges(edges: DataFrame, **aggs: Column) -> DataFrame:
    """Return one row with ``src < dst`` per pair of adjacent vertices, excluding self-loops.

    ``aggs`` may reference the column ``forward``, true for input edges that had ``src < dst``.
    """
    src, dst = col("src"), col("dst")
    canonical_cols = {
        "forward": src < dst,
        "src": least(src, dst),
        "dst": greatest(src, dst),
    }
    return deduplicate_edges(
        edges.filter(src != dst).withColumns(canonical_cols), **aggs
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and destination of every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame, flag_col: str | None = None) -> DataFrame:
    """Return every edge and its reverse in one scan, optionally marking originals in ``flag_col``."""
    stack_expr = "stack(2, src, dst, true, dst, src, false) AS (src, dst, _original)"
    df = edges.selectExpr(stack_expr, "* EXCEPT (src, dst)")
    return (
        df.withColumnRenamed("_original", flag_col)
        if flag_col
        else df.drop("_original")
    )


def with_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop to each vertex, with ``stay`` set to true and the other columns null.

    The self-loop carries the vertex's own state into the next aggregation, so each iteration reads
    the state once and the query plan grows linearly.
    """
    loops = vertices.select(col("id").alias("src"), col("id").alias("dst"))
    return edges.withColumn("stay", lit(False)).unionByName(
        loops.withColumn("stay", lit(True)), allowMissingColumns=True
    )


def directed_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, out_degree, in_degree)`` for every endpoint, using a single shuffle."""
    is_outgoing = col("leaving")
    return (
        symmetrize_edges(edges.select("src", "dst"), "leaving")
        .groupBy(col("src").alias("id"))
        .agg(
            count_if(is_outgoing).alias("out_degree"),
            count_if(~is_outgoing).alias("in_degree"),
        )
    )


def undirected_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree)`` for every endpoint in the output of :func:`to_undirected_edges`."""
    endpoints = edges.select(explode(array("src", "dst")).alias("id"))
    return endpoints.groupBy("id").agg(count("*").alias("degree"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``(src, neighbors, out_degree)`` with the distinct destinations in ascending order."""
    adjacency = collect_sorted_sets(edges, "src", "dst", "neighbors")
    return adjacency.withColumn("out_degree", size("neighbors").cast("long"))


def paginate_adjacency_lists(edges: DataFrame, page_size: int) -> DataFrame:
    """Return ``(src, page, neighbors)`` with at most ``page_size`` neighbours per row."""
    return collect_sorted_pages(edges, "src", "dst", "neighbors", page_size)


def build_id_dictionary(edges: DataFrame) -> DataFrame:
    """Return ``(id, number)``, numbering endpoints consecutively from 0 in ascending id order."""
    return with_global_row_number(edge_endpoints(edges), ["id"], "number")
