"""Edge list profiling: input data quality, size and degree statistics, and growth over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    trunc,
    when,
)

from linkloom.functions.utc import utc_day
from linkloom.operators.edges import (
    symmetrize_edges,
    deduplicate_edges,
    directed_degrees,
)


def edge_list_audit(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's line counts by category and its first malformed line number."""
    is_edge = col("src").isNotNull() & col("dst").isNotNull()
    is_malformed = col("malformed")
    return parsed_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(is_edge).alias("n_edges"),
        count_if(~is_edge & ~is_malformed).alias("n_skipped"),
        count_if(is_malformed).alias("n_malformed"),
        count_if(col("src") == col("dst")).alias("n_self_loops"),
        F.min(when(is_malformed, col("line_no"))).alias("first_malformed"),
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """Compute one row of counts and maximum degrees in a single scan, all 0 for empty input."""
    src, dst = col("src"), col("dst")
    pairs = edges.groupBy(
        least(src, dst).alias("src"), greatest(src, dst).alias("dst")
    ).agg(count_if(src <= dst).alias("upward"), count_if(src >= dst).alias("downward"))
    from_lower = col("from_lower")
    n_outgoing = when(from_lower, col("upward")).otherwise(col("downward"))
    n_incoming = when(from_lower, col("downward")).otherwise(col("upward"))
    vertex_stats = (
        symmetrize_edges(pairs, "from_lower")
        .filter(from_lower | (src != dst))
        .groupBy(src)
        .agg(
            F.sum(n_outgoing).alias("out_degree"),
            F.sum(n_incoming).alias("in_degree"),
            count_if(n_outgoing > 0).alias("targets"),
            count_if(src == dst).alias("loops"),
            count_if((src < dst) & (n_outgoing > 0) & (n_incoming > 0)).alias("mutual"),
        )
    )
    return vertex_stats.agg(
        count("*").alias("n_vertices"),
        F.sum("out_degree").alias("n_edges"),
        F.sum("targets").alias("n_distinct_edges"),
        F.sum("loops").alias("n_self_loops"),
        F.sum("mutual").alias("n_mutual_pairs"),
        count_if(col("out_degree") == 0).alias("n_sinks"),
        count_if(col("in_degree") == 0).alias("n_sources"),
        F.max("out_degree").alias("max_out_degree"),
        F.max("in_degree").alias("max_in_degree"),
    ).fillna(0)


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return ``(direction, degree, n_vertices, share_at_least)`` by in/out-degree, including 0."""
    degrees = directed_degrees(edges).toDF("id", "out", "in")
    histogram = (
        degrees.unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_vertices"))
    )
    # m edges allow at most sqrt(2m) distinct degrees, which bounds the window partition size.
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("n_vertices").over(
        direction_window.orderBy(desc("degree"))
    )
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("n_vertices").over(direction_window)
    )


def growth_by_month(edges: DataFrame) -> DataFrame:
    """Count the distinct edges and vertices first seen in each UTC month, with running totals."""
    dated_edges = edges.filter(col("created_at").isNotNull())
    first_seen = deduplicate_edges(
        dated_edges, month_start=trunc(utc_day(F.min("created_at")), "month")
    )
    by_vertex_and_month = (
        symmetrize_edges(first_seen, "leaving")
        .groupBy("src", "month_start")
        .agg(count_if("leaving").alias("n_edges"))
    )
    # Both windows have at most one row per month in each partition.
    is_first_month = col("month_start") == F.min("month_start").over(
        Window.partitionBy("src")
    )
    cumulative_window = Window.orderBy("month_start")
    return (
        by_vertex_and_month.withColumn("is_debut", is_first_month)
        .groupBy("month_start")
        .agg(
            F.sum("n_edges").alias("new_edges"),
            count_if("is_debut").alias("new_vertices"),
        )
        .withColumn("total_edges", F.sum("new_edges").over(cumulative_window))
        .withColumn("total_vertices", F.sum("new_vertices").over(cumulative_window))
    )
