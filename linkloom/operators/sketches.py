"""Approximate aggregates that use mergeable sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from linkloom.operators.edges import simple_edges
from linkloom.plans.scratch import stage
from linkloom.plans.skew import lookup

# HyperLogLog precision: relative error is about 0.8% with 2^14 registers and 1.1% with 2^13.
CRAWL_SKETCH_BITS = 14
AUDIENCE_SKETCH_BITS = 13
QUANTILE_ACCURACY = 20_000


def estimate_link_graph_size(links: DataFrame) -> DataFrame:
    """Return ``(scope, file_name, n_links, distinct_links, distinct_ids)`` per file and overall.

    A single scan builds per-file sketches, which are merged for the overall row.
    """

    def build_sketch(*columns: str) -> Column:
        # Hash first so that empty ids, which the sketch would otherwise ignore, are counted.
        return hll_sketch_agg(xxhash64(*columns), CRAWL_SKETCH_BITS)

    per_file = links.groupBy("file_name").agg(
        count("*").alias("n_links"),
        build_sketch("src", "dst").alias("links"),
        hll_union(build_sketch("src"), build_sketch("dst")).alias("ids"),
    )
    file_scope = struct(lit("file").alias("scope"), "file_name")
    overall_scope = struct(lit("all").alias("scope"), lit("").alias("file_name"))
    default_overall_row = links.sparkSession.range(1).select(
        inline(array(overall_scope))
    )
    return (
        per_file.select(
            inline(array(file_scope, overall_scope)), "n_links", "links", "ids"
        )
        .unionByName(default_overall_row, allowMissingColumns=True)
        .groupBy("scope", "file_name")
        .agg(
            F.sum("n_links").alias("n_links"),
            hll_sketch_estimate(hll_union_agg("links")).alias("distinct_links"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_ids"),
        )
        .fillna(0)
    )


def estimate_heavy_targets(edges: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(id, in_degree)`` for every destination of at least ``min_share`` of the edges.

    The counts are exact: map-side partial aggregation handles the skew from hubs.
    """
    counts = stage(
        edges.groupBy(col("dst").alias("id")).agg(count("*").alias("in_degree"))
    )
    return counts.filter(
        col("in_degree") >= min_share * counts.agg(F.sum("in_degree")).scalar()
    )


def estimate_rank_quantiles(ranks: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    """Return approximate quantiles ``(per_mille, rank)``, or no rows if the input is empty.

    Each quantile is off by at most 1 in 20,000 positions.
    """
    fractions = [level / 1000 for level in per_mille]
    quantiles = percentile_approx("rank", fractions, QUANTILE_ACCURACY)
    quantile_arrays = ranks.agg(
        lit(list(per_mille)).alias("per_mille"), quantiles.alias("rank")
    )
    return quantile_arrays.select(inline(arrays_zip("per_mille", "rank")))


def estimate_two_hop_audience(edges: DataFrame) -> DataFrame:
    """Return ``(id, n_followers, audience)`` for each vertex with followers.

    ``audience`` estimates how many other vertices reach it within two hops. Every vertex sends a
    sketch of its followers along its edges, so a hub costs one bounded-size sketch per edge rather
    than its full follower list.
    """
    edges = stage(simple_edges(edges))
    # Each sketch includes the vertex itself, so it can be subtracted without a membership test.
    follower_sketches = stage(
        edges.groupBy(col("dst").alias("id")).agg(
            count("*").alias("n_followers"),
            hll_union(
                hll_sketch_agg("src", AUDIENCE_SKETCH_BITS),
                hll_sketch_agg("dst", AUDIENCE_SKETCH_BITS),
            ).alias("circle"),
        )
    )
    edges_with_sketch = lookup(
        edges, follower_sketches.select(col("id").alias("src"), "circle"), "src"
    )
    audience_estimate = hll_sketch_estimate(hll_union_agg("circle")) - 1
    return (
        edges_with_sketch.select(col("dst").alias("id"), "circle")
        .unionByName(follower_sketches, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("n_followers").alias("n_followers"),
            greatest(audience_estimate, F.max("n_followers")).alias("audience"),
        )
    )
