"""Link prediction: estimate from graph features whether a suggested follow will be accepted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, log, log1p, sqrt, when

from linkloom.learning.scoring import Predictions, fit_and_score_logistic
from linkloom.operators.edges import (
    symmetrize_edges,
    deduplicate_edges,
    to_undirected_edges,
)
from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph, triplets
from linkloom.plans.scratch import stage
from linkloom.plans.skew import lookup, tiled_join

COUNT_FEATURES = (
    "n_common",
    "n_paths",
    "src_n_out",
    "src_n_in",
    "dst_n_out",
    "dst_n_in",
)


def build_neighbor_arcs(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, follows, followed)`` for each edge in both directions, relative to ``src``."""
    undirected_edges = stage(
        to_undirected_edges(edges, up=F.max("forward"), down=~F.min("forward"))
    )
    has_forward = col("up")
    has_reverse = col("down")
    is_original = col("original")
    return symmetrize_edges(undirected_edges, "original").select(
        *ENDPOINT_COLUMNS,
        when(is_original, has_forward).otherwise(has_reverse).alias("follows"),
        when(is_original, has_reverse).otherwise(has_forward).alias("followed"),
    )


def compute_arc_degrees(arcs: DataFrame) -> DataFrame:
    """Compute ``(id, degree, n_out, n_in)`` from the output of :func:`build_neighbor_arcs`."""
    return arcs.groupBy(col("src").alias("id")).agg(
        count("*").alias("degree"),
        count_if("follows").alias("n_out"),
        count_if("followed").alias("n_in"),
    )


def _common_neighbors(
    pairs: DataFrame, arcs: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Compute common-neighbour features, expanding the lower-degree endpoint and probing the other."""
    start_at_src = col("src_degree") <= col("dst_degree")
    oriented_pairs = pairs.filter(
        start_at_src.isNotNull() & (col("src") != col("dst"))
    ).select(
        *ENDPOINT_COLUMNS,
        when(start_at_src, col("src")).otherwise(col("dst")).alias("near"),
        when(start_at_src, col("dst")).otherwise(col("src")).alias("far"),
    )
    candidates = stage(
        tiled_join(
            oriented_pairs, arcs.toDF("near", "via", "near_out", "near_in"), "near"
        )
    )
    matches = lookup(
        candidates, arcs.toDF("far", "via", "far_out", "far_in"), ["far", "via"]
    )
    return deduplicate_edges(
        lookup(matches, degrees.withColumnRenamed("id", "via"), "via", like=candidates),
        n_common=count("*"),
        n_paths=count_if(
            expr("IF(near = src, near_out AND far_in, far_out AND near_in)")
        ),
        resource_allocation=F.sum(1 / col("degree")),
    )


def predict_links(offers: DataFrame, edges: DataFrame) -> Predictions:
    """Return ``(offer_id, held_out, score)`` per row of ``offers(offer_id, src, dst, accepted)``."""
    arcs = build_neighbor_arcs(edges)
    degrees = stage(compute_arc_degrees(arcs))
    pairs = stage(triplets(Graph(degrees, deduplicate_edges(offers))))
    common_stats = _common_neighbors(pairs, arcs, degrees)
    pair_features = pairs.join(common_stats, list(ENDPOINT_COLUMNS), "left").join(
        arcs, list(ENDPOINT_COLUMNS), "left"
    )
    features = {
        **{name: log1p(name) for name in COUNT_FEATURES},
        "closeness": sqrt("resource_allocation"),
        "log_closeness": log("resource_allocation"),
        "has_common": col("n_common").isNotNull(),
        "has_path": col("n_paths") > 0,
        "fame_squared": log1p("dst_n_in") ** 2,
        "already_follows": col("follows"),
        "is_followed": col("followed"),
    }
    return fit_and_score_logistic(
        lookup(offers, pair_features, ENDPOINT_COLUMNS),
        "offer_id",
        "accepted",
        features,
    )
