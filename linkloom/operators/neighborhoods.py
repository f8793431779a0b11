"""Two-hop neighbourhood operators: follow recommendations and ego networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from linkloom.operators.edges import symmetrize_edges, simple_edges, to_undirected_edges
from linkloom.operators.graph import Graph, out_degrees
from linkloom.plans.ordering import with_row_number_per_key, top_k_per_group
from linkloom.plans.scratch import stage, stage_with_count, stage_with_metrics
from linkloom.plans.sizing import HOT_KEY_ROWS, PAIR_TILE_ROWS, choose_num_partitions
from linkloom.plans.skew import lookup, tiled_join


def follow_recommendations(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(id, position, candidate_id, n_paths)``: each account's top k by two-hop path count.

    Accounts already followed are excluded, and ties go to the smaller id. The result is exact,
    although the longest oversized follow list among an account's followees is probed instead of
    expanded: an account with a million followers and a million follows does not generate a
    trillion paths.

    Follow lists are joined to followers as pages (arrays of ids), so paths are exploded only in
    the task that counts them. Hot accounts, with too many paths for one task, have theirs shuffled
    as individual rows. First hops also come from the pages, so the edges are scanned only to
    compute degrees and to build the pages.
    """
    spark = edges.sparkSession
    edges = stage(simple_edges(edges))
    page_size = PAIR_TILE_ROWS.of(spark)
    degrees = stage(out_degrees(Graph.from_edges(edges)))
    lengths = degrees.toDF("via", "length")
    long_lists = stage(lengths.filter(col("length") > page_size))
    page = expr(f"pmod(xxhash64(candidate_id), ceil(length / {page_size}))").alias(
        "page"
    )
    entries = lookup(edges.toDF("via", "candidate_id"), long_lists, "via", "left")
    pages = entries.groupBy("via", page).agg(
        collect_list("candidate_id").alias("candidates")
    )
    pages = stage(pages.drop("page"))
    follows = pages.toDF("id", "vias")

    long_list_hops = lookup(_explode_first_hops(follows), long_lists, "via")
    longest = top_k_per_group(long_list_hops, "id", [desc("length"), "via"], 1)
    probed, n_probed = stage_with_count(longest.drop("position"))
    to_expand, known_candidates = follows, follows.selectExpr(
        "id", "vias AS candidates", "true AS followed"
    )
    if n_probed:
        with_probed_via = follows.join(
            probed.selectExpr("id", "via AS probed_via"), "id", "left"
        )
        unprobed_vias = expr(
            "IF(probed_via IS NULL, vias, array_remove(vias, probed_via))"
        )
        to_expand = stage(with_probed_via.withColumn("vias", unprobed_vias))
        probed_paths = _paths_through_probed(
            stage(probed.join(degrees, "id")), to_expand, pages, k
        )
        known_candidates = known_candidates.union(
            stage(probed_paths).selectExpr("id", "array(candidate_id)", "false")
        )

    path_counts, metrics = stage_with_metrics(
        lookup(
            _explode_first_hops(to_expand.select("id", "vias")), lengths, "via", "left"
        )
        .groupBy("id")
        .agg(expr("sum(1 + nvl(length, 0)) AS load")),
        n_paths=F.sum("load"),
    )
    hot_ids = path_counts.filter(col("load") > HOT_KEY_ROWS.of(spark)).select("id")
    hot_ids, n_hot = stage_with_count(hot_ids)

    def build_candidate_lists(how: str) -> DataFrame:
        first_hops, known = (
            lookup(df, hot_ids, "id", how) for df in (to_expand, known_candidates)
        )
        second_hops = tiled_join(
            _explode_first_hops(first_hops.select("id", "vias")), pages, "via"
        )
        return second_hops.selectExpr("id", "candidates", "false AS followed").union(
            known
        )

    n_partitions = choose_num_partitions(spark, metrics["n_paths"] or 0)
    top_k = _top_k_candidates(
        build_candidate_lists("left_anti").repartition(n_partitions, "id"), k
    )
    return (
        top_k.union(_top_k_candidates(build_candidate_lists("left_semi"), k))
        if n_hot
        else top_k
    )


def _explode_first_hops(follows: DataFrame) -> DataFrame:
    """Explode the ``vias`` array into one row per ``via``."""
    return follows.withColumn("via", explode("vias")).drop("vias")


def _top_k_candidates(candidate_lists: DataFrame, k: int) -> DataFrame:
    """Return the top k candidates per id from ``candidate_lists(id, candidates, followed)``.

    Each element of ``candidates`` counts as one path.
    """
    candidates = (
        candidate_lists.select(
            "id", explode("candidates").alias("candidate_id"), "followed"
        )
        .filter(col("id") != col("candidate_id"))
        .groupBy("id", "candidate_id")
        .agg(count("*").alias("n_paths"), F.max("followed").alias("followed"))
        .filter(~col("followed"))
    )
    top_k = top_k_per_group(candidates, "id", [desc("n_paths"), "candidate_id"], k)
    return top_k.select("id", "position", "candidate_id", "n_paths")


def _paths_through_probed(
    probed: DataFrame, to_expand: DataFrame, pages: DataFrame, k: int
) -> DataFrame:
    """Return the paths through each account's probed list that can affect its top k.

    These lead either to candidates also reached through another followee, or to the list's
    smallest ids. Any other entry has a single path and loses the tie-break to at least k of the
    smallest ids.
    """
    other_hops = _explode_first_hops(stage(to_expand.filter("probed_via IS NOT NULL")))
    followees = other_hops.select("via").union(probed.select("via")).distinct()
    followee_pages = stage(pages.join(followees, "via", "left_semi"))
    second_hops = followee_pages.select(
        "via", explode("candidates").alias("candidate_id")
    )
    probed_lists = lookup(
        second_hops, probed.select("via").distinct(), "via", "left_semi"
    )
    entries = stage(
        with_row_number_per_key(probed_lists, "via", ["candidate_id"], "index")
    )
    head_indices = sequence(lit(0), least(col("out_degree") + k, col("length") - 1))
    smallest_ids = lookup(
        probed.select("id", "via", explode(head_indices).alias("index")),
        entries,
        ["via", "index"],
    )
    reached = tiled_join(other_hops, second_hops, "via")
    reached = stage(
        reached.selectExpr("id", "probed_via AS via", "candidate_id").distinct()
    )
    overlap = lookup(reached, entries, ["via", "candidate_id"], "left_semi")
    columns = ["id", "candidate_id"]
    return smallest_ids.select(columns).union(overlap.select(columns)).distinct()


def ego_networks(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return ``(landmark_id, n_neighbors, inner_edges, outer_edges)`` for each landmark.

    Edge direction is ignored. Inner edges connect two neighbours; outer edges connect a neighbour
    to a vertex outside the ego network.
    """
    arcs = symmetrize_edges(stage(to_undirected_edges(edges)))
    centers = landmarks.select(col("id").alias("landmark_id"))
    members = stage(
        lookup(arcs.toDF("landmark_id", "member"), centers, "landmark_id", "left_semi")
    )
    member_arcs = lookup(arcs, members.withColumnRenamed("member", "src"), "src")
    arc_counts = member_arcs.groupBy("landmark_id", col("dst").alias("member")).count()
    is_center = col("member") == col("landmark_id")
    is_neighbor = col("inside").isNotNull()

    def count_arcs_where(condition):
        return F.sum(when(condition, col("count")))

    sizes = (
        arc_counts.join(
            members.withColumn("inside", lit(True)), ["landmark_id", "member"], "left"
        )
        .groupBy("landmark_id")
        .agg(
            count_arcs_where(is_center).alias("n_neighbors"),
            shiftright(count_arcs_where(is_neighbor), 1).alias("inner_edges"),
            count_arcs_where(~is_center & ~is_neighbor).alias("outer_edges"),
        )
    )
    return centers.join(sizes, "landmark_id", "left").fillna(0)
