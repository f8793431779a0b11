"""PageRank, connected components and clustering on the shared-word graph."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    transform,
    xxhash64,
)

from linkloom.functions.numbers import DEFAULT_RESET_PROB
from linkloom.operators.communities import louvain_communities
from linkloom.operators.components import connected_components, label_groups_by_min_id
from linkloom.operators.folded import FoldedGraph
from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph
from linkloom.operators.pagerank import (
    DEFAULT_ITERATIONS,
    RankUpdateRule,
    graph_update_rule,
    iterate_ranks,
)
from linkloom.operators.word_analytics import document_degrees
from linkloom.operators.words import file_postings, word_frequencies, word_postings
from linkloom.plans.layout import laid_out
from linkloom.plans.scratch import checkpoint, discard, stage, stage_with_count
from linkloom.plans.skew import lookup


def document_ranks(
    graph: FoldedGraph,
    iterations: int = DEFAULT_ITERATIONS,
    reset_prob: float = DEFAULT_RESET_PROB,
) -> DataFrame:
    """Return ``(id, rank)`` for every document, using the multigraph PageRank update rule."""
    rule = graph_update_rule(reset_prob)
    if graph.families is None:
        edges = graph.links.withColumn("weight", lit(1))
        ranks = iterate_ranks(edges, {"rank": rule}, iterations)
    else:
        ranks = _rank_compressed_graph(graph, rule, iterations)
    rank = coalesce("rank", rule.start(col("id"))).alias("rank")
    return graph.documents.join(ranks, "id", "left").select("id", rank)


def _rank_compressed_graph(
    graph: FoldedGraph, rule: RankUpdateRule, iterations: int
) -> DataFrame:
    """Propagate rank along explicit edges and, in aggregate, within clans and across bridges.

    Contributions are summed per family, sent to clans and other families, and then distributed to
    their members. Each edge set is partitioned and cached once, so an iteration is a single job.
    """
    degrees, n_vertices = stage_with_count(document_degrees(graph))
    members = graph.families.holders.withColumn("clan", expr("binary(string(clan))"))
    clan_edges = members.select("family", "clan").distinct()
    group_edges, n_group_edges = stage_with_count(
        graph.families.bridges.union(clan_edges).toDF(*ENDPOINT_COLUMNS)
    )
    # A clan's total includes each member's own contribution; a self-loop with sign -1 cancels it.
    self_loops = members.selectExpr("id AS src", "id AS dst", "-1 AS sign")
    edge_sets = (
        graph.links.withColumn("sign", lit(1)).union(self_loops),
        members.selectExpr("id AS src", "family AS dst"),
        group_edges,
        members.selectExpr("explode(array(family, clan)) AS src", "id AS dst"),
    )
    dst_id = col("dst").alias("id")
    contribution_sum = F.sum("portion").alias("portion")
    new_rank = rule.update(col("id"), col("portion")).alias("rank")
    n_rows = n_vertices + graph.links.count() + n_group_edges
    with ExitStack() as stack:
        direct, to_families, to_groups, to_members = (
            stack.enter_context(laid_out(edges, n_rows=n_rows)) for edges in edge_sets
        )
        degrees = checkpoint(degrees.repartition("id"))
        ranks = degrees.withColumn("rank", rule.start(col("id")))
        for _ in range(iterations):
            group_totals = contributions = ranks.selectExpr(
                "id", "rank / out_degree AS portion"
            )
            for layout in (to_families, to_groups):
                group_totals = (
                    layout.send(group_totals).groupBy(dst_id).agg(contribution_sum)
                )
            direct_messages = direct.send(contributions).selectExpr(
                "dst", "sign * portion AS portion"
            )
            messages = direct_messages.union(
                to_members.send(group_totals).select("dst", "portion")
            )
            totals = (
                messages.groupBy(dst_id)
                .agg(contribution_sum)
                .join(degrees.hint("shuffle_hash"), "id")
            )
            previous_ranks, ranks = ranks, stage(
                totals.select("id", "out_degree", new_rank)
            )
            discard(previous_ranks)
    return ranks.select("id", "rank")


def document_components(files: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)`` for every document.

    Linking each document that contains a word to the smallest such id gives the same components
    as linking all pairs, with only one edge per posting.
    """
    postings = file_postings(files)
    min_id_per_word = (
        postings.groupBy("word")
        .agg(F.min("id").alias("dst"), F.max("id").alias("last"))
        .filter(col("dst") < col("last"))
    )
    star_edges = lookup(postings, min_id_per_word, "word").select(
        col("id").alias("src"), "dst"
    )
    return connected_components(Graph(files.select("id").distinct(), star_edges))


def document_clusters(files: DataFrame) -> DataFrame:
    """Return ``(id, cluster, cluster_size)`` per document, labelling clusters by their minimum id.

    Modularity is maximised on the bipartite graph of documents and their shared words, which has
    one edge per posting. A document that shares no word forms a singleton cluster.
    """
    # Hash documents and words into one id space; a collision would only mix two clusters.
    document_node = xxhash64(lit("document"), "id")
    word_nodes = transform(
        array_compact("words"), lambda word: xxhash64(lit("word"), word)
    )
    postings = stage(word_postings(files.withColumn("words", word_nodes)))
    shared_words = (
        word_frequencies(postings).filter(col("frequency") > 1).select("word")
    )
    edges = (
        lookup(postings, shared_words, "word", "left_semi")
        .select(document_node, "word")
        .toDF(*ENDPOINT_COLUMNS)
    )
    communities = louvain_communities(edges).members.toDF("node", "community")
    nodes = files.select("id").distinct().withColumn("node", document_node)
    assignments = nodes.join(communities, "node", "left").select(
        "id", coalesce("community", "node").alias("community")
    )
    return label_groups_by_min_id(stage(assignments), "community", "cluster")
