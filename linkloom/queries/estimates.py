"""Approximate, sampling and ML queries. Their tests check error bounds, not exact results."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import measured
from linkloom.learning import embeddings
from linkloom.operators import (
    betweenness,
    pagerank,
    paths,
    prose,
    reach,
    sketches,
    triangles,
)
from linkloom.plans.scratch import scratch_path
from linkloom.sources.lines import parse_links
from linkloom.sources.tables import Tables

RANK_LEVELS_PER_MILLE = (500, 900, 990, 999)


def approx_link_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct page and link counts per crawl file and for the whole crawl."""
    valid_links = parse_links(Tables(spark, data_dir).read("link_lines")).filter(
        "NOT malformed"
    )
    return sketches.estimate_link_graph_size(valid_links)


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: vertices that receive at least 0.1% of the edges and cause skew."""
    return sketches.estimate_heavy_targets(Tables(spark, data_dir).edges())


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th, 99th and 99.9th percentiles of account PageRank."""
    ranks = pagerank.pagerank_edges(Tables(spark, data_dir).follows())
    return sketches.estimate_rank_quantiles(ranks, RANK_LEVELS_PER_MILLE)


def approx_two_hop_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other accounts follow each account within two hops."""
    return sketches.estimate_two_hop_audience(Tables(spark, data_dir).follows())


def approx_reach_by_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the neighborhood function: the number of account pairs within 1 to 10 hops."""
    return reach.estimate_reach_by_hops(Tables(spark, data_dir).follows())


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the follow graph's triangle count and global clustering coefficient."""
    return triangles.estimate_triangle_total(Tables(spark, data_dir).follows())


def approx_prose_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's degree and mean neighbor length in the prose graph."""
    return prose.estimate_prose_neighbors(Tables(spark, data_dir).prose())


def approx_prose_larger_source_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of prose graph edges from a longer document to a shorter one."""
    return prose.estimate_prose_edge_counts(Tables(spark, data_dir).prose())


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's betweenness centrality. High scores indicate bridging accounts."""
    return betweenness.estimate_betweenness(Tables(spark, data_dir).follows())


def random_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two 10-step random walks from each account with an outgoing edge."""
    return paths.random_walks(Tables(spark, data_dir).follows())


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each follow recommendation is accepted."""
    return measured.score_follow_offers(spark, data_dir, scratch_path(spark, "offers"))


def spam_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account belongs to a link farm."""
    return measured.score_spam_accounts(spark, data_dir, scratch_path(spark, "spam"))


def document_topic_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's topic with a model trained on the labeled files."""
    return measured.label_topics(spark, data_dir, scratch_path(spark, "topics"))


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each account as a 32-dimensional unit vector. Nearby accounts get similar vectors."""
    return embeddings.compute_vertex_embeddings(Tables(spark, data_dir).follows())
