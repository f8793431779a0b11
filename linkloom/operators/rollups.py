"""Graphs and ranks rolled up from pages to hosts, and from accounts to regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from linkloom.functions.names import UNKNOWN_REGION, host_of, region_name
from linkloom.operators.edges import deduplicate_edges
from linkloom.plans.ordering import top_k_per_group
from linkloom.plans.scratch import stage
from linkloom.plans.skew import lookup

RANK_DECIMALS = 6


def host_link_graph(links: DataFrame) -> DataFrame:
    """Aggregate the distinct links between URLs to ``(src_host, dst_host, n_links, n_src_pages)``."""
    page_counts = (
        deduplicate_edges(links)
        .groupBy("src", host_of(col("dst")).alias("dst_host"))
        .agg(count("*").alias("n_links"))
    )
    return (
        page_counts.groupBy(host_of(col("src")).alias("src_host"), "dst_host")
        .agg(F.sum("n_links").alias("n_links"), count("*").alias("n_src_pages"))
        .dropna()
    )


def host_rank_totals(ranks: DataFrame) -> DataFrame:
    """Aggregate ranks to ``(host, n_pages, total_rank, max_rank)``, skipping non-URL ids."""
    ranks_with_host = ranks.select(host_of(col("id")).alias("host"), "rank").dropna()
    return ranks_with_host.groupBy("host").agg(
        count("*").alias("n_pages"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
    )


def region_flows(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate the distinct edges to ``(src_region, dst_region, n_edges, n_followers, share)``.

    Edges are pre-aggregated by follower and destination region. That shrinks the second join and
    replaces a distinct count of followers with a plain count.
    """
    regions = stage(
        accounts.select("id", region_name(col("home_region")).alias("region"))
    )

    def with_region(df: DataFrame, endpoint: str) -> DataFrame:
        joined = lookup(
            df,
            regions.toDF(endpoint, f"{endpoint}_region"),
            endpoint,
            "left",
            like=edges,
        )
        return joined.fillna(UNKNOWN_REGION, f"{endpoint}_region")

    per_follower = (
        with_region(deduplicate_edges(edges), "dst")
        .groupBy("src", "dst_region")
        .count()
    )
    flows = stage(
        with_region(per_follower, "src")
        .groupBy("src_region", "dst_region")
        .agg(F.sum("count").alias("n_edges"), count("*").alias("n_followers"))
    )
    outflows = flows.groupBy("src_region").agg(F.sum("n_edges").alias("outflow"))
    share = col("n_edges") / col("outflow")
    return (
        lookup(flows, outflows, "src_region").withColumn("share", share).drop("outflow")
    )


def top_ranks_by_region(
    ranks: DataFrame, accounts: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``(region, position, id, handle, rank)`` for the top k vertices in each region.

    Ranks are compared to six decimals so that floating-point summation error cannot reorder ties.
    """
    region = region_name(col("home_region"))
    ranks_with_region = ranks.join(accounts, "id", "left").withColumn("region", region)
    top_ranks = top_k_per_group(
        ranks_with_region, "region", [F.round("rank", RANK_DECIMALS).desc(), "id"], k
    )
    return top_ranks.select("region", "position", "id", "handle", "rank")
