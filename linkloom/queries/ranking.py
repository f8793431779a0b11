"""Ranking queries for the crawl, edge-list and follow graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from linkloom.functions import numbers
from linkloom.functions.utc import utc_day
from linkloom.jobs import measured, ranking
from linkloom.operators import pagerank, rank_variants, rollups
from linkloom.operators.edges import deduplicate_edges
from linkloom.operators.graph import build_property_graph
from linkloom.plans.scratch import scratch_path, stage
from linkloom.queries.sql_parts import (
    CRAWL_LINKS_CTE,
    DISTINCT_FOLLOWS_CTE,
    ENDPOINTS_CTE,
    FOLLOWS_CTE,
    LINK_RANK_STEPS_CTE,
    EDGE_LIST_CTE,
    ACCOUNTS_CTE,
    VALID_CHANGES_CTE,
    graph_rank_steps_cte,
    host,
    build_statement,
    to_utc_sql,
)
from linkloom.sources import reports
from linkloom.sources.tables import Tables

SWEPT_RESET_PERCENTS = [5, 15, 50]
STOP_AFTER_ITERATION = 10


def pagerank_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the crawled pages and write the rank report."""
    input_path = Tables(spark, data_dir).path("link_lines")
    return ranking.rank_links(spark, input_path, scratch_path(spark, "ranks"))


PAGERANK_LINKS_SQL = build_statement(
    CRAWL_LINKS_CTE,
    LINK_RANK_STEPS_CTE,
    "SELECT id, rank FROM link_steps WHERE step = 20",
)


def pagerank_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the edge-list graph and write the rank report."""
    input_path = Tables(spark, data_dir).path("edge_lines")
    return ranking.rank_edge_list(spark, input_path, scratch_path(spark, "ranks"))


PAGERANK_GRAPH_SQL = build_statement(
    EDGE_LIST_CTE,
    graph_rank_steps_cte(),
    "SELECT id, rank FROM graph_steps WHERE step = 20",
)


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank report lines for the follow graph, including isolated accounts."""
    tables = Tables(spark, data_dir)
    graph = build_property_graph(tables.accounts(), tables.follows())
    return reports.format_rank_report(pagerank.pagerank_graph(graph).vertices)


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the follow graph in two runs, resuming the second from the first run's checkpoint."""
    edges = Tables(spark, data_dir).follows()
    checkpoint_dir = scratch_path(spark, "ranking")
    partial_ranks = ranking.CheckpointedPageRank(edges, checkpoint_dir).run_to(
        STOP_AFTER_ITERATION
    )
    final_ranks = ranking.CheckpointedPageRank(edges, checkpoint_dir).finish()
    return partial_ranks.withColumnRenamed("rank", "rank_at_stop").join(
        final_ranks, "id"
    )


PAGERANK_RESUME_SQL = build_statement(
    FOLLOWS_CTE,
    graph_rank_steps_cte(),
    f"""SELECT id, max(rank) FILTER (step = {STOP_AFTER_ITERATION}) AS rank_at_stop,
           max(rank) FILTER (step = 20) AS rank
    FROM graph_steps GROUP BY id""",
)


def pagerank_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's rank before and after applying the follow/unfollow change feed."""
    tables = Tables(spark, data_dir)
    work_dir = scratch_path(spark, "ranking")
    return ranking.rerank_after_changes(
        tables.follows(), tables.read("edge_changes"), work_dir
    )


PAGERANK_AFTER_CHANGES_SQL = build_statement(
    DISTINCT_FOLLOWS_CTE,
    VALID_CHANGES_CTE,
    graph_rank_steps_cte("""SELECT 'old', src, dst, 0.15 FROM links
        UNION ALL SELECT 'new', src, dst, 0.15 FROM links FULL JOIN deciding USING (src, dst)
        WHERE coalesce(change_kind, 'add') = 'add'"""),
    """SELECT id, max(rank) FILTER (run = 'old') AS old_rank,
           max(rank) FILTER (run = 'new') AS new_rank
    FROM graph_steps WHERE step = 20 GROUP BY id""",
)


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming link's contribution to a page's rank in the final iteration."""
    links = stage(deduplicate_edges(Tables(spark, data_dir).links()))
    ranks = pagerank.pagerank_links(links, pagerank.DEFAULT_ITERATIONS - 1)
    return pagerank.with_contribution_shares(
        stage(pagerank.rank_contributions(links, ranks))
    )


RANK_CONTRIBUTIONS_SQL = build_statement(
    CRAWL_LINKS_CTE,
    LINK_RANK_STEPS_CTE,
    """SELECT src, dst, rank / n AS contribution,
           rank / n / sum(rank / n) OVER (PARTITION BY dst) AS share
    FROM link_steps JOIN fanned ON id = src WHERE step = 19""",
)


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each page's incoming contributions, with every source page's rank initialized to 1."""
    links = stage(deduplicate_edges(Tables(spark, data_dir).links()))
    initial_ranks = links.select(
        col("src").alias("id"), lit(1.0).alias("rank")
    ).distinct()
    return pagerank.sum_contributions(pagerank.rank_contributions(links, initial_ranks))


SUM_CONTRIBUTIONS_SQL = build_statement(
    CRAWL_LINKS_CTE,
    LINK_RANK_STEPS_CTE,
    "SELECT dst AS id, sum(1 / n) AS total FROM fanned GROUP BY dst",
)


def damped_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's rank after one iteration, as a cheap estimate for a new crawl."""
    totals = sum_contributions(spark, data_dir)
    return totals.select("id", numbers.damped_rank(col("total")).alias("rank"))


DAMPED_RANK_SQL = build_statement(
    CRAWL_LINKS_CTE,
    LINK_RANK_STEPS_CTE,
    "SELECT id, rank FROM link_steps WHERE step = 1",
)


def pagerank_top_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked accounts in each region."""
    tables = Tables(spark, data_dir)
    ranks = pagerank.pagerank_edges(tables.follows())
    return rollups.top_ranks_by_region(ranks, tables.accounts("handle", "home_region"))


PAGERANK_TOP_BY_REGION_SQL = build_statement(
    FOLLOWS_CTE,
    ACCOUNTS_CTE,
    graph_rank_steps_cte(),
    """SELECT coalesce(p.region, 'unknown') AS region,
           (row_number() OVER (PARTITION BY coalesce(p.region, 'unknown')
                               ORDER BY round(rank, 6) DESC, id))::INT AS position,
           id, handle, rank
    FROM graph_steps LEFT JOIN people p USING (id) WHERE step = 20 QUALIFY position <= 10""",
)


def pagerank_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two PageRank variants on the follow graph."""
    return rank_variants.compare_pagerank_variants(Tables(spark, data_dir).follows())


PAGERANK_VARIANT_COMPARISON_SQL = build_statement(
    DISTINCT_FOLLOWS_CTE,
    graph_rank_steps_cte(),
    LINK_RANK_STEPS_CTE,
    """SELECT id, g.rank AS graph_rank, l.rank AS link_rank
    FROM graph_steps g LEFT JOIN link_steps l USING (step, id) WHERE step = 20""",
)


def pagerank_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration rank deltas for the edge-list graph.

    Use these to check whether 20 iterations are enough to converge.
    """
    trace = rank_variants.trace_convergence(Tables(spark, data_dir).edges())
    return trace.withColumnRenamed("iteration", "round_no")


PAGERANK_ROUND_TRACE_SQL = build_statement(
    EDGE_LIST_CTE,
    graph_rank_steps_cte(),
    """moves AS (
        SELECT b.step, b.rank, abs(b.rank - a.rank) AS change
        FROM graph_steps a JOIN graph_steps b ON a.id = b.id AND a.step + 1 = b.step
        UNION ALL SELECT range, 0, 0 FROM range(1, 21))""",
    """SELECT step::INT AS round_no, sum(rank) AS rank_sum, sum(change) AS total_change,
           max(change) AS max_change
    FROM moves GROUP BY step""",
)


def pagerank_reset_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the edge-list graph with three different reset probabilities."""
    return rank_variants.sweep_reset_probs(
        Tables(spark, data_dir).edges(), SWEPT_RESET_PERCENTS
    )


PAGERANK_RESET_SWEEP_SQL = build_statement(
    EDGE_LIST_CTE,
    f"swept AS (SELECT unnest({SWEPT_RESET_PERCENTS}) AS n, src, dst FROM edges)",
    graph_rank_steps_cte("SELECT n, src, dst, n / 100 FROM swept"),
    "SELECT run AS reset_percent, id, rank FROM graph_steps WHERE step = 20",
)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standard PageRank on the follow graph to convergence.

    The ranks sum to 1, and each is accurate to within 0.1%.
    """
    return measured.rank_to_convergence(
        spark, data_dir, scratch_path(spark, "converged")
    )


def pagerank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account PageRank with each follow weighted by its interactions."""
    return rank_variants.weighted_pagerank(Tables(spark, data_dir).follows())


PAGERANK_WEIGHTED_SQL = build_statement(
    "edges AS (FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight > 0)",
    ENDPOINTS_CTE,
    """shares AS (
        SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM edges
        UNION ALL SELECT id, id, 0 FROM ends)""",
    """steps(step, id, rank) AS (
        SELECT 0, id, 1::DOUBLE FROM ends
        UNION ALL
        SELECT step + 1, dst, 0.15 + 0.85 * sum(rank * share)
        FROM steps JOIN shares ON id = src WHERE step < 20 GROUP BY step, dst)""",
    "SELECT id, rank FROM steps WHERE step = 20",
)


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank with each landmark as the source vertex."""
    tables = Tables(spark, data_dir)
    return rank_variants.personalized_pagerank(tables.follows(), tables.landmarks())


PAGERANK_PERSONALIZED_SQL = build_statement(
    DISTINCT_FOLLOWS_CTE,
    """shares AS (
        SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM links
        UNION ALL SELECT account_id, account_id, 0 FROM landmarks)""",
    """steps(step, landmark_id, id, rank) AS (
        SELECT 0, account_id, account_id, 1::DOUBLE FROM landmarks
        UNION ALL
        SELECT step + 1, landmark_id, dst,
               if(dst = landmark_id, 0.15, 0) + 0.85 * sum(rank * share)
        FROM steps JOIN shares ON id = src WHERE step < 20 GROUP BY step, landmark_id, dst)""",
    "SELECT landmark_id, id, rank FROM steps WHERE step = 20 AND rank > 0",
)


def pagerank_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on a snapshot of the follow graph at the end of each UTC quarter."""
    quarter = trunc(utc_day(col("created_at")), "quarter")
    ranks = rank_variants.pagerank_by_period(Tables(spark, data_dir).follows(), quarter)
    return ranks.withColumnRenamed("period", "quarter_start")


PAGERANK_BY_QUARTER_SQL = build_statement(
    FOLLOWS_CTE,
    f"dated AS (SELECT *, date_trunc('quarter', {to_utc_sql('created_at')})::DATE AS born FROM edges)",
    graph_rank_steps_cte("""SELECT q, src, dst, 0.15
        FROM dated JOIN (SELECT DISTINCT born AS q FROM dated) ON born <= q"""),
    "SELECT run AS quarter_start, id, rank FROM graph_steps WHERE step = 20",
)


def host_rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page ranks by host."""
    return rollups.host_rank_totals(
        pagerank.pagerank_links(Tables(spark, data_dir).links())
    )


HOST_RANK_TOTALS_SQL = f"""
    SELECT {host("id")} AS host, count(*) AS n_pages, sum(rank) AS total_rank,
           max(rank) AS max_rank
    FROM ({PAGERANK_LINKS_SQL}) WHERE host IS NOT NULL GROUP BY host"""


def hub_authority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each crawled page."""
    return rank_variants.compute_hits_scores(Tables(spark, data_dir).links())


HUB_AUTHORITY_SCORES_SQL = build_statement(
    CRAWL_LINKS_CTE,
    "arcs AS (SELECT 0 AS phase, src, dst FROM links UNION ALL SELECT 1, dst, src FROM links)",
    """steps(step, id, score) AS (
        SELECT DISTINCT 0, src, 1::DOUBLE FROM links
        UNION ALL
        SELECT step + 1, dst, sum(score) / sum(sum(score)) OVER ()
        FROM steps JOIN arcs ON id = src AND step % 2 = phase
        WHERE step < 40 GROUP BY step, dst)""",
    """SELECT id, sum(if(step = 40, score, 0)) AS hub, sum(if(step = 39, score, 0)) AS authority
    FROM steps GROUP BY id""",
)
