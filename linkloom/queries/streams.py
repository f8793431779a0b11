"""Streaming queries, each backfilled from its source table in several batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from linkloom.plans.scratch import scratch_path
from linkloom.queries.sql_parts import (
    CHANGED_FILES_CTE,
    CRAWL_LINKS_CTE,
    ENDPOINT_DEGREES_CTE,
    LINK_RANK_STEPS_CTE,
    EDGE_LIST_CTE,
    VALID_CHANGES_CTE,
    WORD_GRAPH_CTE,
    build_statement,
    to_utc_sql,
    word_graph_ctes,
)
from linkloom.sources.tables import Tables
from linkloom.streaming.base import backfill
from linkloom.streaming.follows import (
    EdgeStateStream,
    FollowBackStream,
    FollowWindowStream,
)
from linkloom.streaming.lines import DegreeStream, PageRankStream
from linkloom.streaming.words import (
    NeighborAverageStream,
    PopularVertexStream,
    WordGraphStream,
)


def stream_edge_list_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each vertex's in-degree and out-degree as edge-list lines arrive."""
    job = DegreeStream(spark, scratch_path(spark, "stream"))
    return backfill(job, Tables(spark, data_dir).read("edge_lines"), col("line_no"))


STREAM_EDGE_LIST_DEGREES_SQL = build_statement(
    EDGE_LIST_CTE, ENDPOINT_DEGREES_CTE, "SELECT * FROM end_degrees"
)


def stream_pagerank_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update page ranks and in-link counts as crawl lines arrive."""
    job = PageRankStream(spark, scratch_path(spark, "stream"))
    return backfill(job, Tables(spark, data_dir).read("link_lines"), col("line_no"))


STREAM_PAGERANK_LINKS_SQL = build_statement(
    CRAWL_LINKS_CTE,
    LINK_RANK_STEPS_CTE,
    """SELECT id, rank, count(*) AS n_in_links
    FROM link_steps JOIN links ON id = dst WHERE step = 20 GROUP BY id, rank""",
)


def stream_word_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shared-word graph incrementally as word files arrive."""
    job = WordGraphStream(spark, scratch_path(spark, "stream"))
    return backfill(
        job, Tables(spark, data_dir).read("word_files"), unix_seconds("modified_at")
    )


STREAM_WORD_GRAPH_SQL = build_statement(
    WORD_GRAPH_CTE,
    "SELECT src, dst, len(shared_words) AS n_shared FROM word_edges WHERE src < dst",
)


def stream_popular_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the documents with the highest word count per day as word files arrive."""
    job = PopularVertexStream(spark, scratch_path(spark, "stream"))
    return backfill(
        job, Tables(spark, data_dir).read("word_files"), unix_seconds("modified_at")
    )


STREAM_POPULAR_VERTICES_SQL = build_statement(
    WORD_GRAPH_CTE,
    f"""SELECT {to_utc_sql("modified_at")}::DATE AS file_day, id, sum(len(words))::BIGINT AS n_words
    FROM files GROUP BY file_day, id
    QUALIFY rank() OVER (PARTITION BY file_day ORDER BY n_words DESC) = 1""",
)


def stream_average_neighbor_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each document's average neighbor word count as files are upserted and deleted."""
    tables = Tables(spark, data_dir)
    job = NeighborAverageStream(
        spark, scratch_path(spark, "stream"), tables.path("word_files")
    )
    return backfill(job, tables.read("word_file_changes"), col("change_id"))


STREAM_AVERAGE_NEIGHBOR_WORDS_SQL = build_statement(
    CHANGED_FILES_CTE,
    word_graph_ctes("changed_files"),
    "SELECT id, (total_words // degree)::DOUBLE AS avg_words FROM totals",
)


def stream_edge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state of each changed edge, with no cutoff for late events."""
    job = EdgeStateStream(spark, scratch_path(spark, "stream"))
    return backfill(
        job, Tables(spark, data_dir).read("edge_changes"), unix_seconds("received_at")
    )


STREAM_EDGE_STATE_SQL = build_statement(
    VALID_CHANGES_CTE,
    """SELECT src, dst, change_kind = 'add' AS is_present, change_id, changed_at, n_changes
    FROM deciding""",
)


def stream_follow_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly follows and unfollows per account, dropping events more than a day late."""
    job = FollowWindowStream(spark, scratch_path(spark, "stream"))
    return backfill(
        job, Tables(spark, data_dir).read("edge_changes"), unix_seconds("received_at")
    )


STREAM_FOLLOW_WINDOWS_SQL = build_statement(
    VALID_CHANGES_CTE,
    f"""SELECT timezone('UTC', date_trunc('hour', {to_utc_sql("changed_at")})) AS hour_start, dst,
           count(*) FILTER (change_kind = 'add') AS n_adds,
           count(*) FILTER (change_kind = 'remove') AS n_removes
    FROM changes WHERE epoch_us(received_at) - epoch_us(changed_at) <= 86400000000 GROUP BY ALL""",
)


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find follows that were reciprocated within a day."""
    job = FollowBackStream(spark, scratch_path(spark, "stream"))
    return backfill(
        job, Tables(spark, data_dir).read("edge_changes"), unix_seconds("received_at")
    )


STREAM_FOLLOW_BACKS_SQL = build_statement(
    VALID_CHANGES_CTE,
    "adds AS (SELECT *, epoch_us(changed_at) AS t FROM changes WHERE change_kind = 'add')",
    """SELECT a.change_id AS first_change_id, b.change_id AS reply_change_id, a.src, a.dst,
           (b.t - a.t) // 1000000 AS delay_seconds
    FROM adds a JOIN adds b ON a.src = b.dst AND a.dst = b.src
    WHERE a.src <> a.dst AND b.t - a.t BETWEEN 1 AND 86400000000""",
)
