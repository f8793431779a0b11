"""Queries that load, validate and convert raw input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.functions import words
from linkloom.jobs import loading
from linkloom.operators import profiles
from linkloom.plans.scratch import scratch_path
from linkloom.queries.sql_parts import (
    CRAWL_LINKS_CTE,
    PARSED_EDGE_LINES_CTE,
    WORD_GRAPH_CTE,
    build_statement,
)
from linkloom.sources.lines import parse_edges
from linkloom.sources.tables import Tables


def read_link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl into a link table that records each link's source file and line number."""
    source_path = Tables(spark, data_dir).path("link_lines")
    return loading.load_link_pairs(spark, source_path, scratch_path(spark, "links"))


READ_LINK_PAIRS_SQL = build_statement(CRAWL_LINKS_CTE, "SELECT * FROM crawled")


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge lists into vertex and edge tables, and return the edges with provenance."""
    source_path = Tables(spark, data_dir).path("edge_lines")
    graph = loading.load_edge_list(spark, source_path, scratch_path(spark, "graph"))
    return graph.edges.drop("attribute")


READ_EDGE_LIST_SQL = build_statement(
    PARSED_EDGE_LINES_CTE,
    "SELECT file_name, line_no, src, dst FROM parsed WHERE is_edge",
)


def read_word_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the word files into a table of document IDs, word lists and word counts."""
    source_path = Tables(spark, data_dir).path("word_files")
    return loading.load_word_files(spark, source_path, scratch_path(spark, "documents"))


READ_WORD_FILES_SQL = build_statement(
    WORD_GRAPH_CTE, "SELECT path, id, words, len(words) AS n_words FROM files"
)


def select_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the first three word files to a staging directory for the word-graph jobs."""
    source_path = Tables(spark, data_dir).path("word_files")
    return loading.stage_documents(spark, source_path, scratch_path(spark, "words"))


SELECT_DOCUMENTS_SQL = build_statement(
    WORD_GRAPH_CTE, "SELECT path, id, text FROM files WHERE id BETWEEN 1 AND 3"
)


def edge_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each edge-list file and report its first malformed line, as a pre-run check."""
    return profiles.edge_list_audit(
        parse_edges(Tables(spark, data_dir).read("edge_lines"))
    )


EDGE_LIST_AUDIT_SQL = build_statement(
    PARSED_EDGE_LINES_CTE,
    "kinds AS (SELECT *, line = '' OR line LIKE '#%' AS skipped FROM parsed)",
    """SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_edge) AS n_edges,
           count(*) FILTER (skipped) AS n_skipped,
           count(*) FILTER (NOT is_edge AND NOT skipped) AS n_malformed,
           count(*) FILTER (src = dst) AS n_self_loops,
           min(line_no) FILTER (NOT is_edge AND NOT skipped) AS first_malformed
    FROM kinds GROUP BY file_name""",
)


def encode_link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the crawl's links as an integer edge list."""
    source_path = Tables(spark, data_dir).path("link_lines")
    return loading.encode_link_ids(spark, source_path, scratch_path(spark, "encoded"))


ENCODE_LINK_IDS_SQL = build_statement(
    CRAWL_LINKS_CTE,
    """numbers AS (
        SELECT id, row_number() OVER (ORDER BY id) - 1 AS number
        FROM (SELECT src AS id FROM links UNION SELECT dst FROM links))""",
    """SELECT src, dst, s.number AS src_id, d.number AS dst_id
    FROM links JOIN numbers s ON s.id = src JOIN numbers d ON d.id = dst""",
)


def document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the document ID from each file name, returning null if it has none."""
    files_df = Tables(spark, data_dir).read("word_files")
    return files_df.select("path", words.document_id(col("path")).alias("id"))


DOCUMENT_ID_SQL = build_statement(
    WORD_GRAPH_CTE, "SELECT path, id FROM word_files LEFT JOIN files USING (path)"
)


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file's text into a word list, regardless of its file name."""
    files_df = Tables(spark, data_dir).read("word_files")
    return files_df.select("path", words.split_words(col("text")).alias("words"))


SPLIT_WORDS_SQL = r"""
    SELECT path, if(regexp_full_match(text, '\n+'), [],
                    string_split(regexp_replace(text, '\n+$', ''), chr(10))) AS words
    FROM word_files"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each file, including duplicates."""
    files_df = split_words(spark, data_dir)
    return files_df.select("path", words.word_count(col("words")).alias("n_words"))


WORD_COUNT_SQL = f"SELECT path, len(words) AS n_words FROM ({SPLIT_WORDS_SQL})"
