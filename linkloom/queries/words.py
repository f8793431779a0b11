"""Queries over the shared-word graphs built from word files and prose documents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from linkloom.functions.words import word_count
from linkloom.jobs import word_graph as jobs
from linkloom.jobs.stored_words import WordGraphStore
from linkloom.operators import graph as graph_ops
from linkloom.operators import prose, word_analytics, word_structure, words
from linkloom.operators.folded import FoldedGraph
from linkloom.plans.scratch import scratch_path
from linkloom.queries.sql_parts import (
    CHANGED_FILES_CTE,
    PROSE_CTE,
    WORD_GRAPH_CTE,
    graph_rank_steps_cte,
    min_label_propagation_cte,
    build_statement,
    word_graph_ctes,
)
from linkloom.sources import reports
from linkloom.sources.tables import Tables

IDS_PER_PAGE = 20


def _source_and_output_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return Tables(spark, data_dir).path("word_files"), scratch_path(spark, "word-graph")


def _load_compressed_graph(spark: SparkSession, data_dir: str) -> FoldedGraph:
    return FoldedGraph.from_files(Tables(spark, data_dir).word_files())


def word_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the graph, and return its edges with source and destination word counts."""
    graph = jobs.build_word_graph(spark, *_source_and_output_paths(spark, data_dir))
    edges = graph_ops.triplets(graph)
    return edges.select("src", "dst", "src_n_words", "dst_n_words", "shared_words")


WORD_GRAPH_SQL = build_statement(WORD_GRAPH_CTE, "SELECT * FROM word_edges")


def count_larger_source_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and report the edges whose source has more words than their destination."""
    return jobs.report_larger_source_edges(
        spark, *_source_and_output_paths(spark, data_dir)
    )


COUNT_LARGER_SOURCE_EDGES_SQL = build_statement(
    WORD_GRAPH_CTE,
    "SELECT count(*) AS n_edges FROM word_edges WHERE src_n_words > dst_n_words",
)


def popular_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and report the documents with the most words."""
    return jobs.report_popular_vertices(
        spark, *_source_and_output_paths(spark, data_dir)
    )


POPULAR_VERTICES_SQL = build_statement(
    WORD_GRAPH_CTE,
    "SELECT * FROM sizes WHERE n_words = (SELECT max(n_words) FROM sizes)",
)


def average_neighbor_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and report the truncated mean word count of each document's neighbors."""
    return jobs.report_average_neighbor_words(
        spark, *_source_and_output_paths(spark, data_dir)
    )


AVERAGE_NEIGHBOR_WORDS_SQL = build_statement(
    WORD_GRAPH_CTE,
    "SELECT id, (total_words // degree)::DOUBLE AS avg_words FROM totals",
)


def word_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three reports in one run, and return their lines."""
    results = jobs.report_word_graph(spark, *_source_and_output_paths(spark, data_dir))
    report_dfs = [
        reports.format_word_graph_report(result, kind)
        .select(lit(kind), "value")
        .toDF("report", "line")
        for kind, result in results.items()
    ]
    return reduce(DataFrame.union, report_dfs)


WORD_GRAPH_REPORT_SQL = f"""
    SELECT 'edges' AS report, 'NUMBER OF EDGES = ' || n_edges AS line
    FROM ({COUNT_LARGER_SOURCE_EDGES_SQL})
    UNION ALL SELECT 'popular', 'MOST POPULAR VERTEX ID = ' || id FROM ({POPULAR_VERTICES_SQL})
    UNION ALL
    SELECT 'average', 'Vertex ID: ' || id || ' Average Number of Words: ' || avg_words
    FROM ({AVERAGE_NEIGHBOR_WORDS_SQL})"""


def word_graph_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply file changes to a stored graph, and return the pairs whose shared words changed."""
    tables = Tables(spark, data_dir)
    store = WordGraphStore(spark, scratch_path(spark, "word-graph"))
    store.load(tables.read("word_files"))
    changed_edges = store.apply(tables.read("word_file_changes"))
    count_cols = [
        word_count(coalesce(name, array())) for name in ("old_words", "new_words")
    ]
    return changed_edges.select("src", "dst", *count_cols).toDF(
        "src", "dst", "old_shared", "new_shared"
    )


WORD_GRAPH_UPDATE_SQL = build_statement(
    WORD_GRAPH_CTE,
    CHANGED_FILES_CTE,
    word_graph_ctes("changed_files", "new_"),
    """SELECT src, dst, coalesce(len(o.shared_words), 0) AS old_shared,
           coalesce(len(n.shared_words), 0) AS new_shared
    FROM word_edges o FULL JOIN new_word_edges n USING (src, dst)
    WHERE src < dst AND o.shared_words IS DISTINCT FROM n.shared_words""",
)


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence."""
    return words.explode_words(Tables(spark, data_dir).word_files())


EXPLODE_WORDS_SQL = build_statement(
    WORD_GRAPH_CTE, "SELECT id, unnest(words) AS word FROM files"
)


def word_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in each document."""
    return words.word_occurrences(Tables(spark, data_dir).word_files())


WORD_POSTINGS_SQL = (
    f"SELECT *, count(*) AS occurrences FROM ({EXPLODE_WORDS_SQL}) GROUP BY ALL"
)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with the sorted ids of the documents that contain it."""
    return words.inverted_index(
        words.file_postings(Tables(spark, data_dir).word_files())
    )


INVERTED_INDEX_SQL = build_statement(
    WORD_GRAPH_CTE,
    "SELECT word, list(id ORDER BY id) AS ids, count(*) AS n_documents FROM postings GROUP BY word",
)


def inverted_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the inverted index at ``IDS_PER_PAGE`` ids per row to handle very frequent words."""
    postings = words.file_postings(Tables(spark, data_dir).word_files())
    return words.inverted_index_pages(postings, IDS_PER_PAGE)


INVERTED_INDEX_PAGES_SQL = build_statement(
    WORD_GRAPH_CTE,
    f"""SELECT word, n // {IDS_PER_PAGE} AS page, list(id ORDER BY id) AS ids
    FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY id) - 1 AS n FROM postings)
    GROUP BY ALL""",
)


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ordered document pair and shared word."""
    return words.word_pairs(words.word_postings(Tables(spark, data_dir).word_files()))


WORD_PAIRS_SQL = build_statement(
    WORD_GRAPH_CTE, "SELECT unnest(shared_words) AS word, src, dst FROM word_edges"
)


def shared_word_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's edges with their shared words, without saving the graph."""
    return words.word_graph(Tables(spark, data_dir).word_files()).edges


SHARED_WORD_EDGES_SQL = build_statement(
    WORD_GRAPH_CTE, "SELECT src, dst, shared_words FROM word_edges"
)


def word_link_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges that depend solely on each word in the boilerplate-heavy ticket files."""
    source = Tables(spark, data_dir).path("ticket_files")
    return jobs.measure_word_impact(spark, source, scratch_path(spark, "word-impact"))


def word_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document pairs by word document frequency to estimate the graph size up front."""
    return words.word_fanout_profile(
        words.word_postings(Tables(spark, data_dir).word_files())
    )


WORD_FANOUT_PROFILE_SQL = build_statement(
    WORD_GRAPH_CTE,
    """profile AS (
        SELECT frequency, count(*) AS n_distinct_words,
               count(*) * frequency * (frequency - 1) AS n_pairs
        FROM (SELECT count(*) AS frequency FROM postings GROUP BY word) GROUP BY frequency)""",
    "SELECT *, (sum(n_pairs) OVER (ORDER BY frequency))::BIGINT AS pairs_up_to FROM profile",
)


def neighbor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's neighbor count and their total and untruncated mean word count."""
    totals = word_analytics.neighbor_word_totals(
        _load_compressed_graph(spark, data_dir)
    )
    return totals.withColumn("mean_words", col("total_words") / col("n_neighbors"))


NEIGHBOR_TOTALS_SQL = build_statement(
    WORD_GRAPH_CTE,
    "SELECT id, degree AS n_neighbors, total_words, total_words / degree AS mean_words FROM totals",
)


def max_degree_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents tied for the highest degree."""
    degrees = word_analytics.document_degrees(_load_compressed_graph(spark, data_dir))
    return word_analytics.max_degree_vertices(degrees)


MAX_DEGREE_VERTICES_SQL = build_statement(
    WORD_GRAPH_CTE,
    "SELECT id, degree AS out_degree FROM totals WHERE degree = (SELECT max(degree) FROM totals)",
)


def max_degree_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document with the highest degree, breaking ties by lowest id."""
    degrees = word_analytics.document_degrees(_load_compressed_graph(spark, data_dir))
    return word_analytics.max_degree_vertex(degrees)


MAX_DEGREE_VERTEX_SQL = f"SELECT * FROM ({MAX_DEGREE_VERTICES_SQL}) ORDER BY id LIMIT 1"


def max_words_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document with the most words, breaking ties by lowest id."""
    documents = words.document_sizes(Tables(spark, data_dir).word_files())
    return word_analytics.max_words_vertex(documents)


MAX_WORDS_VERTEX_SQL = f"SELECT * FROM ({POPULAR_VERTICES_SQL}) ORDER BY id LIMIT 1"


def leading_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top document by degree, by word count, and by degree then word count."""
    return word_analytics.top_vertices_by_measure(
        _load_compressed_graph(spark, data_dir)
    )


LEADING_VERTICES_SQL = build_statement(
    WORD_GRAPH_CTE,
    """measured AS (
        SELECT id, coalesce(degree, 0) AS out_degree, n_words
        FROM sizes LEFT JOIN totals USING (id))""",
    """(SELECT 'words' AS measure, * FROM measured ORDER BY n_words DESC, id LIMIT 1)
    UNION ALL (SELECT 'degree', * FROM measured WHERE out_degree > 0
               ORDER BY out_degree DESC, id LIMIT 1)
    UNION ALL (SELECT 'degree_then_words', * FROM measured WHERE out_degree > 0
               ORDER BY out_degree DESC, n_words DESC, id LIMIT 1)""",
)


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top five neighbors by Jaccard similarity."""
    return word_analytics.related_documents(Tables(spark, data_dir).word_files())


RELATED_DOCUMENTS_SQL = build_statement(
    WORD_GRAPH_CTE,
    "vocabularies AS (SELECT id, count(*) AS n FROM postings GROUP BY id)",
    """scored AS (
        SELECT src AS id, dst AS related_id, len(shared_words) AS n_shared,
               n_shared / (s.n + d.n - n_shared) AS similarity
        FROM word_edges JOIN vocabularies s ON s.id = src JOIN vocabularies d ON d.id = dst)""",
    """SELECT id,
           (row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related_id))::INT
               AS position,
           related_id, n_shared, similarity
    FROM scored QUALIFY position <= 5""",
)


def word_count_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's assortativity by word count and by degree."""
    return word_analytics.word_count_assortativity(
        _load_compressed_graph(spark, data_dir)
    )


WORD_COUNT_ASSORTATIVITY_SQL = build_statement(
    WORD_GRAPH_CTE,
    """SELECT count(*) AS n_edges, count(*) FILTER (src_n_words = dst_n_words) AS n_equal_edges,
           nullif(corr(src_n_words, dst_n_words), 'nan') AS words_correlation,
           nullif(corr(s.degree, d.degree), 'nan') AS degree_correlation
    FROM word_edges JOIN totals s ON s.id = src JOIN totals d ON d.id = dst""",
)


def word_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every document in the shared-word graph."""
    return word_structure.document_ranks(_load_compressed_graph(spark, data_dir))


WORD_GRAPH_PAGERANK_SQL = build_statement(
    WORD_GRAPH_CTE,
    graph_rank_steps_cte("SELECT 0, src, dst, 0.15 FROM word_edges"),
    """SELECT id, coalesce(rank, if(id = -1, 0.15, 0)) AS rank
    FROM sizes LEFT JOIN (FROM graph_steps WHERE step = 20) USING (id)""",
)


def word_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the shared-word graph."""
    return word_structure.document_components(Tables(spark, data_dir).word_files())


WORD_GRAPH_COMPONENTS_SQL = build_statement(
    WORD_GRAPH_CTE,
    min_label_propagation_cte("labels", "sizes", "word_edges"),
    """SELECT id, label AS component, count(*) OVER (PARTITION BY label) AS component_size
    FROM labels""",
)


def word_graph_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents so that many words are shared within clusters and few between them."""
    return word_structure.document_clusters(Tables(spark, data_dir).word_files())


def prose_rare_word_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse graph of prose documents from words with a document frequency of at most 20."""
    return words.build_rare_word_edges(
        words.file_postings(Tables(spark, data_dir).prose())
    )


PROSE_RARE_WORD_GRAPH_SQL = build_statement(
    PROSE_CTE,
    "rare AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM postings QUALIFY n <= 20)",
    """SELECT a.id AS src, b.id AS dst, count(*) AS n_shared,
           min({'n': a.n, 'word': a.word}).word AS rarest_word
    FROM rare a JOIN rare b ON a.word = b.word AND a.id < b.id GROUP BY a.id, b.id""",
)


def prose_neighbor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact neighbor counts and averages for the dense graph of prose documents."""
    return prose.prose_neighbor_totals(Tables(spark, data_dir).prose())


PROSE_NEIGHBOR_TOTALS_SQL = build_statement(
    PROSE_CTE,
    """neighbors AS (
        SELECT DISTINCT a.id, b.id AS other
        FROM postings a JOIN postings b ON a.word = b.word AND a.id <> b.id)""",
    """SELECT s.id, s.n_words, count(other) AS n_neighbors,
           count(*) FILTER (o.n_words < s.n_words) AS n_smaller,
           (sum(o.n_words) // nullif(count(other), 0))::DOUBLE AS avg_words
    FROM sizes s LEFT JOIN neighbors USING (id) LEFT JOIN sizes o ON o.id = other
    GROUP BY s.id, s.n_words""",
)
