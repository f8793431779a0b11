"""Property graph queries on the follow graph, and incremental updates to its stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from linkloom.functions.names import region_name
from linkloom.jobs.loading import write_account_graph
from linkloom.jobs.stored_graph import EdgeStore, VertexStore
from linkloom.operators import edges as edge_ops
from linkloom.operators import graph as graph_ops
from linkloom.operators.graph import Graph
from linkloom.plans.scratch import scratch_path
from linkloom.queries.sql_parts import (
    CRAWL_LINKS_CTE,
    DISTINCT_FOLLOWS_CTE,
    ENDPOINT_DEGREES_CTE,
    ENDPOINTS_CTE,
    FOLLOWS_CTE,
    EDGE_LIST_CTE,
    ACCOUNTS_CTE,
    VALID_CHANGES_CTE,
    build_statement,
)
from linkloom.sources.tables import Tables

NEIGHBORS_PER_PAGE = 100


def _load_follow_graph(spark: SparkSession, data_dir: str, *attributes: str) -> Graph:
    tables = Tables(spark, data_dir)
    return Graph(
        tables.accounts(*attributes), tables.follows().select("src", "dst", "weight")
    )


def property_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the follow graph and return its vertices, with defaults for unknown endpoints."""
    tables = Tables(spark, data_dir)
    accounts = tables.accounts("handle", "n_words")
    edges = tables.read("follow_edges")
    return write_account_graph(accounts, edges, scratch_path(spark, "graph")).vertices


PROPERTY_GRAPH_SQL = build_statement(
    FOLLOWS_CTE,
    ENDPOINTS_CTE,
    ACCOUNTS_CTE,
    """SELECT id, handle, n_words, false AS is_default FROM people
    UNION ALL SELECT id, 'default_vertex', 0, true FROM ends ANTI JOIN people USING (id)""",
)


def join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge word count updates into the stored vertices and return the old and new values."""
    graph = _load_follow_graph(spark, data_dir, "n_words")
    vertex_store = VertexStore(spark, scratch_path(spark, "accounts"))
    vertex_store.load(graph.vertices)
    vertex_store.apply(Tables(spark, data_dir).read("account_updates"))
    updated_graph = vertex_store.overlay(
        graph_ops.map_vertices(graph, old_n_words=col("n_words"))
    )
    return updated_graph.vertices.select("id", "old_n_words", "n_words", "update_id")


JOIN_VERTICES_SQL = build_statement(
    ACCOUNTS_CTE,
    """winners AS (
        SELECT * FROM account_updates WHERE n_words IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY account_id ORDER BY updated_at DESC, update_id DESC) = 1)""",
    """SELECT id, p.n_words AS old_n_words, coalesce(w.n_words, p.n_words) AS n_words, update_id
    FROM people p LEFT JOIN winners w ON id = account_id""",
)


def merge_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed of follows and unfollows to the stored edges."""
    tables = Tables(spark, data_dir)
    edge_store = EdgeStore(spark, scratch_path(spark, "follows"))
    edge_store.load(tables.follows())
    return edge_store.apply(tables.read("edge_changes"))


MERGE_EDGE_CHANGES_SQL = build_statement(
    DISTINCT_FOLLOWS_CTE,
    VALID_CHANGES_CTE,
    """SELECT src, dst, links.src IS NULL AS is_new, change_id
    FROM links FULL JOIN deciding USING (src, dst) WHERE coalesce(change_kind, 'add') = 'add'""",
)


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate follow edges, aggregating their count, total weight and earliest timestamp."""
    return edge_ops.deduplicate_edges(
        Tables(spark, data_dir).follows(),
        n_edges=count("*"),
        total_weight=F.sum("weight"),
        first_at=F.min("created_at"),
    )


DISTINCT_EDGES_SQL = build_statement(
    FOLLOWS_CTE,
    """SELECT src, dst, count(*) AS n_edges, sum(weight)::BIGINT AS total_weight,
           min(created_at) AS first_at
    FROM edges GROUP BY src, dst""",
)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted list of distinct link targets for each crawled page."""
    return edge_ops.adjacency_lists(Tables(spark, data_dir).links())


ADJACENCY_LISTS_SQL = build_statement(
    CRAWL_LINKS_CTE,
    """SELECT src, list(dst ORDER BY dst) AS neighbors, count(*) AS out_degree
    FROM links GROUP BY src""",
)


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate adjacency lists into rows of at most 100 targets, to support any out-degree."""
    return edge_ops.paginate_adjacency_lists(
        Tables(spark, data_dir).links(), NEIGHBORS_PER_PAGE
    )


ADJACENCY_PAGES_SQL = build_statement(
    CRAWL_LINKS_CTE,
    "numbered AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY dst) - 1 AS n FROM links)",
    f"""SELECT src, n // {NEIGHBORS_PER_PAGE} AS page, list(dst ORDER BY dst) AS neighbors
    FROM numbered GROUP BY ALL""",
)


def edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vertex IDs in the edge lists."""
    return edge_ops.edge_endpoints(Tables(spark, data_dir).edges())


EDGE_ENDPOINTS_SQL = build_statement(
    EDGE_LIST_CTE, ENDPOINTS_CTE, "SELECT id FROM ends"
)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each source vertex in the edge lists."""
    return graph_ops.out_degrees(Graph.from_edges(Tables(spark, data_dir).edges()))


OUT_DEGREES_SQL = build_statement(
    EDGE_LIST_CTE, "SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src"
)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree and in-degree of every account and edge endpoint, including zeros."""
    return graph_ops.vertex_degrees(_load_follow_graph(spark, data_dir))


VERTEX_DEGREES_SQL = build_statement(
    FOLLOWS_CTE,
    ENDPOINT_DEGREES_CTE,
    ACCOUNTS_CTE,
    """SELECT * FROM end_degrees
    UNION ALL SELECT id, 0, 0 FROM people ANTI JOIN end_degrees USING (id)""",
)


def outer_join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its out-degree, defaulting to 0."""
    graph = _load_follow_graph(spark, data_dir, "handle")
    degrees = graph_ops.out_degrees(graph)
    return graph_ops.outer_join_vertices(graph, degrees, {"out_degree": 0}).vertices


OUTER_JOIN_VERTICES_SQL = build_statement(
    FOLLOWS_CTE,
    ACCOUNTS_CTE,
    """SELECT id, handle, count(src) AS out_degree
    FROM people LEFT JOIN edges ON id = src GROUP BY ALL""",
)


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each account's region and fill null word counts with 0."""
    return graph_ops.map_vertices(
        _load_follow_graph(spark, data_dir, "home_region", "n_words"),
        home_region=region_name(col("home_region")),
        n_words=coalesce("n_words", lit(0)),
    ).vertices


MAP_VERTICES_SQL = build_statement(
    ACCOUNTS_CTE,
    """SELECT id, coalesce(region, 'unknown') AS home_region, coalesce(n_words, 0) AS n_words
    FROM people""",
)


def filter_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with a positive word count."""
    graph = _load_follow_graph(spark, data_dir, "handle", "n_words")
    return graph_ops.filter_vertices(graph, col("n_words") > 0)


FILTER_VERTICES_SQL = build_statement(
    ACCOUNTS_CTE, "SELECT id, handle, n_words FROM people WHERE n_words > 0"
)


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each follow edge with its transition weight, 1 / source out-degree."""
    return graph_ops.with_transition_weights(_load_follow_graph(spark, data_dir)).edges


EDGE_WEIGHTS_SQL = build_statement(
    FOLLOWS_CTE,
    "SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight FROM edges",
)


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each follow edge with the handle and word count of both endpoints."""
    return graph_ops.triplets(_load_follow_graph(spark, data_dir, "handle", "n_words"))


TRIPLETS_SQL = build_statement(
    FOLLOWS_CTE,
    ACCOUNTS_CTE,
    """SELECT src, dst, weight, s.handle AS src_handle, s.n_words AS src_n_words,
           d.handle AS dst_handle, d.n_words AS dst_n_words
    FROM edges LEFT JOIN people s ON s.id = src LEFT JOIN people d ON d.id = dst""",
)


def map_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each follow edge with the destination's word count minus the source's."""
    graph = _load_follow_graph(spark, data_dir, "n_words")
    return graph_ops.map_triplets(
        graph, word_gap=col("dst_n_words") - col("src_n_words")
    ).edges


MAP_TRIPLETS_SQL = f"""
    SELECT src, dst, weight, dst_n_words - src_n_words AS word_gap FROM ({TRIPLETS_SQL})"""


def filter_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow edges whose source has a higher word count than their destination."""
    src_has_more_words = col("src_n_words") > col("dst_n_words")
    graph = _load_follow_graph(spark, data_dir, "n_words")
    return graph_ops.filter_triplets(graph, src_has_more_words).drop("weight")


FILTER_TRIPLETS_SQL = f"""
    SELECT src, dst, src_n_words, dst_n_words FROM ({TRIPLETS_SQL})
    WHERE src_n_words > dst_n_words"""


def filtered_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive-weight follow edges whose endpoints both have a positive word count."""
    graph = _load_follow_graph(spark, data_dir, "n_words")
    return graph_ops.subgraph(graph, col("n_words") > 0, col("weight") > 0).edges


FILTERED_SUBGRAPH_SQL = f"""
    SELECT src, dst, weight FROM ({TRIPLETS_SQL})
    WHERE weight > 0 AND src_n_words > 0 AND dst_n_words > 0"""


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's word count evenly over its out-edges and aggregate by destination."""
    graph = _load_follow_graph(spark, data_dir, "n_words")
    return graph_ops.aggregate_messages(
        graph_ops.outer_join_vertices(graph, graph_ops.out_degrees(graph)),
        message=col("src_n_words") / col("src_out_degree"),
        n_messages=count("*"),
        total=F.sum("message"),
        largest=F.max("message"),
    )


AGGREGATE_MESSAGES_SQL = f"""
    SELECT dst AS id, count(*) AS n_messages, sum(message) AS total, max(message) AS largest
    FROM (SELECT dst, src_n_words / count(*) OVER (PARTITION BY src) AS message
          FROM ({TRIPLETS_SQL}))
    WHERE message IS NOT NULL GROUP BY dst"""
