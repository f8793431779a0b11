"""Graph structure queries: profiles, triangles, components, distances and communities."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import measured
from linkloom.jobs.ranking import map_bow_tie
from linkloom.operators import (
    communities,
    components,
    cores,
    neighborhoods,
    paths,
    profiles,
    rollups,
    triangles,
)
from linkloom.operators.graph import build_property_graph
from linkloom.plans.scratch import scratch_path
from linkloom.queries.sql_parts import (
    CRAWL_LINKS_CTE,
    DISTINCT_FOLLOWS_CTE,
    ENDPOINT_DEGREES_CTE,
    ENDPOINTS_CTE,
    FOLLOWS_CTE,
    EDGE_LIST_CTE,
    ACCOUNTS_CTE,
    SIMPLE_FOLLOWS_CTE,
    UNDIRECTED_EDGES_CTE,
    host,
    min_label_propagation_cte,
    build_statement,
    to_utc_sql,
)
from linkloom.sources.tables import Tables


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the edge-list graph in one row.

    Covers graph size, duplicate edges, self-loops, mutual pairs, sinks and sources.
    """
    return profiles.graph_summary(Tables(spark, data_dir).edges())


GRAPH_SUMMARY_SQL = build_statement(
    EDGE_LIST_CTE,
    ENDPOINT_DEGREES_CTE,
    "pairs AS (SELECT DISTINCT src, dst FROM edges)",
    """SELECT count(*) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges,
           (SELECT count(*) FROM pairs) AS n_distinct_edges,
           (SELECT count(*) FROM pairs WHERE src = dst) AS n_self_loops,
           (SELECT count(*) FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src
            WHERE a.src < a.dst) AS n_mutual_pairs,
           count(*) FILTER (out_degree = 0) AS n_sinks,
           count(*) FILTER (in_degree = 0) AS n_sources,
           coalesce(max(out_degree), 0) AS max_out_degree,
           coalesce(max(in_degree), 0) AS max_in_degree
    FROM end_degrees""",
)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions of the edge-list graph."""
    return profiles.degree_distribution(Tables(spark, data_dir).edges())


DEGREE_DISTRIBUTION_SQL = build_statement(
    EDGE_LIST_CTE,
    ENDPOINT_DEGREES_CTE,
    """SELECT DISTINCT direction, degree,
           count(*) OVER (PARTITION BY direction, degree) AS n_vertices,
           cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS share_at_least
    FROM (SELECT 'out' AS direction, out_degree AS degree FROM end_degrees
          UNION ALL SELECT 'in', in_degree FROM end_degrees)""",
)


def graph_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts and follows added to the graph each month."""
    return profiles.growth_by_month(Tables(spark, data_dir).follows())


GRAPH_GROWTH_BY_MONTH_SQL = build_statement(
    FOLLOWS_CTE,
    f"""dated AS (
        SELECT src, dst, date_trunc('month', {to_utc_sql("created_at")})::DATE AS born
        FROM edges WHERE created_at IS NOT NULL)""",
    """births AS (
        SELECT min(born) AS month_start, true AS is_edge FROM dated GROUP BY src, dst
        UNION ALL
        SELECT min(born), false FROM (SELECT unnest([src, dst]) AS id, born FROM dated)
        GROUP BY id)""",
    """SELECT month_start, count(*) FILTER (is_edge) AS new_edges,
           count(*) FILTER (NOT is_edge) AS new_vertices,
           (sum(new_edges) OVER (ORDER BY month_start))::BIGINT AS total_edges,
           (sum(new_vertices) OVER (ORDER BY month_start))::BIGINT AS total_vertices
    FROM births GROUP BY month_start""",
)


def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate follows by source and destination region."""
    tables = Tables(spark, data_dir)
    return rollups.region_flows(tables.accounts("home_region"), tables.follows())


REGION_FLOWS_SQL = build_statement(
    DISTINCT_FOLLOWS_CTE,
    ACCOUNTS_CTE,
    """flows AS (
        SELECT coalesce(s.region, 'unknown') AS src_region,
               coalesce(d.region, 'unknown') AS dst_region,
               count(*) AS n_edges, count(DISTINCT src) AS n_followers
        FROM links LEFT JOIN people s ON s.id = src LEFT JOIN people d ON d.id = dst
        GROUP BY ALL)""",
    "SELECT *, n_edges / sum(n_edges) OVER (PARTITION BY src_region) AS share FROM flows",
)


def host_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crawl links into a weighted host-level graph."""
    return rollups.host_link_graph(Tables(spark, data_dir).links())


HOST_LINK_GRAPH_SQL = build_statement(
    CRAWL_LINKS_CTE,
    f"""SELECT {host("src")} AS src_host, {host("dst")} AS dst_host,
           count(*) AS n_links, count(DISTINCT src) AS n_src_pages
    FROM links WHERE src_host IS NOT NULL AND dst_host IS NOT NULL GROUP BY ALL""",
)

# Expand from the lower-degree endpoint so DuckDB does not enumerate every neighbor pair of a hub.
_COMMON_NEIGHBORS = """
wedges AS MATERIALIZED (
    SELECT a.src, a.dst, b.dst AS third
    FROM (SELECT DISTINCT src, dst
          FROM arcs JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst
          WHERE (s.degree, src) < (d.degree, dst)) a
    JOIN arcs b USING (src)),
common AS (
    SELECT unnest([w.src, w.dst]) AS src, unnest([w.dst, w.src]) AS dst, count(*) AS n_common
    FROM wedges w JOIN arcs c ON c.src = w.dst AND c.dst = third GROUP BY w.src, w.dst)"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's triangle count and local clustering coefficient."""
    return triangles.triangle_counts(Tables(spark, data_dir).follows())


TRIANGLE_COUNTS_SQL = build_statement(
    UNDIRECTED_EDGES_CTE,
    _COMMON_NEIGHBORS,
    """SELECT id, degree, (coalesce(sum(n_common), 0) // 2)::BIGINT AS triangles,
           2 * triangles / greatest(degree * (degree - 1), 1) AS clustering
    FROM degrees LEFT JOIN common ON id = src GROUP BY id, degree""",
)


def edge_neighbor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's neighborhood overlap, which distinguishes strong ties from bridges."""
    return triangles.edge_neighbor_overlap(Tables(spark, data_dir).follows())


EDGE_NEIGHBOR_OVERLAP_SQL = build_statement(
    UNDIRECTED_EDGES_CTE,
    SIMPLE_FOLLOWS_CTE,
    _COMMON_NEIGHBORS,
    "mutual AS (SELECT src, dst FROM links INTERSECT SELECT dst, src FROM links)",
    """SELECT src, dst, coalesce(c.n_common, 0) AS n_common,
           coalesce(c.n_common / (s.degree + d.degree - c.n_common), 0) AS overlap,
           mutual.src IS NOT NULL AS is_mutual
    FROM arcs LEFT JOIN common c USING (src, dst) LEFT JOIN mutual USING (src, dst)
    JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst WHERE src < dst""",
)


def follow_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five follow recommendations per account, ranked by two-hop path count."""
    return neighborhoods.follow_recommendations(Tables(spark, data_dir).follows())


FOLLOW_RECOMMENDATIONS_SQL = build_statement(
    SIMPLE_FOLLOWS_CTE,
    """paths AS (
        SELECT a.src, b.dst, count(*) AS n_paths
        FROM links a JOIN links b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL)""",
    """SELECT src AS id,
           (row_number() OVER (PARTITION BY src ORDER BY n_paths DESC, dst))::INT AS position,
           dst AS candidate_id, n_paths
    FROM paths ANTI JOIN links USING (src, dst) QUALIFY position <= 5""",
)


def landmark_ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the neighbors, internal edges and boundary edges of each landmark's ego network."""
    tables = Tables(spark, data_dir)
    return neighborhoods.ego_networks(tables.follows(), tables.landmarks())


LANDMARK_EGO_NETWORKS_SQL = build_statement(
    UNDIRECTED_EDGES_CTE,
    """SELECT account_id AS landmark_id, count(DISTINCT a.dst) AS n_neighbors,
           count(c.dst) // 2 AS inner_edges,
           count(*) FILTER (c.dst IS NULL AND b.dst <> account_id) AS outer_edges
    FROM landmarks LEFT JOIN arcs a ON a.src = account_id LEFT JOIN arcs b ON b.src = a.dst
    LEFT JOIN arcs c ON c.src = account_id AND c.dst = b.dst GROUP BY account_id""",
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account with its weakly connected component."""
    tables = Tables(spark, data_dir)
    return components.connected_components(
        build_property_graph(tables.accounts(), tables.follows())
    )


CONNECTED_COMPONENTS_SQL = build_statement(
    FOLLOWS_CTE,
    ENDPOINTS_CTE,
    UNDIRECTED_EDGES_CTE,
    "everyone AS (SELECT id FROM ends UNION SELECT account_id FROM accounts)",
    min_label_propagation_cte("labels", "everyone", "arcs"),
    """SELECT id, label AS component, count(*) OVER (PARTITION BY label) AS component_size
    FROM labels""",
)


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the edge-list graph."""
    return components.strongly_connected_components(Tables(spark, data_dir).edges())


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank sinks: groups of pages that accumulate rank because no link leaves the group."""
    return components.find_rank_sinks(Tables(spark, data_dir).links())


def crawl_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled page by bow-tie region: core, upstream, downstream or other."""
    input_path = Tables(spark, data_dir).path("link_lines")
    return map_bow_tie(spark, input_path, scratch_path(spark, "bow-tie"))


def landmark_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path hop count from each account to each landmark."""
    tables = Tables(spark, data_dir)
    return paths.landmark_hops(tables.follows(), tables.landmarks())


LANDMARK_HOPS_SQL = build_statement(
    SIMPLE_FOLLOWS_CTE,
    """reached(landmark_id, id, hops) USING KEY (landmark_id, id) AS (
        SELECT account_id, account_id, 0 FROM landmarks
        UNION ALL
        SELECT DISTINCT news.landmark_id, src, news.hops + 1
        FROM reached news JOIN links ON dst = news.id
        ANTI JOIN recurring.reached old ON old.landmark_id = news.landmark_id AND old.id = src)""",
    "SELECT * FROM reached",
)


def nearest_landmark_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance from the nearest landmark, with edge cost ``1 / weight``."""
    tables = Tables(spark, data_dir)
    return paths.nearest_landmark_distance(tables.follows(), tables.landmarks())


NEAREST_LANDMARK_DISTANCE_SQL = build_statement(
    FOLLOWS_CTE,
    """reached(id, distance) USING KEY (id) AS (
        SELECT account_id, 0::DOUBLE FROM landmarks
        UNION ALL
        SELECT dst, min(news.distance + 1 / weight) AS offer
        FROM reached news JOIN edges ON src = news.id AND weight > 0
        LEFT JOIN recurring.reached old ON old.id = dst
        GROUP BY dst HAVING offer < coalesce(min(old.distance), 'infinity'))""",
    "SELECT * FROM reached",
)


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities using ten iterations of label propagation."""
    return communities.label_propagation(Tables(spark, data_dir).follows())


LABEL_PROPAGATION_SQL = build_statement(
    UNDIRECTED_EDGES_CTE,
    """steps(step, id, community) AS (
        SELECT 0, id, id FROM degrees
        UNION ALL
        SELECT step + 1, dst, community FROM steps JOIN arcs ON id = src
        WHERE step < 10 GROUP BY step, dst, community
        QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1)""",
    """SELECT id, community, count(*) OVER (PARTITION BY community) AS community_size
    FROM steps WHERE step = 10""",
)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's k-core number, which separates the dense core from the periphery."""
    return cores.core_numbers(Tables(spark, data_dir).follows())


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the follow graph into high-modularity communities using the Louvain method."""
    return measured.find_communities(
        spark, data_dir, scratch_path(spark, "communities")
    )
