"""Shared common table expressions (CTEs) for building the DuckDB reference queries.

Each definition is reimplemented in plain SQL, without the library's optimizations.
"""


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{final_select}"


PARSED_EDGE_LINES_CTE = r"""
edge_fields AS (
    SELECT *, regexp_extract(
        line, '^([+-]?[0-9]+)[[:space:]]+([+-]?[0-9]+)(?:[[:space:]]|$)', ['a', 'b']) AS fields
    FROM edge_lines),
parsed AS (
    SELECT file_name, line_no, line,
           TRY_CAST(fields.a AS BIGINT) AS src, TRY_CAST(fields.b AS BIGINT) AS dst,
           src IS NOT NULL AND dst IS NOT NULL AS is_edge
    FROM edge_fields)"""

EDGE_LIST_CTE = (
    f"{PARSED_EDGE_LINES_CTE},\nedges AS (SELECT src, dst FROM parsed WHERE is_edge)"
)

CRAWL_LINKS_CTE = r"""
link_fields AS (
    SELECT *, regexp_extract(
        line, '^([^[:space:]]*)[[:space:]]+([^[:space:]]+)', ['a', 'b']) AS fields
    FROM link_lines),
crawled AS (
    SELECT file_name, line_no, fields.a AS src, fields.b AS dst
    FROM link_fields WHERE fields.b <> ''),
links AS (SELECT DISTINCT src, dst FROM crawled)"""

FOLLOWS_CTE = (
    "\nedges AS (SELECT * FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
)
DISTINCT_FOLLOWS_CTE = f"{FOLLOWS_CTE},\nlinks AS (SELECT DISTINCT src, dst FROM edges)"
SIMPLE_FOLLOWS_CTE = (
    "\nlinks AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst)"
)

UNDIRECTED_EDGES_CTE = """
arcs AS (
    SELECT src, dst FROM follow_edges WHERE src <> dst
    UNION SELECT dst, src FROM follow_edges WHERE src <> dst),
degrees AS (SELECT src AS id, count(*) AS degree FROM arcs GROUP BY src)"""

ENDPOINTS_CTE = "\nends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"

ENDPOINT_DEGREES_CTE = """
end_degrees AS (
    SELECT id, sum(leaving)::BIGINT AS out_degree, sum(1 - leaving)::BIGINT AS in_degree
    FROM (SELECT src AS id, 1 AS leaving FROM edges UNION ALL SELECT dst, 0 FROM edges)
    GROUP BY id)"""

ACCOUNTS_CTE = """
people AS (
    SELECT DISTINCT account_id AS id, handle, n_words,
           nullif(lower(trim(home_region, ' ')), '') AS region
    FROM accounts)"""

VALID_CHANGES_CTE = """
changes AS (
    SELECT DISTINCT * FROM edge_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
      AND change_kind IN ('add', 'remove')),
deciding AS (
    SELECT *, count(*) OVER (PARTITION BY src, dst) AS n_changes FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

CHANGED_FILES_CTE = """
last_changes AS (
    SELECT path, text FROM word_file_changes
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) = 1),
changed_files AS (
    SELECT path, text FROM word_files WHERE path NOT IN (SELECT path FROM last_changes)
    UNION ALL SELECT path, text FROM last_changes WHERE text IS NOT NULL)"""

PROSE_CTE = r"""
prose AS (
    SELECT doc_id AS id, regexp_extract_all(coalesce(text, ''), '[^ \t\r\n]+') AS words
    FROM documents),
sizes AS (SELECT id, len(words) AS n_words FROM prose),
postings AS (SELECT DISTINCT id, unnest(words) AS word FROM prose)"""


def word_graph_ctes(source_table: str = "word_files", prefix: str = "") -> str:
    """Build the ``files``, ``sizes``, ``postings``, ``word_edges`` and ``totals`` CTEs.

    ``prefix`` is prepended to each CTE name.
    """
    return rf"""
{prefix}files AS (
    SELECT *, TRY_CAST(regexp_extract(path, 'words_(-?[0-9]+)\.txt$', 1) AS BIGINT) AS id,
           CASE WHEN text <> '' AND rtrim(text, chr(10)) = '' THEN []
                ELSE string_split(rtrim(text, chr(10)), chr(10)) END AS words
    FROM {source_table} WHERE id IS NOT NULL),
{prefix}sizes AS (SELECT id, sum(len(words))::BIGINT AS n_words FROM {prefix}files GROUP BY id),
{prefix}postings AS (SELECT DISTINCT id, unnest(words) AS word FROM {prefix}files),
{prefix}word_edges AS (
    SELECT a.id AS src, b.id AS dst, s.n_words AS src_n_words, d.n_words AS dst_n_words,
           list(a.word ORDER BY a.word) AS shared_words
    FROM {prefix}postings a JOIN {prefix}postings b ON a.word = b.word AND a.id <> b.id
    JOIN {prefix}sizes s ON s.id = a.id JOIN {prefix}sizes d ON d.id = b.id
    GROUP BY ALL),
{prefix}totals AS (
    SELECT src AS id, count(*) AS degree, sum(dst_n_words)::BIGINT AS total_words
    FROM {prefix}word_edges GROUP BY src)"""


WORD_GRAPH_CTE = word_graph_ctes()

LINK_RANK_STEPS_CTE = """
fanned AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS n FROM links),
link_steps(step, id, rank) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM links
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(rank / n)
    FROM link_steps JOIN fanned ON id = src WHERE step < 20 GROUP BY step, dst)"""


def graph_rank_steps_cte(
    run_edges_sql: str = "SELECT 0, src, dst, 0.15 FROM edges",
) -> str:
    """Build the ``graph_steps(step, run, id, rank)`` CTE: 20 iterations of multigraph PageRank.

    ``run_edges_sql`` must select a run label, the edge's source and destination, and the
    reset probability.
    """
    return f"""
run_edges(run, src, dst, p) AS ({run_edges_sql}),
inflows AS (
    SELECT run, p, src, dst, 1 / count(*) OVER (PARTITION BY run, src) AS share FROM run_edges
    UNION ALL
    SELECT run, p, id, id, NULL FROM (
        SELECT run, p, src AS id FROM run_edges UNION SELECT run, p, dst FROM run_edges)),
graph_steps(step, run, id, rank) AS (
    SELECT 0, run, dst, if(dst = -1, p, 0)::DOUBLE FROM inflows WHERE share IS NULL
    UNION ALL
    SELECT step + 1, i.run, dst, coalesce(p + (1 - p) * sum(rank * share), max(rank))
    FROM graph_steps s JOIN inflows i ON s.run = i.run AND id = src
    WHERE step < 20 GROUP BY step, i.run, dst, p)"""


def min_label_propagation_cte(name: str, vertex_table: str, edge_table: str) -> str:
    """Build a recursive ``name(id, label)`` CTE for minimum-label propagation.

    Each vertex is labeled with the smallest id that can reach it through ``edge_table``.
    """
    return f"""
{name}(id, label) USING KEY (id) AS (
    SELECT id, id FROM {vertex_table}
    UNION ALL
    SELECT a.dst, min(news.label)
    FROM {name} news JOIN {edge_table} a ON a.src = news.id JOIN recurring.{name} old ON old.id = a.dst
    WHERE news.label < old.label GROUP BY a.dst)"""


def host(column: str) -> str:
    """Return a SQL expression for a URL column's lowercase host, or null if not HTTP(S)."""
    return f"""CASE WHEN regexp_matches({column}, '^https?://') THEN translate(
        regexp_extract({column}, '^https?://([^/:?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END"""


def to_utc_sql(column: str) -> str:
    """Return a SQL expression that converts a timestamp column to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"
