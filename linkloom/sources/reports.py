"""Text reports, rendered as a ``value`` column and written in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, lit

# Line formats and the columns for their placeholders. Downstream consumers depend on these.
RANK_LINE_FORMAT = "%s has rank: %s."
WORD_GRAPH_LINE_FORMATS = {
    "edges": ("NUMBER OF EDGES = %d", ["n_edges"]),
    "popular": ("MOST POPULAR VERTEX ID = %d", ["id"]),
    "average": ("Vertex ID: %d Average Number of Words: %d.0", ["id", "avg_words"]),
}
FRAMED_REPORTS = ("edges", "popular")
SEPARATOR_LINE = "-" * 62


def format_rank_report(ranks: DataFrame) -> DataFrame:
    """Format each ``(id, rank)`` row as a report line."""
    return ranks.select(format_string(RANK_LINE_FORMAT, "id", "rank").alias("value"))


def format_word_graph_report(result_df: DataFrame, report_type: str) -> DataFrame:
    """Format each result row as a report line; ``report_type`` is edges, popular or average."""
    template, columns = WORD_GRAPH_LINE_FORMATS[report_type]
    format_args = [col(column).cast("long") for column in columns]
    return result_df.select(format_string(template, *format_args).alias("value"))


def write_word_graph_report(result_df: DataFrame, report_type: str, path: str) -> None:
    """Write a word-graph report, wrapping each line in separators for ``FRAMED_REPORTS``."""
    lines = format_word_graph_report(result_df, report_type)
    if report_type in FRAMED_REPORTS:
        lines = lines.select(
            concat_ws("\n", lit(SEPARATOR_LINE), "value", lit(SEPARATOR_LINE))
        )
    lines.write.text(path)


def write_edge_list(edges: DataFrame, path: str) -> None:
    """Write edges as ``src<TAB>dst`` lines, compatible with the edge-list reader."""
    edges.select(concat_ws("\t", "src", "dst")).write.text(path)
