"""Jobs that build the shared-word graph and its reports from a directory or table of word files."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.folded import FoldedGraph
from linkloom.operators.graph import Graph
from linkloom.operators.word_analytics import (
    average_neighbor_words,
    count_larger_source_edges,
    max_words_vertices,
    word_link_impact,
)
from linkloom.operators.words import document_sizes, repeated_ids, word_graph
from linkloom.plans.concurrent import meanwhile
from linkloom.plans.scratch import stage
from linkloom.sources.folders import child
from linkloom.sources.parquet import save_graph, save_table
from linkloom.sources.reports import write_word_graph_report
from linkloom.sources.word_files import read_word_files


def _write_report(result: DataFrame, report_type: str, output: str) -> DataFrame:
    result = stage(result)
    write_word_graph_report(result, report_type, child(output, report_type))
    return result


def build_word_graph(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> Graph:
    """Write the graph to ``vertices`` and ``edges``, and duplicate ids to ``repeated_ids``."""
    files = read_word_files(spark, source).admit(output, strict)
    with meanwhile(
        spark, lambda: save_table(repeated_ids(files), child(output, "repeated_ids"))
    ):
        return save_graph(word_graph(files), output)


def report_larger_source_edges(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Write the number of edges from a longer document to a shorter one to the ``edges`` report."""
    graph = FoldedGraph.from_files(read_word_files(spark, source).admit(output, strict))
    return _write_report(count_larger_source_edges(graph), "edges", output)


def report_popular_vertices(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Write the documents with the highest word count to the ``popular`` report."""
    documents = document_sizes(read_word_files(spark, source).admit(output, strict))
    return _write_report(max_words_vertices(documents), "popular", output)


def report_average_neighbor_words(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Write the mean word count of each document's neighbours to the ``average`` report."""
    graph = FoldedGraph.from_files(read_word_files(spark, source).admit(output, strict))
    return _write_report(average_neighbor_words(graph), "average", output)


def report_word_graph(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Write the ``edges``, ``popular`` and ``average`` reports, building the graph only once."""
    graph = FoldedGraph.from_files(read_word_files(spark, source).admit(output, strict))
    results = {
        "edges": count_larger_source_edges(graph),
        "popular": max_words_vertices(graph.documents),
        "average": average_neighbor_words(graph),
    }
    return {
        report_type: _write_report(result, report_type, output)
        for report_type, result in results.items()
    }


def measure_word_impact(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Write the number of links that removing each word would break to the ``impact`` table."""
    files = read_word_files(spark, source).admit(output, strict)
    return save_table(word_link_impact(files), child(output, "impact"))
