"""Parquet I/O for tables and graphs. Writing to an existing path is an error."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.graph import Graph
from linkloom.plans.concurrent import meanwhile
from linkloom.sources.folders import child


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_graph(graph: Graph, directory: str) -> Graph:
    """Write the ``vertices`` and ``edges`` tables concurrently and return the saved graph."""
    save_vertices = partial(save_table, graph.vertices, child(directory, "vertices"))
    with meanwhile(graph.edges.sparkSession, save_vertices) as vertices_future:
        edges = save_table(graph.edges, child(directory, "edges"))
    return Graph(vertices_future.result(), edges)


def load_graph(spark: SparkSession, directory: str) -> Graph:
    """Read a graph written by :func:`save_graph`."""
    return Graph(
        *(spark.read.parquet(child(directory, name)) for name in ("vertices", "edges"))
    )
