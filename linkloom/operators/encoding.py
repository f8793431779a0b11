"""Dictionary encoding of vertex ids, so algorithms run on integers instead of long strings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StringType

from linkloom.operators.edges import edge_endpoints
from linkloom.operators.graph import relabel_edges
from linkloom.plans.scratch import stage
from linkloom.plans.sizing import ENCODE_IDS_BYTES, estimate_size_bytes


def encode_vertex_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a staged ``(id, number)`` dictionary of arbitrary integers, and the encoded edges."""
    edges = stage(edges)
    dictionary = stage(
        edge_endpoints(edges).withColumn("number", monotonically_increasing_id())
    )
    return dictionary, relabel_edges(edges, dictionary, "number")


def run_with_encoded_ids(
    edges: DataFrame, algorithm: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an iterative ``algorithm(edges)``, dictionary-encoding string ids if the input is large.

    The algorithm must treat ids as opaque and return rows ``(id, ...)``. On a large crawl, the
    three joins that encode and decode URLs cost far less than caching, hashing and shuffling the
    URLs in every iteration.
    """
    has_string_ids = isinstance(edges.schema["src"].dataType, StringType)
    if not has_string_ids or estimate_size_bytes(edges) < ENCODE_IDS_BYTES.of(
        edges.sparkSession
    ):
        return algorithm(edges)
    dictionary, encoded_edges = encode_vertex_ids(edges)
    result = algorithm(encoded_edges).withColumnRenamed("id", "number")
    return stage(dictionary.join(result, "number").drop("number"))
