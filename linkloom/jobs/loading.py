"""Ingestion jobs that load raw files into tables. None of them overwrites existing output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    sha1,
    substr,
    substring_index,
    when,
)

from linkloom.functions.words import document_id, word_count
from linkloom.operators.edges import (
    deduplicate_edges,
    edge_endpoints,
    build_id_dictionary,
)
from linkloom.operators.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    build_property_graph,
    triplets,
)
from linkloom.operators.profiles import edge_list_audit
from linkloom.operators.words import repeated_ids, select_documents
from linkloom.plans.scratch import stage, stage_with_count
from linkloom.plans.skew import lookup
from linkloom.sources.folders import child, find_files_by_glob, qualify_path
from linkloom.sources.intake import ParseResult
from linkloom.sources.lines import (
    parse_edges,
    read_edge_list,
    read_lines,
    read_link_pairs,
)
from linkloom.sources.named_files import write_named_files
from linkloom.sources.parquet import save_graph, save_table
from linkloom.sources.reports import write_edge_list
from linkloom.sources.versioned import VersionedTable
from linkloom.sources.word_files import read_word_files

log = logging.getLogger(__name__)

DEFAULT_ACCOUNT = {"handle": "default_vertex", "n_words": 0}


def load_link_pairs(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load link-pair files into the ``links`` table, recording each link's file and line."""
    return save_table(
        read_link_pairs(spark, source).admit(output, strict), child(output, "links")
    )


def load_edge_list(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> Graph:
    """Load edge-list files into ``vertices`` and ``edges`` tables, with ``attribute`` set to 1."""
    edges = read_edge_list(spark, source).admit(output, strict)
    default_attrs = {"attribute": lit(1)}
    return save_graph(
        Graph(
            edge_endpoints(edges).withColumns(default_attrs),
            edges.withColumns(default_attrs),
        ),
        output,
    )


def audit_edge_list(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each edge-list file's statistics and first malformed line to the ``audit`` table."""
    audit = edge_list_audit(read_lines(spark, source, parse_edges))
    return save_table(audit, child(output, "audit"))


def load_word_files(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load word files into the ``documents`` table and list duplicate ids in ``repeated_ids``."""
    files = read_word_files(spark, source).admit(output, strict)
    with_counts = files.select(
        "path", "id", "words", word_count(col("words")).alias("n_words")
    )
    documents = save_table(with_counts, child(output, "documents"))
    save_table(repeated_ids(documents), child(output, "repeated_ids"))
    return documents


def encode_link_ids(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Encode link-pair ids as integers and write the ``dictionary`` and encoded ``edge_list``.

    Returns the distinct links as ``(src, dst, src_id, dst_id)``.
    """
    links = stage(
        deduplicate_edges(read_link_pairs(spark, source).admit(output, strict))
    )
    dictionary = build_id_dictionary(links).toDF("string", "number")
    id_mapping = save_table(dictionary, child(output, "dictionary")).withColumnRenamed(
        "string", "id"
    )
    encoded = stage(
        triplets(Graph(id_mapping, links)).toDF(*ENDPOINT_COLUMNS, "src_id", "dst_id")
    )
    write_edge_list(
        encoded.select("src_id", "dst_id").toDF(*ENDPOINT_COLUMNS),
        child(output, "edge_list"),
    )
    return encoded


def write_account_graph(accounts: DataFrame, edges: DataFrame, output: str) -> Graph:
    """Write accounts and follows as a graph, adding a default account for each unknown endpoint."""
    has_endpoints = col("src").isNotNull() & col("dst").isNotNull()
    edges = ParseResult(
        edges.filter(has_endpoints), edges.filter(~has_endpoints)
    ).admit(output)
    return save_graph(build_property_graph(accounts, edges, DEFAULT_ACCOUNT), output)


def stage_documents(
    spark: SparkSession, source: str, output: str, n: int = 3
) -> DataFrame:
    """Copy the word files with ids 1 to n into ``output`` and list missing ids in ``_missing``.

    The source is not modified. File name collisions between source directories are resolved with
    subdirectories. Any other word files in ``output``, e.g. from a run with a larger n, are listed
    in ``_stale`` rather than deleted. Returns the copied files as ``(path, id, text)``.
    """
    files = read_word_files(spark, source).accepted
    selected = stage(select_documents(files, n).select("path", "id", "text"))
    named_files = selected.withColumn("name", substring_index("path", "/", -1))
    first_paths = named_files.groupBy("name").agg(F.min("path").alias("first_path"))
    unique_name = concat_ws(
        "/", when(col("path") != col("first_path"), sha1("path")), "name"
    )
    named_files = lookup(named_files, first_paths, "name").withColumn(
        "name", unique_name
    )
    write_named_files(named_files, output)
    _report_stale_files(named_files, output)
    missing_numbers_table(spark, output).publish(
        spark.range(1, n + 1).join(selected, "id", "left_anti")
    )
    return selected


def _report_stale_files(written_files: DataFrame, output: str) -> None:
    spark = written_files.sparkSession
    path = col("value")
    existing_files = find_files_by_glob(spark, output, "*words_*.txt")[0].filter(
        document_id(path).isNotNull()
    )
    names = existing_files.select(
        substr(path, lit(len(qualify_path(spark, output)) + 2)).alias("name")
    )
    stale, n_stale = stage_with_count(names.join(written_files, "name", "left_anti"))
    stale_files_table(spark, output).publish(stale)
    if n_stale:
        log.warning(
            "%s holds %d more word files, which jobs on it will read", output, n_stale
        )


def stale_files_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of word files in ``output`` that the last :func:`stage_documents` omitted."""
    return VersionedTable(spark, child(output, "_stale"), "name string")


def missing_numbers_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of ids with no file in the last :func:`stage_documents` into ``output``."""
    return VersionedTable(spark, child(output, "_missing"), "id long")
