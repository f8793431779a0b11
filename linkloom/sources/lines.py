"""Readers for link-pair and edge-list files.

A source is either plain text (a file, directory or glob, optionally compressed) or a Parquet
table of ``(file_name, line_no, line)`` whose name ends in ``.parquet``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    monotonically_increasing_id,
    substring_index,
    when,
)

from linkloom.functions.lines import (
    parse_edge_line,
    is_blank_or_comment,
    parse_link_line,
)
from linkloom.functions.names import normalize_file_uri
from linkloom.plans.scratch import stage
from linkloom.plans.sizing import repartition_small_scan
from linkloom.sources import schemas
from linkloom.sources.intake import ParseResult, is_parquet_source

# Keep this threshold low: parsing a line costs only a few times as much as shuffling it.
REPARTITION_BELOW_BYTES_PER_CORE = 2 << 20


def _with_endpoints(lines: DataFrame, endpoints: Column) -> DataFrame:
    lines = repartition_small_scan(lines, "line", REPARTITION_BELOW_BYTES_PER_CORE)
    # The generator blocks predicate pushdown, which would re-evaluate the parse in each filter.
    return lines.select("*", inline(array(endpoints)))


def _has_endpoints() -> Column:
    return col("src").isNotNull() & col("dst").isNotNull()


def parse_links(lines: DataFrame) -> DataFrame:
    """Add string ``src`` and ``dst``, and flag lines with under two fields as ``malformed``."""
    return _with_endpoints(lines, parse_link_line(col("line"))).withColumn(
        "malformed", ~_has_endpoints()
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Add bigint ``src`` and ``dst``, and flag unparseable lines as ``malformed``.

    Blank lines and comments are not considered malformed.
    """
    is_malformed = ~_has_endpoints() & ~is_blank_or_comment(col("line"))
    return _with_endpoints(lines, parse_edge_line(col("line"))).withColumn(
        "malformed", is_malformed
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a text scan with its file path and the start offset of its split."""
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def with_scan_order(lines: DataFrame) -> DataFrame:
    """Add a ``scan_order`` column. Stage the result before calling :func:`with_line_numbers`."""
    return lines.withColumn("scan_order", monotonically_increasing_id())


def with_line_numbers(staged_df: DataFrame) -> DataFrame:
    """Replace the split metadata and scan order with ``file_name`` and ``line_no``.

    The window runs over only one row per split, so a large file is still read in parallel.
    """
    split_keys = ["file_path", "split_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    line_offsets = (
        staged_df.groupBy(split_keys)
        .agg(count("*").alias("n_lines"), F.max("scan_order").alias("last"))
        .select(*split_keys, (cumulative_lines - col("last")).alias("shift"))
    )
    return staged_df.join(line_offsets, split_keys, "left").select(
        substring_index(normalize_file_uri(col("file_path")), "/", -1).alias(
            "file_name"
        ),
        (col("scan_order") + col("shift")).alias("line_no"),
        *staged_df.drop(*split_keys, "scan_order").columns,
    )


def read_lines(
    spark: SparkSession,
    source: str,
    parse_fn: Callable[[DataFrame], DataFrame],
    reread: bool = True,
) -> DataFrame:
    """Read, number and parse every line of a source, keeping raw text only for malformed lines.

    The parsed lines are materialized unless the source is Parquet and ``reread`` is false.
    """
    if is_parquet_source(source):
        lines = spark.read.schema(schemas.LINES_SCHEMA).parquet(source)
    else:
        lines = with_scan_order(with_split_metadata(spark.read.text(source)))
    parsed_df = parse_fn(lines).withColumn("line", when(col("malformed"), col("line")))
    if is_parquet_source(source):
        return stage(parsed_df) if reread else parsed_df
    return with_line_numbers(stage(parsed_df))


def _split_valid_and_malformed(parsed_df: DataFrame) -> ParseResult:
    return ParseResult(
        accepted=parsed_df.filter(_has_endpoints()).select(
            "file_name", "line_no", "src", "dst"
        ),
        rejected=parsed_df.filter("malformed").select("file_name", "line_no", "line"),
    )


def read_link_pairs(
    spark: SparkSession, source: str, reread: bool = True
) -> ParseResult:
    """Read links as ``(file_name, line_no, src, dst)`` with string ids.

    Lines with fewer than two fields are rejected.
    """
    return _split_valid_and_malformed(read_lines(spark, source, parse_links, reread))


def read_edge_list(
    spark: SparkSession, source: str, reread: bool = True
) -> ParseResult:
    """Read edges as ``(file_name, line_no, src, dst)`` with bigint ids.

    Blank lines and comments are skipped. Any other line that is not a valid edge is rejected.
    """
    return _split_valid_and_malformed(read_lines(spark, source, parse_edges, reread))
