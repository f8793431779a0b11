"""Reader for word files: ``words_<id>.txt``, one word per line.

A source is either a directory of such files or a Parquet table of ``(path, text)`` whose name
ends in ``.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.functions.names import normalize_file_uri
from linkloom.functions.words import document_id, split_words
from linkloom.plans.scratch import stage, stage_with_count
from linkloom.plans.sizing import repartition_small_scan
from linkloom.sources.folders import find_files_by_glob, list_input_files
from linkloom.sources.intake import ParseResult, is_parquet_source
from linkloom.sources.named_files import read_named_files

HIDDEN_WORD_FILES_GLOB = "[_.]*words_*.txt"


def parse_word_files(files: DataFrame) -> DataFrame:
    """Add ``id`` (null for an invalid file name) and ``words`` to ``(path, text)`` rows."""
    with_ids = repartition_small_scan(
        files.withColumn("id", document_id(col("path"))), "id"
    )
    return with_ids.withColumn("words", split_words(col("text")))


def scan_word_files(spark: SparkSession, source: str) -> DataFrame:
    """Return one ``(path, text)`` row per file.

    Spark's scan skips zero-byte files, so their paths are recovered from its existing file
    listing. It also skips names starting with ``_`` or ``.``: word files with such names are read
    separately, and anything else, such as a ``_SUCCESS`` marker or a ``_temporary`` directory, is
    ignored. A directory is staged as a table so that its many small files are opened only once.
    """
    if is_parquet_source(source):
        return spark.read.schema("path string, text string").parquet(source)
    scan = spark.read.text(source, wholetext=True, recursiveFileLookup=True)
    contents, n_scanned = stage_with_count(
        scan.select(normalize_file_uri(col("_metadata.file_path")), "value").toDF(
            "path", "text"
        )
    )
    uris, n_listed = list_input_files(scan)
    if n_scanned < n_listed:
        paths = uris.select(
            normalize_file_uri(col("value")).alias("path"), lit("").alias("text")
        )
        contents = contents.union(stage(paths.join(contents, "path", "left_anti")))
    hidden_files, n_hidden = find_files_by_glob(spark, source, HIDDEN_WORD_FILES_GLOB)
    return (
        contents.union(stage(read_named_files(hidden_files))) if n_hidden else contents
    )


def read_word_files(spark: SparkSession, source: str) -> ParseResult:
    """Read files as ``(path, text, id, words)``, rejecting those with no id in their name."""
    files = scan_word_files(spark, source)
    is_missing_id = document_id(col("path")).isNull()
    return ParseResult(
        parse_word_files(files.filter(~is_missing_id)), files.filter(is_missing_id)
    )
