"""Readers for the Parquet tables in a data directory and their common graph projections."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.functions.words import prose_words
from linkloom.plans.sizing import repartition_small_scan
from linkloom.sources import schemas
from linkloom.sources.folders import child
from linkloom.sources.lines import parse_edges, parse_links
from linkloom.sources.word_files import read_word_files


@dataclass(frozen=True)
class Tables:
    """A directory containing ``<name>.parquet`` for each table in :data:`schemas.SCHEMAS_BY_TABLE`."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return child(self.folder, f"{table_name}.parquet")

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[table_name]).parquet(
            self.path(table_name)
        )

    def edges(self) -> DataFrame:
        """Return ``(src, dst)`` for every well-formed edge-list line."""
        return parse_edges(self.read("edge_lines")).select("src", "dst").dropna()

    def links(self) -> DataFrame:
        """Return ``(src, dst)`` for every crawl line that contains a link."""
        return parse_links(self.read("link_lines")).select("src", "dst").dropna()

    def follows(self) -> DataFrame:
        """Return follow edges with non-null endpoints, including duplicates and self-loops."""
        return self.read("follow_edges").filter("src IS NOT NULL AND dst IS NOT NULL")

    def accounts(self, *attributes: str) -> DataFrame:
        """Return ``(id, *attributes)`` per account, assuming rows sharing an id are duplicates."""
        id_col = col("account_id").alias("id")
        return self.read("accounts").select(id_col, *attributes).distinct()

    def landmarks(self) -> DataFrame:
        """Return the ``id`` of each source account for distances and personalized PageRank."""
        return self.read("landmarks").select(col("account_id").alias("id"))

    def word_files(self) -> DataFrame:
        """Return ``(id, words)`` for every word file whose name parses to an id."""
        return read_word_files(self.spark, self.path("word_files")).accepted.select(
            "id", "words"
        )

    def prose(self) -> DataFrame:
        """Tokenize the prose documents and return ``(id, words)``."""
        documents = repartition_small_scan(self.read("documents"), "doc_id")
        return documents.select("doc_id", prose_words(col("text"))).toDF("id", "words")
