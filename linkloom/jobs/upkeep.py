"""Jobs that merge a Parquet change table into a store, bootstrapped from ``initial`` if given."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from linkloom.jobs.stored_graph import EdgeStore, VertexStore
from linkloom.jobs.stored_words import WordGraphStore
from linkloom.sources import schemas
from linkloom.sources.word_files import scan_word_files


def merge_vertex_updates(
    spark: SparkSession, source: str, output: str, initial: str | None = None
) -> None:
    """Merge new word counts into a stored account table."""
    store = VertexStore(spark, output)
    if initial is not None:
        accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(initial)
        store.load(accounts.select(col("account_id").alias("id"), "n_words").distinct())
    store.apply(spark.read.schema(schemas.ACCOUNT_UPDATES_SCHEMA).parquet(source))


def merge_edge_changes(
    spark: SparkSession, source: str, output: str, initial: str | None = None
) -> None:
    """Merge follows and unfollows into a stored edge table."""
    store = EdgeStore(spark, output)
    if initial is not None:
        edges = spark.read.schema(schemas.FOLLOW_EDGES_SCHEMA).parquet(initial)
        store.load(edges.select("src", "dst").dropna())
    store.apply(spark.read.schema(schemas.EDGE_CHANGES_SCHEMA).parquet(source))


def merge_file_changes(
    spark: SparkSession, source: str, output: str, initial: str | None = None
) -> None:
    """Merge word file upserts and deletes into a stored shared-word graph."""
    store = WordGraphStore(spark, output)
    if initial is not None:
        store.load(scan_word_files(spark, initial))
    store.apply(spark.read.schema(schemas.WORD_FILE_CHANGES_SCHEMA).parquet(source))
