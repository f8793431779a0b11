"""Streaming jobs for word files and their change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkloom.functions.utc import utc_day
from linkloom.functions.words import word_count
from linkloom.jobs.stored_words import NeighborAverageStore, WordGraphStore
from linkloom.plans.concurrent import meanwhile
from linkloom.plans.skew import lookup
from linkloom.sources import schemas
from linkloom.sources.folders import child
from linkloom.sources.intake import QUARANTINE_DIR
from linkloom.sources.versioned import VersionedTable
from linkloom.sources.word_files import parse_word_files, scan_word_files
from linkloom.streaming.base import StreamJob


class WordGraphStream(StreamJob):
    """Incrementally builds a stored shared-word graph, linking new files to existing ones."""

    schema = schemas.WORD_FILES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = WordGraphStore(spark, folder)

    def apply(self, batch: DataFrame, version: int) -> None:
        ordering_cols = {
            "changed_at": col("modified_at"),
            "change_id": lit(0).cast("long"),
        }
        self.store.apply(batch.withColumns(ordering_cols), version)

    def result(self) -> DataFrame:
        """Return the edges as ``(src, dst, n_shared)`` with ``src < dst``."""
        edges = self.store.graph().edges.filter("src < dst")
        return edges.select(
            "src", "dst", word_count(col("shared_words")).alias("n_shared")
        )


class PopularVertexStream(StreamJob):
    """Maintains ``leaders``, the documents with the most words added on each UTC day."""

    schema = schemas.WORD_FILES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "file_day date, id long, n_words long"
        keys = ["file_day", "id"]
        self.totals = VersionedTable(spark, child(folder, "totals"), schema, keys)
        self.leaders = VersionedTable(spark, child(folder, "leaders"), schema, keys)
        self.quarantine = VersionedTable(
            spark, child(folder, QUARANTINE_DIR), self.schema
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        files = parse_word_files(batch)
        invalid_files = files.filter("id IS NULL")
        daily_counts = (
            files.filter("id IS NOT NULL")
            .groupBy(utc_day(col("modified_at")).alias("file_day"), "id")
            .agg(F.sum(word_count(col("words"))).alias("n_words"))
        )
        with meanwhile(
            self.spark, lambda: self.quarantine.append(invalid_files, version)
        ):
            self.totals.add_counts(daily_counts, version)
        # Totals never decrease, so only previous leaders and just-updated documents can lead.
        candidates = self.leaders.read(before=version).union(
            self.totals.written_by(version)
        )
        daily_max = candidates.groupBy("file_day").agg(
            F.max("n_words").alias("n_words")
        )
        leaders = lookup(candidates, daily_max, ["file_day", "n_words"], "left_semi")
        self.leaders.publish(leaders.distinct(), version)

    def result(self) -> DataFrame:
        return self.leaders.read()


class NeighborAverageStream(StreamJob):
    """Maintains each document's neighbor average as files are written and deleted.

    ``initial`` is the directory or table of word files used for the initial load.
    """

    schema = schemas.WORD_FILE_CHANGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, initial: str | None = None):
        super().__init__(spark, folder)
        self.store = NeighborAverageStore(spark, folder)
        if initial is not None and self.store.averages.latest_version() is None:
            self.store.load(scan_word_files(spark, initial))

    def apply(self, batch: DataFrame, version: int) -> None:
        self.store.apply(batch, version)

    def result(self) -> DataFrame:
        return self.store.averages.read()
