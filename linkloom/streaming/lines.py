"""Streaming jobs for line-based edge lists and crawl files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from linkloom.operators.edges import deduplicate_edges, directed_degrees
from linkloom.operators.graph import ENDPOINT_COLUMNS
from linkloom.operators.pagerank import DEFAULT_ITERATIONS, pagerank_links
from linkloom.plans.concurrent import meanwhile
from linkloom.plans.scratch import stage
from linkloom.sources import schemas
from linkloom.sources.folders import child
from linkloom.sources.intake import QUARANTINE_DIR
from linkloom.sources.lines import (
    with_line_numbers,
    parse_edges,
    parse_links,
    with_split_metadata,
    with_scan_order,
)
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.base import StreamJob


class LineStream(StreamJob):
    """Base class for jobs that read numbered lines from Parquet, or text files if ``text``."""

    schema = schemas.LINES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, text: bool = False):
        super().__init__(spark, folder)
        self.text = text
        self.quarantine = VersionedTable(
            spark, child(folder, QUARANTINE_DIR), schemas.LINES_SCHEMA
        )

    def read(self, input_dir: str, options: dict) -> DataFrame:
        if self.text:
            return with_split_metadata(
                self.spark.readStream.options(**options).text(input_dir)
            )
        return super().read(input_dir, options)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        super()._run_batch(with_scan_order(batch) if self.text else batch, batch_id)

    @contextmanager
    def _accepted(
        self, batch: DataFrame, parse: Callable[[DataFrame], DataFrame], version: int
    ) -> Iterator[DataFrame]:
        """Yield the valid ``(src, dst)`` rows while quarantining malformed lines concurrently."""
        lines = parse(with_line_numbers(batch) if self.text else batch)
        malformed = lines.filter("malformed")
        with meanwhile(self.spark, lambda: self.quarantine.append(malformed, version)):
            yield lines.select(*ENDPOINT_COLUMNS).dropna()


class DegreeStream(LineStream):
    """Maintains ``degrees(id, out_degree, in_degree)`` as edge-list files arrive."""

    def __init__(self, spark: SparkSession, folder: str, text: bool = False):
        super().__init__(spark, folder, text)
        self.degrees = VersionedTable(
            spark,
            child(folder, "degrees"),
            "id long, out_degree long, in_degree long",
            ["id"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        with self._accepted(batch, parse_edges, version) as edges:
            self.degrees.add_counts(stage(directed_degrees(edges)), version)

    def result(self) -> DataFrame:
        return self.degrees.read()


class PageRankStream(LineStream):
    """Maintains the deduplicated ``links`` of a crawl and periodically recomputes ``ranks``.

    A new link can change every rank, so a refresh runs PageRank on the whole graph. Ranks are
    refreshed every ``refresh_every`` batches, and on demand if the requested result is stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        text: bool = False,
        iterations: int = DEFAULT_ITERATIONS,
        refresh_every: int = 2,
    ):
        super().__init__(spark, folder, text)
        self.iterations = iterations
        self.refresh_every = refresh_every
        self.links = VersionedTable(
            spark, child(folder, "links"), "src string, dst string", ENDPOINT_COLUMNS
        )
        self.ranks = VersionedTable(
            spark, child(folder, "ranks"), "id string, rank double, n_in_links long"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        with self._accepted(batch, parse_links, version) as links:
            incoming = stage(deduplicate_edges(links))
            existing = self.links.matching(incoming, before=version)
            self.links.append(
                incoming.join(existing, list(ENDPOINT_COLUMNS), "left_anti"), version
            )
        if version - (self.ranks.latest_version() or 0) >= self.refresh_every:
            self.refresh()

    def refresh(self) -> None:
        """Recompute and publish ranks from all stored links, unless already up to date."""
        version = self.links.latest_version()
        if version != self.ranks.latest_version():
            links = self.links.read(before=version + 1)
            in_degrees = links.groupBy(col("dst").alias("id")).agg(
                count("*").alias("n_in_links")
            )
            ranks = pagerank_links(links, self.iterations).join(
                in_degrees, "id", "left"
            )
            self.ranks.publish(ranks.fillna(0, "n_in_links"), version)

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        super().catch_up(input_dir, files_per_batch)
        self.refresh()

    def result(self) -> DataFrame:
        self.refresh()
        return self.ranks.read()
