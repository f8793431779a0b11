"""PageRank jobs that read raw files and write rank reports and rank tables."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from linkloom.functions.numbers import DEFAULT_RESET_PROB
from linkloom.operators.bow_tie import bow_tie_decomposition
from linkloom.operators.changes import to_edge_states, latest_edge_states
from linkloom.operators.edges import deduplicate_edges, repartition_by_pair
from linkloom.operators.pagerank import (
    DEFAULT_ITERATIONS,
    count_parallel_edges,
    graph_update_rule,
    iterate_ranks,
    pagerank_edges,
    pagerank_links,
    rank_loop,
)
from linkloom.plans.layout import STEPS_PER_CHECKPOINT
from linkloom.plans.scratch import stage
from linkloom.sources import schemas
from linkloom.sources.folders import child
from linkloom.sources.intake import QUARANTINE_DIR
from linkloom.sources.lines import read_edge_list, read_link_pairs
from linkloom.sources.parquet import save_table
from linkloom.sources.reports import format_rank_report
from linkloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

RANKS_SCHEMA = "id long, rank double"


def rank_links(
    spark: SparkSession,
    source: str,
    output: str,
    iterations: int = DEFAULT_ITERATIONS,
    strict: bool = False,
) -> DataFrame:
    """Rank the pages of link-pair files and write the text ``report``."""
    with read_link_pairs(spark, source, reread=False).admitting(
        output, strict
    ) as links:
        ranks = pagerank_links(links, iterations)
    format_rank_report(ranks).write.text(child(output, "report"))
    return ranks


def rank_edge_list(
    spark: SparkSession,
    source: str,
    output: str,
    iterations: int = DEFAULT_ITERATIONS,
    reset_prob: float = DEFAULT_RESET_PROB,
    strict: bool = False,
) -> DataFrame:
    """Rank the vertices of integer edge-list files and write the text ``report``."""
    with read_edge_list(spark, source, reread=False).admitting(output, strict) as edges:
        ranks = pagerank_edges(edges, iterations, reset_prob)
    format_rank_report(ranks).write.text(child(output, "report"))
    return ranks


def map_bow_tie(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Write a crawl's bow-tie decomposition (core, upstream and downstream pages) to ``zones``."""
    links = read_link_pairs(spark, source, reread=False).admit(output, strict)
    return save_table(bow_tie_decomposition(links), child(output, "zones"))


class CheckpointedPageRank:
    """Multigraph PageRank that writes checkpoints to ``checkpoint_dir`` and resumes from them.

    Checkpoints are keyed by a hash of the edges and the reset probability, so a run never reuses
    state computed from different input. Each checkpoint is a table version numbered by its
    iteration, and becomes visible only once it is fully written.
    """

    def __init__(
        self,
        edges: DataFrame,
        checkpoint_dir: str,
        reset_prob: float = DEFAULT_RESET_PROB,
    ):
        spark = edges.sparkSession
        self._edges = edges
        self._rule = graph_update_rule(reset_prob)
        checksum = F.sum(xxhash64("src", "dst").cast("decimal(28)"))
        fingerprint = (float(reset_prob), *edges.agg(count("*"), checksum).first())
        digest = hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:32]
        self.progress = VersionedTable(
            spark, child(checkpoint_dir, "progress", digest), RANKS_SCHEMA
        )
        self.result = VersionedTable(
            spark, child(checkpoint_dir, "ranks"), RANKS_SCHEMA
        )

    def run_to(
        self, iteration: int, save_every: int = STEPS_PER_CHECKPOINT
    ) -> DataFrame:
        """Return the ranks after ``iteration``, resuming from the last checkpoint at or before it."""
        if iteration < 1:
            raise ValueError("a resumable ranking needs at least one iteration")
        completed = self.progress.latest_version(before=iteration + 1) or 0
        ranks = self.progress.read(before=completed + 1) if completed else None
        log.info("starting after iteration %d of %d", completed, iteration)
        if completed == iteration:
            return ranks
        with rank_loop(count_parallel_edges(self._edges), {"rank": self._rule}) as loop:
            if self.progress.next_version() > iteration:
                # Skip checkpointing: a longer run wrote later versions, and versions are append-only.
                return stage(loop.finish(loop.advance(iteration - completed, ranks)))
            while completed < iteration:
                steps = min(save_every, iteration - completed)
                completed += steps
                self.progress.publish(
                    loop.finish(loop.advance(steps, ranks)), completed
                )
                ranks = self.progress.read()
        return ranks

    def finish(self, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
        """Run to the final iteration and publish the ``ranks`` table."""
        self.result.publish(self.run_to(iterations))
        return self.result.read()


def rank_edge_list_resumably(
    spark: SparkSession,
    source: str,
    output: str,
    iterations: int = DEFAULT_ITERATIONS,
    reset_prob: float = DEFAULT_RESET_PROB,
    strict: bool = False,
) -> DataFrame:
    """Rank integer edge-list files into the ``ranks`` table; rerun to resume if interrupted."""
    parsed = read_edge_list(spark, source)
    edges = parsed.strict() if strict else parsed.accepted
    VersionedTable(spark, child(output, QUARANTINE_DIR), schemas.LINES_SCHEMA).publish(
        parsed.rejected
    )
    return CheckpointedPageRank(edges, output, reset_prob).finish(iterations)


def rerank_after_changes(
    edges: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Run PageRank on the distinct edges before and after a change feed, and update ``ranks``.

    Both graphs are ranked in a single loop. Returns ``(id, old_rank, new_rank)``, where a rank is
    null if the id is not a vertex of the corresponding graph.
    """
    existing_edges = deduplicate_edges(repartition_by_pair(edges)).withColumn(
        "was_present", lit(True)
    )
    all_edges = existing_edges.join(
        latest_edge_states(to_edge_states(changes)), ["src", "dst"], "full"
    )
    weights = {
        "old": when(col("was_present"), 1),
        "new": when(coalesce("is_present", "was_present"), 1),
    }
    all_edges = all_edges.withColumns(weights).dropna("all", subset=list(weights))
    rules = {f"{name}_rank": graph_update_rule(weight=name) for name in weights}
    ranks = iterate_ranks(all_edges, rules, DEFAULT_ITERATIONS, own_vertices=True)
    ranks_table = VersionedTable(
        edges.sparkSession, child(output_dir, "ranks"), RANKS_SCHEMA, ["id"]
    )
    if ranks_table.latest_version() is None:
        ranks_table.publish(ranks.select("id", col("old_rank").alias("rank")).dropna())
    new_ranks = ranks.select("id", col("new_rank").alias("rank")).dropna()
    ranks_table.merge(
        new_ranks, deletes=ranks_table.read().join(new_ranks, "id", "left_anti")
    )
    return ranks
