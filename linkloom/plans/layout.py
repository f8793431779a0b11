"""Edge partitioning and caching for iterative graph algorithms.

An iterative graph job joins the same edges to a changing vertex table many times. The edges are
therefore stored once, partitioned by source and cached. The final aggregation of each iteration
leaves the vertex table co-partitioned with them, so an iteration costs a single shuffle of
pre-aggregated messages and never reshuffles the edges. Map-side aggregation handles destination
skew; a hot source has its edges split into shards, with its state replicated to each shard.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, xxhash64

from linkloom.plans.scratch import checkpoint, discard, stage_with_count
from linkloom.plans.sessions import child_session, to_child_session
from linkloom.plans.sizing import choose_num_partitions
from linkloom.plans.skew import SHARD, HotKeys

STEPS_PER_CHECKPOINT = 10

# Adaptive execution and broadcast joins would break co-partitioning. Omitting stage ids from class
# names lets all iterations share one generated class, which the JVM then compiles only once.
LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

Step = Callable[[DataFrame], DataFrame]


class EdgeLayout:
    """Cached edges ``(src, dst, ...)``, partitioned by source. Created by :func:`laid_out`."""

    def __init__(
        self, staged_edges: DataFrame, n_rows: int, shares: Sequence[str] = ()
    ):
        self.stored = staged_edges
        self._n_rows = n_rows
        self._hubs = HotKeys.find(staged_edges, "src", n_rows=n_rows)
        self._keys = ["src", SHARD] if self._hubs else ["src"]
        self._reversed: EdgeLayout | None = None
        partitioned = (
            self._hubs.split(staged_edges, by=xxhash64("dst"))
            if self._hubs
            else staged_edges
        )
        # Sorting by source improves compression and makes consecutive lookups hit the same state row.
        partitioned = partitioned.repartition(*self._keys).sortWithinPartitions("src")
        self.edges = self._as_shares(partitioned, shares).persist()

    def _as_shares(self, edges: DataFrame, columns: Sequence[str]) -> DataFrame:
        if not columns:
            return edges
        if not self._hubs:
            src_window = Window.partitionBy("src")
            return edges.withColumns(
                {c: col(c) / F.sum(c).over(src_window) for c in columns}
            )
        totals = self.stored.groupBy("src").agg(
            struct(*[F.sum(c).alias(c) for c in columns])
        )
        return (
            self._join(edges, totals.toDF("src", "_total"), "inner")
            .withColumns({c: col(c) / col("_total")[c] for c in columns})
            .drop("_total")
        )

    def _join(self, edges: DataFrame, src_df: DataFrame, how: str) -> DataFrame:
        replicated = self._hubs.replicate(src_df) if self._hubs else src_df
        return edges.join(replicated.hint("shuffle_hash"), self._keys, how)

    def send(self, state: DataFrame, how: str = "inner") -> DataFrame:
        """Join each edge to the ``state`` row ``(id, ...)`` of its source."""
        return self._join(self.edges, state.withColumnRenamed("id", "src"), how)

    def senders(self) -> DataFrame:
        """Return the distinct ids that have an outgoing edge."""
        return self.edges.select(col("src").alias("id")).distinct()

    def reversed(self) -> "EdgeLayout":
        """Return a layout of the reversed edges, cached until this layout is released."""
        if self._reversed is None:
            reversed_edges = self.stored.withColumns(
                {"src": col("dst"), "dst": col("src")}
            )
            self._reversed = EdgeLayout(reversed_edges, self._n_rows)
        return self._reversed

    def release(self) -> None:
        """Unpersist the cached edges."""
        self.edges.unpersist()
        if self._reversed is not None:
            self._reversed.release()


@contextmanager
def laid_out(
    edges: DataFrame, shares: Sequence[str] = (), n_rows: int | None = None
) -> Iterator[EdgeLayout]:
    """Partition and cache edges for a ``with`` block. Expects few rows per ``(src, dst)``.

    The edges are staged and counted first. If they are already materialized, skip this by passing
    ``n_rows``, the number of rows a step processes. Columns in ``shares`` are normalized by their
    sum per source. The steps run in a child session, so other threads keep their settings.
    Results that are used after the block must be checkpointed or staged inside it.
    """
    spark = edges.sparkSession
    with ExitStack() as cleanup:
        if n_rows is None:
            edges, n_rows = stage_with_count(edges)
            cleanup.callback(discard, edges)
        settings = {
            **LOOP_SETTINGS,
            "spark.sql.shuffle.partitions": choose_num_partitions(spark, n_rows),
        }
        with child_session(spark, settings):
            layout = EdgeLayout(to_child_session(edges), n_rows, shares)
            cleanup.callback(layout.release)
            yield layout


def iterate_n_times(
    step: Step, state: DataFrame, n_steps: int, every: int = STEPS_PER_CHECKPOINT
) -> DataFrame:
    """Apply ``step`` ``n_steps`` times, periodically truncating lineage. The last steps stay lazy."""
    for n_completed in range(n_steps):
        if n_completed and n_completed % every == 0:
            state = checkpoint(state)
        state = step(state)
    return state


def iterate_with_limit(
    step: Step, state: DataFrame, every: int, most_steps: float
) -> tuple[DataFrame, bool]:
    """Apply ``step`` until no row is flagged as ``changed`` or ``most_steps`` is reached.

    Returns the state and whether it converged. Both conditions are checked once per ``every``
    steps, so the limit is approximate.
    """
    for n_completed in count(every, every):
        observation = Observation()
        state = to_child_session(iterate_n_times(step, state, every))
        state = checkpoint(
            state.observe(observation, count_if("changed").alias("n_changed"))
        )
        if not observation.get["n_changed"] or n_completed >= most_steps:
            return state, not observation.get["n_changed"]


def iterate_until_converged(step: Step, state: DataFrame, every: int = 6) -> DataFrame:
    """Apply ``step`` until no row is flagged as ``changed``, with no iteration limit."""
    return iterate_with_limit(step, state, every, math.inf)[0].drop("changed")
