"""Community detection. Edge direction and duplicate edges are ignored."""

import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from linkloom.functions.numbers import seeded_uniform
from linkloom.operators.components import label_groups_by_min_id
from linkloom.operators.edges import (
    symmetrize_edges,
    deduplicate_edges,
    to_undirected_edges,
)
from linkloom.operators.graph import relabel_edges
from linkloom.plans.layout import laid_out, iterate_n_times
from linkloom.plans.scratch import discard, stage, stage_with_metrics
from linkloom.plans.sessions import to_child_session
from linkloom.plans.skew import SHARD, HotKeys, lookup

log = logging.getLogger(__name__)

# If every vertex moved at once, neighbours would keep swapping communities.
MOVE_FRACTION = 0.7
CONVERGENCE_FRACTION = 0.03


def label_propagation(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run synchronous label propagation and return ``(id, community, community_size)``.

    Every vertex starts with its own id as its label, then adopts the most frequent label among its
    neighbours, breaking ties by the smallest label. Votes are pre-aggregated per label, so a hub's
    votes never form a single skewed group.
    """
    top_label = F.min(struct(-col("count"), "community"))["community"].alias(
        "community"
    )
    with laid_out(symmetrize_edges(to_undirected_edges(edges))) as layout:

        def update_labels(labels: DataFrame) -> DataFrame:
            votes = (
                layout.send(labels).groupBy(col("dst").alias("id"), "community").count()
            )
            return votes.groupBy("id").agg(top_label)

        initial_labels = layout.senders().withColumn("community", col("id"))
        labels = stage(
            iterate_n_times(update_labels, initial_labels, iterations, every=5)
        )
    sizes = labels.groupBy("community").agg(count("*").alias("community_size"))
    return lookup(labels, sizes, "community").select(
        "id", "community", "community_size"
    )


@dataclass(frozen=True)
class Communities:
    """Community assignments ``members(id, community)`` and their modularity.

    Each community is labelled with its minimum vertex id.
    """

    members: DataFrame
    modularity: float


@dataclass(frozen=True)
class _Level:
    """One level of the Louvain hierarchy: a graph whose vertices are communities.

    ``ties`` holds the weighted edges with ``src <= dst``, and ``volumes`` the weighted degrees.
    A self-loop has twice the total weight of the community's internal edges.
    """

    ties: DataFrame
    volumes: DataFrame
    total_volume: int
    modularity: Fraction

    @classmethod
    def of(cls, edges: DataFrame) -> "_Level":
        edges = stage(edges)
        directed_edges = symmetrize_edges(edges, "original").filter(
            "original OR src != dst"
        )
        loop_weight = F.sum(when(col("src") == col("dst"), col("weight")).otherwise(0))
        decimal_volume = col("volume").cast("decimal(18)")
        volumes, sums = stage_with_metrics(
            directed_edges.groupBy(col("src").alias("id")).agg(
                F.sum("weight").alias("volume"), loop_weight.alias("inner")
            ),
            total=F.sum("volume"),
            inner=F.sum("inner"),
            squares=F.sum(decimal_volume * decimal_volume),
        )
        total = sums["total"] or 0
        modularity = Fraction(0)
        if total:
            modularity = Fraction(sums["inner"], total) - Fraction(
                int(sums["squares"]), total**2
            )
        return cls(edges, volumes.drop("inner"), total, modularity)

    def contracted(self, members: DataFrame) -> "_Level":
        """Build the next level by contracting each community in ``members(id, community)``."""
        edges = self.ties.withColumn("was_outer", col("src") != col("dst"))
        community_edges = relabel_edges(edges, members, "community").selectExpr(
            "least(src, dst) AS src",
            "greatest(src, dst) AS dst",
            "IF(was_outer AND src = dst, 2, 1) * weight AS weight",
        )
        return _Level.of(deduplicate_edges(community_edges, weight=F.sum("weight")))


def louvain_communities(
    edges: DataFrame, min_gain: float = 0.02, max_sweeps: int = 6, seed: int = 0
) -> Communities:
    """Detect communities with a parallel variant of the Louvain method.

    Vertices move to the neighbouring community with the highest modularity gain, then communities
    are contracted into vertices. This repeats while a level gains more than ``min_gain``. Weights
    are integers and randomness comes from seeded hashes, so the result is deterministic.
    """
    level = _Level.of(to_undirected_edges(edges).withColumn("weight", lit(1)))
    vertices = level.volumes.select("id")
    assignments = []
    while level.total_volume:
        assignment = _move_vertices(level, max_sweeps, seed + len(assignments))
        next_level = level.contracted(assignment)
        gain = next_level.modularity - level.modularity
        if gain > 0:
            discard(level.ties)
            level = next_level
            assignments.append(assignment)
        if gain <= min_gain:
            break
    members = (
        assignments.pop()
        if assignments
        else vertices.withColumn("community", col("id"))
    )
    for assignment in reversed(assignments):
        parent_members = members.toDF("via", "community")
        members = lookup(assignment.toDF("id", "via"), parent_members, "via").drop(
            "via"
        )
    log.info("reached modularity %.4f", level.modularity)
    labeled = label_groups_by_min_id(stage(members), "community", "community")
    return Communities(labeled.select("id", "community"), float(level.modularity))


def _move_vertices(level: _Level, max_sweeps: int, seed: int) -> DataFrame:
    """Run the Louvain local moving phase and return ``(id, community)``.

    In each sweep, a random fraction of the vertices take their best move. Few of a vertex's
    messages come from the same task, so they are shuffled once and aggregated on the reduce side.
    Only messages to hubs use map-side aggregation. The vertex state is co-partitioned with the
    shuffled messages, so they do not need to carry it.
    """
    edges = symmetrize_edges(level.ties.filter("src != dst"))
    n_rows = 2 * level.ties.count() + level.volumes.count()
    hubs = HotKeys.find(edges, "dst", n_rows=n_rows)
    state = level.volumes.selectExpr(
        "*", "id AS community", "volume AS community_volume"
    )
    with laid_out(edges, n_rows=n_rows) as layout:
        for sweep in range(max_sweeps):
            previous_state = state
            if sweep:
                totals = state.groupBy("community").agg(
                    F.sum("volume").alias("community_volume")
                )
                state = lookup(state.drop("at_home"), totals, "community")
            cached_state = to_child_session(state).repartition("id").persist()
            try:
                messages = (
                    layout.send(cached_state)
                    .filter(seeded_uniform(seed, lit(sweep), "dst") < MOVE_FRACTION)
                    .select("dst", "weight", "community", "community_volume")
                )
                moves = _select_best_moves(
                    cached_state, messages, hubs, level.total_volume
                )
                state, metrics = stage_with_metrics(
                    moves, moved=expr("avg(int(NOT at_home))")
                )
            finally:
                cached_state.unpersist()
            discard(previous_state)
            if sweep and metrics["moved"] <= CONVERGENCE_FRACTION:
                break
    return state.select("id", "community")


def _select_best_moves(
    state: DataFrame, messages: DataFrame, hubs: HotKeys, total_volume: int
) -> DataFrame:
    """Return ``(id, volume, community, at_home)`` with the best community for each vertex.

    A vertex stays in its current community unless another one has a strictly higher gain.
    """
    volume = col("volume")
    is_current = col("community") == col("home")
    current = state.selectExpr(
        "id dst", "volume", "community home", "community_volume home_volume"
    )

    def sum_weights(df: DataFrame) -> DataFrame:
        by_candidate = df.groupBy("dst", "community", "community_volume")
        return by_candidate.agg(F.sum("weight").alias("ties"))

    def score_move(community_col: str, weight: Column, other_volume: Column) -> Column:
        gain = (weight - volume / total_volume * other_volume).alias("gain")
        stays = lit(community_col == "home").alias("at_home")
        return struct(gain, stays, col(community_col).alias("community"))

    def select_best(
        vertices: DataFrame, candidates: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        current_weight = F.sum(when(is_current, col("ties")).otherwise(0))
        stay = score_move("home", current_weight, col("home_volume") - volume)
        leave = when(
            ~is_current, score_move("community", col("ties"), col("community_volume"))
        )
        return (
            vertices.hint("shuffle_hash")
            .join(candidates, join_keys, "left")
            .groupBy(current.columns)
            .agg(greatest(stay, F.max(leave)).alias("best"))
            .selectExpr("dst AS id", "volume", "best.community", "best.at_home")
        )

    candidates = sum_weights(hubs.part(messages, hot=False).repartition("dst"))
    moves = select_best(hubs.part(current, hot=False), candidates, ["dst"])
    if not hubs:
        return moves
    candidates = hubs.split(
        sum_weights(hubs.part(messages, hot=True)), by=xxhash64("community")
    )
    return moves.union(
        select_best(
            hubs.replicate(hubs.part(current, hot=True)), candidates, ["dst", SHARD]
        )
    )
