"""Ranking variants: weighted, personalized, per-period and converged PageRank, plus HITS.

Related rankings share each pass over the edges by running as columns of one vertex table.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from linkloom.functions.numbers import DEFAULT_RESET_PROB
from linkloom.operators.edges import (
    deduplicate_edges,
    edge_endpoints,
    repartition_by_pair,
)
from linkloom.operators.encoding import run_with_encoded_ids
from linkloom.operators.pagerank import (
    DEFAULT_ITERATIONS,
    RankParams,
    RankUpdateRule,
    validate_reset_prob,
    count_parallel_edges,
    graph_update_rule,
    iterate_ranks,
    link_update_rule,
    rank_blocks,
    rank_loop,
    unit_weight_edges,
)
from linkloom.plans.lanes import (
    run_in_param_batches,
    param_column_names,
    unpivot_param_columns,
)
from linkloom.plans.layout import STEPS_PER_CHECKPOINT, laid_out, iterate_n_times
from linkloom.plans.scratch import checkpoint, discard, stage

log = logging.getLogger(__name__)


class NotConvergedError(RuntimeError):
    """The ranks did not reach the tolerance within the allowed iterations."""


@dataclass(frozen=True)
class ConvergedRanks:
    """Converged ``ranks(id, rank)``, with the iteration count and the last relative change."""

    ranks: DataFrame
    iterations: int
    last_change: float


def _uniform_reset_rule(initial_rank: float, reset_prob: float) -> RankUpdateRule:
    validate_reset_prob(reset_prob)
    return RankUpdateRule(
        1 - reset_prob, RankParams(initial_rank, reset_prob, reset_prob)
    )


def weighted_pagerank(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    reset_prob: float = DEFAULT_RESET_PROB,
) -> DataFrame:
    """Return ``(id, rank)``, distributing rank in proportion to each edge's positive ``weight``."""
    weighted_edges = deduplicate_edges(
        edges.filter(col("weight") > 0), weight=F.sum(col("weight").cast("double"))
    )
    return iterate_ranks(
        weighted_edges, {"rank": _uniform_reset_rule(1.0, reset_prob)}, iterations
    )


def compare_pagerank_variants(
    edges: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return ``(id, graph_rank, link_rank)``; ``link_rank`` is null for ids that variant drops."""
    edge_counts = deduplicate_edges(repartition_by_pair(edges), copies=count("*"))
    weighted_edges = edge_counts.withColumn("weight", lit(1))
    rules = {
        "graph_rank": graph_update_rule(weight="copies"),
        "link_rank": link_update_rule(),
    }
    return iterate_ranks(weighted_edges, rules, iterations)


def sweep_reset_probs(
    edges: DataFrame,
    reset_percents: Sequence[int],
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return multigraph ranks ``(reset_percent, id, rank)`` for each reset probability."""
    param_columns = param_column_names(reset_percents)
    rules = {
        name: graph_update_rule(percent / 100)
        for name, percent in param_columns.items()
    }
    ranks = iterate_ranks(
        count_parallel_edges(repartition_by_pair(edges)), rules, iterations
    )
    return unpivot_param_columns(ranks, param_columns, "reset_percent", "rank")


def _personalized_update_rule(
    landmark: int | str | None, reset_prob: float
) -> RankUpdateRule:
    overrides = (
        {} if landmark is None else {landmark: RankParams(1.0, reset_prob, reset_prob)}
    )
    return RankUpdateRule(1 - reset_prob, RankParams(0.0, 0.0, 0.0), overrides)


def personalized_pagerank(
    edges: DataFrame,
    landmarks: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    reset_prob: float = DEFAULT_RESET_PROB,
) -> DataFrame:
    """Return positive ranks ``(landmark_id, id, rank)`` for walks restarting at each landmark."""
    validate_reset_prob(reset_prob)
    # Null-weight self-loops propagate no rank, but keep landmarks without edges in the vertex set.
    self_loops = landmarks.select(col("id").alias("src"), col("id").alias("dst"))
    weighted_edges = unit_weight_edges(repartition_by_pair(edges)).unionByName(
        self_loops, allowMissingColumns=True
    )

    def rank_batch(param_columns: dict) -> DataFrame:
        rules = {
            name: _personalized_update_rule(id_, reset_prob)
            for name, id_ in param_columns.items()
        }
        return iterate_ranks(weighted_edges, rules, iterations)

    ranks = run_in_param_batches(
        landmarks.select("id"), rank_batch, "landmark_id", "rank"
    )
    return ranks.filter(col("rank") > 0)


def pagerank_by_period(
    edges: DataFrame, period: Column, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return multigraph ranks ``(period, id, rank)`` over edges created in or before each period."""
    dated_edges = edges.select("src", "dst", period.alias("period")).dropna()
    partitioned_edges = repartition_by_pair(dated_edges)

    def rank_batch(param_columns: dict) -> DataFrame:
        weights = {
            f"{name}_weight": F.sum(when(col("period") <= lit(cutoff), 1))
            for name, cutoff in param_columns.items()
        }
        rules = {
            name: graph_update_rule(weight=f"{name}_weight") for name in param_columns
        }
        weighted_edges = deduplicate_edges(partitioned_edges, **weights)
        return iterate_ranks(weighted_edges, rules, iterations, own_vertices=True)

    ranks = run_in_param_batches(
        dated_edges.select("period").distinct(), rank_batch, "period", "rank"
    )
    return ranks.filter(col("rank").isNotNull())


def trace_convergence(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    reset_prob: float = DEFAULT_RESET_PROB,
) -> DataFrame:
    """Return ``(iteration, rank_sum, total_change, max_change)`` for multigraph PageRank.

    Ranks never decrease, and each iteration's delta is the previous delta propagated along the
    edges and damped. Tracking only the deltas avoids joining each iteration to the previous one.
    """
    rule = graph_update_rule(reset_prob)
    initial_rank = rule.start(col("id"))
    damped_delta = ((1 - reset_prob) * F.sum(col("rise") * col("weight"))).alias("rise")
    with rank_loop(count_parallel_edges(edges), {"rank": rule}) as loop:
        # Iteration 0 is the delta from zero to the initial ranks.
        initial_delta = edge_endpoints(loop.layout.stored).select(
            "id", initial_rank.alias("rise")
        )
        first_delta = loop.advance(1).select(
            "id", (col("rank") - initial_rank).alias("rise")
        )
        deltas = [checkpoint(initial_delta.filter("rise > 0")), checkpoint(first_delta)]
        while len(deltas) <= iterations:
            messages = loop.layout.send(deltas[-1])
            deltas.append(
                checkpoint(messages.groupBy(col("dst").alias("id")).agg(damped_delta))
            )
    indexed_deltas = [
        delta.select(lit(iteration), "rise") for iteration, delta in enumerate(deltas)
    ]
    zero_deltas = edges.sparkSession.range(len(deltas)).selectExpr(
        "int(id) AS iteration", "0D AS rise"
    )
    # The unpartitioned window is safe: its input has only one row per iteration.
    rank_sum = F.sum("total_change").over(Window.orderBy("iteration"))
    return (
        reduce(DataFrame.union, indexed_deltas, zero_deltas)
        .groupBy("iteration")
        .agg(F.sum("rise").alias("total_change"), F.max("rise").alias("max_change"))
        .select("iteration", rank_sum.alias("rank_sum"), "total_change", "max_change")
        .filter(col("iteration").between(1, iterations))
    )


def pagerank_until_converged(
    edges: DataFrame,
    tolerance: float = 1e-3,
    max_iterations: int = 300,
    reset_prob: float = DEFAULT_RESET_PROB,
) -> ConvergedRanks:
    """Run standard PageRank on the distinct edges until every rank's error is within ``tolerance``.

    Redistributing the rank of sinks uniformly only rescales the solution, so one final
    normalization replaces a global sum per iteration. The iteration sums a power series: once a
    batch of iterations increases no rank by more than a fraction f of that vertex's rank after the
    first batch, all remaining batches combined increase no rank by more than f of its limit.
    """
    if reset_prob <= 0:
        raise ValueError("convergence needs a positive reset probability")
    batch_size = STEPS_PER_CHECKPOINT
    weighted_edges = unit_weight_edges(repartition_by_pair(edges))
    with rank_blocks(
        weighted_edges, {"rank": _uniform_reset_rule(reset_prob, reset_prob)}
    ) as loop:
        first_state = state = stage(loop.advance(batch_size - 1))
        change = float("inf")
        for iterations in range(2 * batch_size - 1, max_iterations + 1, batch_size):
            previous_state, state = state, stage(loop.advance(batch_size, state))
            change = loop.growth(first_state, previous_state, state)
            if previous_state is not first_state:
                discard(previous_state)
            if change <= tolerance / (1 + tolerance):
                log.info(
                    "converged after %d iterations, last change %.3g",
                    iterations,
                    change,
                )
                ranks = _l1_normalize(loop.ranks(state), "rank")
                return ConvergedRanks(ranks, iterations, change)
    raise NotConvergedError(
        f"ranks still move by {change:.3g} after {max_iterations} iterations"
    )


def _l1_normalize(scores: DataFrame, column: str) -> DataFrame:
    total = scores.agg(F.sum(column)).first()[0]
    return scores.withColumn(column, col(column) / (total or 1.0))


def compute_hits_scores(
    links: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return ``(id, hub, authority)`` from Kleinberg's HITS on the distinct links.

    Each score column sums to 1. Scaling commutes with the sums, so scores are normalized only at
    checkpoints. Between checkpoints they grow by at most a factor of the link count per iteration,
    which is far from overflowing.
    """
    if iterations < 1:
        raise ValueError("hub and authority scores need at least one iteration")
    return run_with_encoded_ids(
        deduplicate_edges(links), partial(_run_hits_iterations, iterations=iterations)
    )


def _run_hits_iterations(edges: DataFrame, iterations: int) -> DataFrame:
    receiver_id = col("dst").alias("id")
    score_sum = F.sum("score").alias("score")
    with laid_out(edges) as layout:

        def update_authorities(hubs: DataFrame) -> DataFrame:
            return layout.send(hubs).groupBy(receiver_id).agg(score_sum)

        def update_hubs(authorities: DataFrame) -> DataFrame:
            return (
                layout.reversed().send(authorities).groupBy(receiver_id).agg(score_sum)
            )

        authorities = update_authorities(layout.senders().withColumn("score", lit(1.0)))
        batch_size = STEPS_PER_CHECKPOINT // 2
        for n_completed in range(1, iterations + 1, batch_size):
            n_steps = min(batch_size, iterations - n_completed)
            authorities = iterate_n_times(
                lambda df: update_authorities(update_hubs(df)), authorities, n_steps
            )
            authorities = _l1_normalize(checkpoint(authorities), "score")
        hubs = _l1_normalize(checkpoint(update_hubs(authorities)), "score")
    scores = hubs.toDF("id", "hub").join(
        authorities.toDF("id", "authority"), "id", "full"
    )
    return scores.fillna(0.0, ["hub", "authority"])
