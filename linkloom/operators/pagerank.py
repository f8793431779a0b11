"""Fixed-iteration PageRank, in two variants that produce different results.

Both set a vertex's rank to ``p + (1 - p) * received``. Neither normalises the ranks or
redistributes the rank of sinks.

* :func:`pagerank_links` deduplicates links and initialises every source to 1. An id that receives
  no contributions is dropped and stops contributing.
* :func:`pagerank_graph` counts parallel edges and initialises every vertex to 0. A vertex that
  receives no contributions keeps its rank.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from linkloom.functions.numbers import DEFAULT_RESET_PROB
from linkloom.operators.edges import deduplicate_edges, edge_endpoints
from linkloom.operators.encoding import run_with_encoded_ids
from linkloom.operators.graph import (
    Graph,
    out_degrees,
    with_transition_weights,
    triplets,
)
from linkloom.operators.vertex_blocks import VertexBlocks, in_blocks
from linkloom.operators.vertex_kernels import (
    own_rank_rows,
    rank_growth,
    rank_rows,
    rank_step,
)
from linkloom.plans.layout import EdgeLayout, laid_out, iterate_n_times
from linkloom.plans.scratch import checkpoint, discard, stage_with_count

DEFAULT_ITERATIONS = 20
# Sentinel id for an unknown source in edge lists. Only this id starts at the reset probability.
UNKNOWN_SOURCE = -1


class RankParams(NamedTuple):
    """Per-vertex parameters of a rank update rule.

    ``start`` is the initial rank, ``base`` is added to the damped contributions, and ``idle`` is
    the rank after an iteration with no incoming contributions. None means unranked.
    """

    start: float
    base: float
    idle: float | None


@dataclass(frozen=True)
class RankUpdateRule:
    """A rank recurrence: the next rank is ``base + damping * received``.

    ``usual`` holds the default parameters, and ``exceptions`` overrides them by vertex id.
    ``weight`` names the edge column used to split a source's rank proportionally among its edges.
    """

    damping: float
    usual: RankParams
    exceptions: Mapping[int | str, RankParams] = field(default_factory=dict)
    weight: str = "weight"

    def _level(self, vertex: Column, name: str) -> Column:
        value = lit(getattr(self.usual, name)).cast("double")
        for id_, params in self.exceptions.items():
            # A string literal compares cleanly with both integer and string ids.
            value = when(vertex == str(id_), getattr(params, name)).otherwise(value)
        return value

    def start(self, vertex: Column) -> Column:
        """Return the initial rank."""
        return self._level(vertex, "start")

    def update(self, vertex: Column, received: Column) -> Column:
        """Return the next rank. ``received`` is null if there were no contributions."""
        damped = self._level(vertex, "base") + self.damping * received
        return coalesce(damped, self._level(vertex, "idle"))

    def plain(self) -> dict:
        """Convert the rule to built-in types so executors can read it without this package."""
        exceptions = {id_: tuple(params) for id_, params in self.exceptions.items()}
        return {**vars(self), "usual": tuple(self.usual), "exceptions": exceptions}


def validate_reset_prob(reset_prob: float) -> None:
    """Reject a reset probability outside [0, 1]."""
    if not 0.0 <= reset_prob <= 1.0:
        raise ValueError(
            f"the reset probability must lie between 0 and 1, not {reset_prob}"
        )


def link_update_rule() -> RankUpdateRule:
    """Return the update rule for :func:`pagerank_links`, in which a null rank means unranked."""
    return RankUpdateRule(
        1 - DEFAULT_RESET_PROB, RankParams(1.0, DEFAULT_RESET_PROB, None)
    )


def graph_update_rule(
    reset_prob: float = DEFAULT_RESET_PROB, weight: str = "weight"
) -> RankUpdateRule:
    """Return the update rule for :func:`pagerank_graph`."""
    validate_reset_prob(reset_prob)
    overrides = {UNKNOWN_SOURCE: RankParams(reset_prob, reset_prob, reset_prob)}
    return RankUpdateRule(
        1 - reset_prob, RankParams(0.0, reset_prob, 0.0), overrides, weight
    )


class JoinRankRunner:
    """Runs rank recurrences together by joining against one edge layout, one column each.

    Between iterations only vertices with an incoming edge have a row. The rank of any other
    vertex is a constant, so :meth:`finish` adds it at the end.
    """

    def __init__(self, layout: EdgeLayout, recurrences: Mapping[str, RankUpdateRule]):
        self.layout = layout
        self.recurrences = recurrences
        self._next_ranks = []
        for name, rule in recurrences.items():
            received = F.sum(self._rank(name, "src") * col(rule.weight))
            self._next_ranks.append(rule.update(col("dst"), received).alias(name))

    def _rank(self, name: str, id_col: str) -> Column:
        null_received = lit(None).cast("double")
        return coalesce(name, self.recurrences[name].update(col(id_col), null_received))

    def start(self, vertices: DataFrame) -> DataFrame:
        """Return the initial ranks of the given vertices."""
        ranks = {name: rule.start(col("id")) for name, rule in self.recurrences.items()}
        return vertices.withColumns(ranks)

    def step(self, ranks: DataFrame) -> DataFrame:
        """Run one synchronous iteration."""
        received = self.layout.send(ranks, "left").groupBy("dst").agg(*self._next_ranks)
        return received.withColumnRenamed("dst", "id")

    def advance(self, iterations: int, ranks: DataFrame | None = None) -> DataFrame:
        """Run ``iterations`` steps from ``ranks``, or from the initial ranks if omitted."""
        if ranks is None:
            ranks = self.start(self.layout.senders())
        return iterate_n_times(self.step, ranks, iterations)

    def finish(self, ranks: DataFrame) -> DataFrame:
        """Add the vertices that have no incoming edge."""
        all_vertices = self.layout.senders().join(
            ranks.hint("shuffle_hash"), "id", "full"
        )
        return all_vertices.withColumns(
            {name: self._rank(name, "id") for name in self.recurrences}
        )


@contextmanager
def rank_loop(
    edges: DataFrame, recurrences: Mapping[str, RankUpdateRule]
) -> Iterator[JoinRankRunner]:
    """Yield a :class:`JoinRankRunner` over distinct edges with the recurrences' weight columns."""
    weight_cols = sorted({rule.weight for rule in recurrences.values()})
    with laid_out(
        edges.select("src", "dst", *weight_cols), shares=weight_cols
    ) as layout:
        yield JoinRankRunner(layout, recurrences)


class BlockRankRunner:
    """Runs rank recurrences together over vertex blocks. A state holds one iteration's messages."""

    def __init__(self, graph: VertexBlocks, recurrences: Mapping[str, RankUpdateRule]):
        self.graph = graph
        self.rules = {name: rule.plain() for name, rule in recurrences.items()}

    def advance(self, iterations: int, state: DataFrame | None = None) -> DataFrame:
        """Run ``iterations`` steps from ``state``, or from the initial state if omitted."""
        return self.graph.exchange(partial(rank_step, self.rules), iterations, state)

    def growth(
        self, baseline: DataFrame, previous: DataFrame, current: DataFrame
    ) -> float:
        """Return the max rank increase from ``previous`` to ``current``, relative to ``baseline``."""
        indexed_states = enumerate((baseline, previous, current))
        states = [
            state.withColumn("moment", lit(index)) for index, state in indexed_states
        ]
        history = reduce(DataFrame.union, states)
        growth_fn = partial(rank_growth, self.rules)
        increases = self.graph.read(history, growth_fn, "growth double")
        return increases.agg(F.max("growth")).first()[0] or 0.0

    def ranks(self, state: DataFrame) -> DataFrame:
        """Materialise ``id`` and one rank column per recurrence, for every vertex."""
        return self._stored(state, partial(rank_rows, self.rules))

    def own_ranks(self, iterations: int) -> DataFrame:
        """Materialise the ranks after ``iterations`` steps, each only for its own edges' endpoints."""
        rows_fn = partial(own_rank_rows, self.rules, iterations <= 0)
        return self._stored(self.advance(max(iterations, 1)), rows_fn)

    def _stored(self, state: DataFrame, rows_fn: Callable) -> DataFrame:
        schema = ", ".join(f"`{name}` double" for name in self.rules)
        return self.graph.vertices(state, rows_fn, schema)


@contextmanager
def rank_blocks(
    edges: DataFrame, recurrences: Mapping[str, RankUpdateRule]
) -> Iterator[BlockRankRunner]:
    """Yield a :class:`BlockRankRunner` over distinct edges with the recurrences' weight columns."""
    weight_cols = sorted({rule.weight for rule in recurrences.values()})
    staged_edges, n_edges = stage_with_count(edges.select("src", "dst", *weight_cols))
    with in_blocks(staged_edges, n_edges, weight_cols, grouped=True) as graph:
        discard(staged_edges)
        yield BlockRankRunner(graph, recurrences)


def iterate_ranks(
    edges: DataFrame,
    recurrences: Mapping[str, RankUpdateRule],
    iterations: int,
    own_vertices: bool = False,
) -> DataFrame:
    """Return ``id`` and one rank column per recurrence, for every endpoint of the weighted edges.

    Multiple ranks per vertex shuffle enough data to justify partitioning the vertices into blocks.

    With ``own_vertices``, each recurrence ranks the subgraph of edges whose weight is not null,
    and is null for all other vertices. This requires positive weights and :class:`RankParams`
    without None values.
    """
    if own_vertices:
        with rank_blocks(edges, recurrences) as runner:
            return runner.own_ranks(iterations)
    if len(recurrences) > 1 and iterations > 0:
        with rank_blocks(edges, recurrences) as runner:
            return runner.ranks(runner.advance(iterations))
    with rank_loop(edges, recurrences) as runner:
        if iterations <= 0:
            return runner.start(edge_endpoints(edges))
        return checkpoint(runner.finish(runner.advance(iterations)))


def count_parallel_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, setting ``weight`` to the number of parallel edges."""
    return deduplicate_edges(edges, weight=count("*"))


def unit_weight_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, setting ``weight`` to 1."""
    return deduplicate_edges(edges).withColumn("weight", lit(1))


def pagerank_links(links: DataFrame, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Return ``(id, rank)`` for the ids still ranked at the end; an acyclic graph may have none."""

    def compute_ranks(edges: DataFrame) -> DataFrame:
        with rank_loop(edges, {"rank": link_update_rule()}) as runner:
            return checkpoint(
                runner.advance(iterations).filter(col("rank").isNotNull())
            )

    return run_with_encoded_ids(unit_weight_edges(links), compute_ranks)


def pagerank_edges(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    reset_prob: float = DEFAULT_RESET_PROB,
) -> DataFrame:
    """Return ``(id, rank)`` for every edge endpoint, using the multigraph update rule."""
    return iterate_ranks(
        count_parallel_edges(edges), {"rank": graph_update_rule(reset_prob)}, iterations
    )


def pagerank_graph(
    graph: Graph,
    iterations: int = DEFAULT_ITERATIONS,
    reset_prob: float = DEFAULT_RESET_PROB,
) -> Graph:
    """Add a ``rank`` to every vertex and a transition ``weight`` to every edge."""
    ranks = pagerank_edges(graph.edges, iterations, reset_prob)
    rank = coalesce("rank", graph_update_rule(reset_prob).start(col("id")))
    vertices = (
        graph.vertices.drop("rank").join(ranks, "id", "left").withColumn("rank", rank)
    )
    return Graph(vertices, with_transition_weights(graph).edges)


def rank_contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(src, dst, contribution)`` for links with a ranked source; links must be distinct."""
    rank_per_link = ranks.join(out_degrees(Graph.from_edges(links)), "id").select(
        "id", (col("rank") / col("out_degree")).alias("portion")
    )
    contributions = triplets(
        Graph(rank_per_link, links.select("src", "dst")), ["src"], "inner"
    )
    return contributions.withColumnRenamed("src_portion", "contribution")


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Return ``(id, total)``: the sum of contributions per destination."""
    by_dst = contributions.groupBy(col("dst").alias("id"))
    return by_dst.agg(F.sum("contribution").alias("total"))


def with_contribution_shares(contributions: DataFrame) -> DataFrame:
    """Add each contribution's ``share`` of its destination's total."""
    with_totals = triplets(
        Graph(sum_contributions(contributions), contributions), ["dst"], "inner"
    )
    share = col("contribution") / col("dst_total")
    return with_totals.withColumn("share", share).drop("dst_total")
