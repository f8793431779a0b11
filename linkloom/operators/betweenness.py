"""Estimate betweenness centrality from all shortest paths between sampled vertex pairs.

Each pair is searched with a balanced bidirectional BFS, which always expands the side whose
frontier has fewer edges (Borassi and Natale, 2016). In a small-world graph the two searches meet
after visiting about the square root of the graph, usually reaching a hub without expanding it.

The search state has one row per active pair and visited vertex: the search direction that reached
it (``outward``), its BFS ``level``, the number of shortest ``paths`` to it, and the ``cost`` in
edges of expanding it. ``moved`` flags the frontier that was just expanded, and ``met`` counts the
paths that have just arrived from the opposite direction.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    pmod,
    when,
)

from linkloom.functions.numbers import seeded_hash
from linkloom.operators.edges import directed_degrees, simple_edges
from linkloom.operators.graph import Graph, triplets
from linkloom.plans.layout import STEPS_PER_CHECKPOINT, EdgeLayout, laid_out
from linkloom.plans.ordering import with_global_row_number
from linkloom.plans.scratch import checkpoint, discard, stage, stage_with_count

# Capped because one row per pair is broadcast at every BFS level.
MAX_PAIRS = 1_000_000
# Reverse edges are keyed by the bitwise NOT of the vertex number, so one join serves both directions.
BIDIRECTIONAL_EDGES_SQL = """inline(array(
    struct(src_number AS src, dst_number AS dst, dst_out_degree AS onward),
    struct(~dst_number AS src, src_number AS dst, src_in_degree AS onward)))"""


def estimate_betweenness(
    edges: DataFrame, pairs: int = 8_192, seed: int = 0
) -> DataFrame:
    """Return ``(id, betweenness)``, the estimated number of shortest directed paths via each vertex.

    A pair with several shortest paths counts fractionally. The estimate is unbiased, and exact if
    ``pairs`` covers all ordered pairs. Normalized to a fraction b of all pairs, its standard error
    is at most sqrt(b / pairs), so relative accuracy is best for high-betweenness vertices.
    """
    if not 0 < pairs <= MAX_PAIRS:
        raise ValueError(f"pairs must lie between 1 and {MAX_PAIRS}")
    edges = stage(simple_edges(edges))
    vertices = with_global_row_number(
        directed_degrees(edges), [seeded_hash(seed, "id")], "number"
    )
    n_vertices = vertices.count()
    total_pairs = n_vertices * (n_vertices - 1)
    if not total_pairs:
        return vertices.select("id", lit(0.0).alias("betweenness"))
    pairs = min(pairs, total_pairs)
    states = [stage(_sample_pair_endpoints(vertices, n_vertices, pairs, seed))]
    with laid_out(
        triplets(Graph(vertices, edges)).selectExpr(BIDIRECTIONAL_EDGES_SQL)
    ) as layout:
        while (state := _advance_search(layout, states[-1])) is not None:
            states.append(state)
        path_shares = checkpoint(_accumulate_path_shares(layout, states)).toDF(
            "number", "share"
        )
    discard(*states)
    betweenness = coalesce("share", lit(0.0)) * (total_pairs / pairs)
    return vertices.join(path_shares, "number", "left").select(
        "id", betweenness.alias("betweenness")
    )


def _sample_pair_endpoints(
    vertices: DataFrame, n_vertices: int, pairs: int, seed: int
) -> DataFrame:
    """Sample pairs without replacement, with round-robin sources, and return both endpoints."""
    source = col("pair") % n_vertices
    target_offset = expr(f"pair div {n_vertices}") + pmod(
        seeded_hash(seed, source), n_vertices - 1
    )
    target = (source + 1 + target_offset % (n_vertices - 1)) % n_vertices
    endpoints = (
        vertices.sparkSession.range(pairs)
        .selectExpr("int(id) AS pair", "explode(array(true, false)) AS outward")
        .withColumn("number", when(col("outward"), source).otherwise(target))
    )
    return endpoints.join(vertices, "number").selectExpr(
        "pair",
        "number AS id",
        "outward",
        "0 AS level",
        "1D AS paths",
        "IF(outward, out_degree, in_degree) AS cost",
        "false AS moved",
        "double(NULL) AS met",
        "0 AS now",
    )


def _expand_frontier(layout: EdgeLayout, frontier: DataFrame) -> DataFrame:
    return layout.send(frontier.withColumn("id", expr("IF(outward, id, ~id)")))


def _advance_search(layout: EdgeLayout, state: DataFrame) -> DataFrame | None:
    """Expand the cheaper frontier of each active pair by one level. Return None if none is active."""
    next_directions = (
        state.groupBy("pair")
        .agg(
            expr("sum(cost) FILTER (WHERE outward) AS ahead"),
            expr("sum(cost) FILTER (WHERE NOT outward) AS behind"),
            count("met").alias("meetings"),
        )
        .filter("ahead > 0 AND behind > 0 AND meetings = 0")
        .selectExpr("pair", "ahead <= behind AS turn")
    )
    should_expand = expr("outward = turn AND cost > 0")
    visited = state.join(broadcast(next_directions), "pair").withColumn(
        "moved", should_expand
    )
    messages = _expand_frontier(layout, visited.filter("moved")).selectExpr(
        "pair",
        "dst AS id",
        "outward",
        "now + 1 AS level",
        "paths",
        "onward AS cost",
        "now",
    )
    next_state, n_rows = stage_with_count(
        visited.withColumn("cost", expr("IF(moved, 0, cost)"))
        .unionByName(messages, allowMissingColumns=True)
        .groupBy("pair", "id")
        .agg(
            min_by("outward", "level").alias("outward"),
            F.min("level").alias("level"),
            expr("coalesce(sum(IF(level <= now, paths, NULL)), sum(paths)) AS paths"),
            min_by("cost", "level").alias("cost"),
            F.max("moved").alias("moved"),
            expr(
                "IF(min(outward) < max(outward), sum(IF(level > now, paths, 0)), NULL) AS met"
            ),
            (F.max("now") + 1).alias("now"),
        )
    )
    return next_state if n_rows else None


def _accumulate_path_shares(layout: EdgeLayout, states: list[DataFrame]) -> DataFrame:
    """Return ``(id, share)``, the fraction of shortest paths via each vertex, summed over pairs.

    Flows propagate backwards from the meeting vertices. A ``flow`` is keyed by the level at which
    its vertex was reached, and is the fraction of the pair's shortest paths that extend any one
    path to that vertex. Finalized shares are carried in the same DataFrame at level -1.
    """
    meeting_vertices = checkpoint(
        reduce(DataFrame.union, states).filter("met > 0").repartition("pair")
    )
    last_meeting_step = meeting_vertices.agg(F.max("now")).first()[0] or 0
    path_totals = meeting_vertices.groupBy("pair").agg(
        expr("sum(paths * met) AS total")
    )
    flows = meeting_vertices.join(path_totals, "pair").selectExpr(
        "pair",
        "id",
        """stack(3, outward, level, met / total,
                    NOT outward, now, paths / total,
                    outward, -1, sign(level) * paths * met / total) AS (outward, level, flow)""",
    )
    flow_keys = ["pair", "outward", "id", "level"]
    backpropagate_sql = """inline(IF(parent IS NULL, array(struct(id, level, flow)), array(
        struct(parent AS id, parent_level AS level, flow),
        struct(parent AS id, -1 AS level, sign(parent_level) * paths * flow AS flow))))"""
    for iteration, state in enumerate(reversed(states[1 : last_meeting_step + 1]), 1):
        parent_edges = _expand_frontier(layout, state.filter("moved")).selectExpr(
            "pair",
            "outward",
            "dst AS id",
            "now AS level",
            "IF(outward, src, ~src) AS parent",
            "level AS parent_level",
            "paths",
        )
        flows = (
            flows.hint("shuffle_hash")
            .join(parent_edges, flow_keys, "left")
            .selectExpr("pair", "outward", backpropagate_sql)
            .groupBy(flow_keys)
            .agg(F.sum("flow").alias("flow"))
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            flows = checkpoint(flows)
    return flows.filter("level = -1").groupBy("id").agg(F.sum("flow").alias("share"))
