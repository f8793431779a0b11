"""Shortest paths and random walks."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from linkloom.functions.numbers import seeded_hash
from linkloom.operators.edges import (
    deduplicate_edges,
    reverse_edges,
    simple_edges,
    with_self_loops,
)
from linkloom.operators.graph import Graph, out_degrees, triplets
from linkloom.plans.lanes import run_in_param_batches
from linkloom.plans.layout import LOOP_SETTINGS, laid_out, iterate_until_converged
from linkloom.plans.ordering import with_row_number_per_key
from linkloom.plans.scratch import discard, stage, stage_with_count
from linkloom.plans.sessions import child_session, to_child_session
from linkloom.plans.sizing import choose_num_partitions
from linkloom.plans.skew import SHARD, HotKeys


def relax_distances(
    edges: DataFrame, sources: DataFrame, distance_cols: Sequence[str]
) -> DataFrame:
    """Compute the minimum total ``length`` from ``sources(id, *distance_cols)``, per column.

    Runs Bellman-Ford to convergence, with only the vertices that improved in the last iteration
    sending messages. Lengths must be non-negative. A distance is null for unreachable vertices.
    """
    is_self_loop = col("stay")
    shortest = {
        name: F.min(col(name) + when(is_self_loop, 0).otherwise(col("length")))
        for name in distance_cols
    }
    improved = [
        ~shortest[name].eqNullSafe(F.min(when(is_self_loop, col(name))))
        for name in distance_cols
    ]
    aggregations = [
        *(shortest[name].alias(name) for name in distance_cols),
        reduce(or_, improved).alias("changed"),
    ]
    reachable = (
        edges.select(col("dst").alias("id")).union(sources.select("id")).distinct()
    )
    with laid_out(with_self_loops(edges, reachable)) as layout:

        def step(state: DataFrame) -> DataFrame:
            messages = layout.send(state).filter("stay OR changed")
            return messages.groupBy(col("dst").alias("id")).agg(*aggregations)

        return iterate_until_converged(step, sources.withColumn("changed", lit(True)))


def landmark_hops(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return ``(landmark_id, id, hops)``: each vertex's fewest hops to each reachable landmark."""
    reversed_edges = reverse_edges(simple_edges(edges)).withColumn("length", lit(1))

    def compute_batch_hops(landmark_by_col: dict) -> DataFrame:
        initial_hops = {
            name: when(col("id") == landmark, 0)
            for name, landmark in landmark_by_col.items()
        }
        batch = landmarks.select("id").filter(
            col("id").isin(list(landmark_by_col.values()))
        )
        return relax_distances(
            reversed_edges, batch.withColumns(initial_hops), list(landmark_by_col)
        )

    return run_in_param_batches(
        landmarks.select("id"), compute_batch_hops, "landmark_id", "hops"
    ).dropna()


def nearest_landmark_distance(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return ``(id, distance)`` from the nearest landmark; an edge of weight w > 0 has length 1/w."""
    lengths = deduplicate_edges(
        edges.filter(col("weight") > 0), length=1.0 / F.max("weight")
    )
    sources = landmarks.select("id", lit(0.0).alias("distance"))
    return relax_distances(lengths, sources, ["distance"])


def random_walks(
    edges: DataFrame, walks_per_vertex: int = 2, steps: int = 10, seed: int = 0
) -> DataFrame:
    """Return ``(start_id, walk_no, walk)``: uniform random walks from every non-sink vertex.

    A walk ends early only at a sink. Each vertex's outgoing edges are numbered, so a step is an
    equi-join on an index hashed from the walk key and step number: no adjacency list is built,
    and the output is deterministic. The cached edges are not reshuffled, walkers carry only their
    current position, and the full walks are assembled once, at the end.
    """
    edges, n_edges = stage_with_count(simple_edges(edges))
    degrees, n_starts = stage_with_count(out_degrees(Graph.from_edges(edges)))
    with_dst_degree = triplets(Graph(degrees, edges), ["dst"])
    numbered = stage(
        with_row_number_per_key(with_dst_degree, "src", ["dst"], "choice", like=edges)
    )
    starts = degrees.select(
        col("id").alias("start_id"),
        explode(sequence(lit(1), lit(walks_per_vertex))).alias("walk_no"),
        col("id").alias("src"),
        "out_degree",
    )
    spark = edges.sparkSession
    positions = [starts]
    walk_keys = ["start_id", "walk_no"]
    settings = {
        **LOOP_SETTINGS,
        "spark.sql.shuffle.partitions": choose_num_partitions(spark, n_edges),
    }
    with child_session(spark, settings):
        cached_edges = to_child_session(numbered).repartition("src", "choice").persist()
        try:
            for step in range(steps):
                edge_index = pmod(
                    seeded_hash(seed, *walk_keys, lit(step)), "out_degree"
                )
                walkers = (
                    to_child_session(positions[-1])
                    .filter("out_degree > 0")
                    .withColumn("choice", edge_index)
                )
                traversed = _join_walkers_to_edges(
                    walkers.drop("out_degree"), cached_edges
                )
                next_positions = traversed.selectExpr(
                    *walk_keys, "dst AS src", "dst_out_degree AS out_degree"
                )
                positions.append(stage(next_positions, compression="zstd"))
        finally:
            cached_edges.unpersist()
            discard(edges, numbered)
    step_dfs = [
        df.selectExpr(*walk_keys, "src", f"{step} AS step")
        for step, df in enumerate(positions)
    ]
    walk = sort_array(collect_list(struct("step", "src")))["src"].alias("walk")
    n_partitions = choose_num_partitions(
        spark, n_starts * walks_per_vertex * len(positions)
    )
    return (
        reduce(DataFrame.union, step_dfs)
        .repartition(n_partitions, *walk_keys)
        .groupBy(walk_keys)
        .agg(walk)
    )


def _join_walkers_to_edges(walkers: DataFrame, numbered_edges: DataFrame) -> DataFrame:
    """Join walkers to their chosen edges, salting the hot keys caused by skew at hub vertices."""
    join_keys = ["src", "choice"]
    hot_keys = HotKeys.find(walkers, join_keys)
    if not hot_keys:
        return numbered_edges.join(walkers.hint("shuffle_hash"), join_keys)
    salted_walkers = hot_keys.split(hot_keys.part(walkers, hot=True))
    replicated_edges = hot_keys.replicate(hot_keys.part(numbered_edges, hot=True))
    salted = salted_walkers.join(
        replicated_edges.hint("shuffle_hash"), [*join_keys, SHARD]
    ).drop(SHARD)
    unsalted = numbered_edges.join(
        hot_keys.part(walkers, hot=False).hint("shuffle_hash"), join_keys
    )
    return unsalted.unionByName(salted)
