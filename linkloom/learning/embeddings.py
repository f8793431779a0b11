"""Vertex embeddings by iterated random projection, based on FastRP (Chen et al., 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, expr, sqrt

from linkloom.operators.edges import (
    symmetrize_edges,
    edge_endpoints,
    to_undirected_edges,
    with_self_loops,
)
from linkloom.operators.vertex_blocks import assign_blocks_by_locality
from linkloom.plans.layout import LOOP_SETTINGS
from linkloom.plans.scratch import discard, stage, stage_with_count
from linkloom.plans.sessions import child_session, to_child_session
from linkloom.plans.sizing import choose_num_partitions
from linkloom.plans.skew import N_SHARDS, HotKeys, lookup

# Avoid a shuffle when both sides are already co-partitioned on a subset of the join keys.
EMBEDDING_SPARK_CONF = {
    **LOOP_SETTINGS,
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def compute_vertex_embeddings(
    edges: DataFrame, dimensions: int = 32, smoothings: int = 1, seed: int = 0
) -> DataFrame:
    """Return ``(id, embedding)`` with unit vectors that are similar for nearby vertices.

    Each id is hashed to a random vector, and each vertex is initialised with the sum over itself
    and its neighbours. Each smoothing iteration sums those vectors over the neighbourhood again.
    Vertices are weighted by their inverse square root degree so that hubs do not dominate.

    Vectors are much wider than edge rows, so nearby vertices are first co-located in the same
    partition, where their vectors are partially aggregated before the shuffle. A hub's edges are
    assigned to its neighbours' partitions.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    random_sums = [
        expr(f"sum(double(hash({seed}, '{dim}', dst))) AS {dim}") for dim in dim_cols
    ]
    weighted_sums = [expr(f"sum({dim} * pull) AS {dim}") for dim in dim_cols]
    norm = expr(f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)})")
    unit_vector = array(*[expr(f"float({dim} / length)") for dim in dim_cols]).alias(
        "embedding"
    )
    degree = count("*").alias("degree")
    undirected_edges, n_edges = stage_with_count(to_undirected_edges(edges))
    n_partitions = choose_num_partitions(edges.sparkSession, 2 * n_edges)
    arcs = _build_partitioned_arcs(undirected_edges, n_edges, n_partitions)

    def build_messages(arc_df: DataFrame, vectors: DataFrame) -> DataFrame:
        if "part" not in vectors.columns:
            replicas = (
                arc_df.select("part", "src")
                .distinct()
                .hint("shuffle_hash")
                .join(vectors, "src")
            )
            vectors = replicas.repartitionById(n_partitions, "part")
        weighted_vectors = vectors.withColumn("pull", sqrt(1 / col("degree")) / norm)
        return arc_df.join(weighted_vectors.hint("shuffle_hash"), ["part", "src"])

    with child_session(
        edges.sparkSession,
        {**EMBEDDING_SPARK_CONF, "spark.sql.shuffle.partitions": n_partitions},
    ):
        arcs = to_child_session(arcs).repartitionById(n_partitions, "part").persist()
        try:
            non_hub_arcs = arcs.filter("NOT from_hub")
            hub_arcs = arcs.filter("from_hub")
            vectors = arcs.groupBy("src").agg(degree, *random_sums)
            messages = build_messages(
                non_hub_arcs,
                non_hub_arcs.groupBy("part", "src").agg(degree, *random_sums),
            )
            messages = messages.union(
                build_messages(
                    hub_arcs, hub_arcs.groupBy("src").agg(degree, *random_sums)
                )
            )
            for _ in range(smoothings):
                vectors = messages.groupBy(col("dst").alias("src")).agg(
                    degree, *weighted_sums
                )
                messages = build_messages(arcs, vectors)
            vectors_with_norm = vectors.withColumn("length", norm)
            return stage(vectors_with_norm.select(col("src").alias("id"), unit_vector))
        finally:
            arcs.unpersist()
            discard(undirected_edges)


def _build_partitioned_arcs(
    edges: DataFrame, n_edges: int, n_partitions: int
) -> DataFrame:
    """Return ``(src, dst, from_hub, part)`` for both directions of each edge, plus self-loops."""
    hubs = HotKeys.find(symmetrize_edges(edges), "src", n_rows=2 * n_edges)
    arcs = hubs.counted(
        with_self_loops(symmetrize_edges(edges), stage(edge_endpoints(edges)))
    )
    arcs = arcs.withColumn("from_hub", col(N_SHARDS) > 1)
    arcs = arcs.selectExpr(
        "IF(from_hub, dst, src) id", "IF(from_hub, src, dst) other", "from_hub"
    )
    partition_id = expr(f"int(pmod(xxhash64(id), {n_partitions}))")
    if (
        block_assignments := assign_blocks_by_locality(edges, n_edges, n_partitions)
    ) is not None:
        arcs = lookup(arcs, block_assignments, "id", "left")
        partition_id = coalesce("home", partition_id)
    endpoint_exprs = "IF(from_hub, other, id) AS src", "IF(from_hub, id, other) AS dst"
    return arcs.withColumn("part", partition_id).selectExpr(
        *endpoint_exprs, "from_hub", "part"
    )
