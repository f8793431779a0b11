"""Block-partitioned graphs for algorithms with many iterations or many values per vertex.

Vertices and their outgoing edges are partitioned into cached blocks of bounded size. Each pair of
blocks fixes the order of its boundary vertices once, so an iteration is a single cogroup that
shuffles plain value arrays instead of a keyed row per message. Hubs are replicated to every block:
each replica holds the hub's edges into that block and receives every message sent to the hub.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from linkloom.functions.numbers import seeded_hash
from linkloom.operators import vertex_kernels as kernels
from linkloom.operators.edges import symmetrize_edges
from linkloom.operators.graph import ENDPOINT_COLUMNS
from linkloom.plans.layout import LOOP_SETTINGS, STEPS_PER_CHECKPOINT
from linkloom.plans.scratch import discard, stage
from linkloom.plans.sessions import child_session, to_child_session
from linkloom.plans.sizing import (
    BLOCK_EDGES,
    VERTEX_GROUPING_EDGE_THRESHOLD,
    choose_num_partitions,
)
from linkloom.plans.skew import N_SHARDS, HotKeys

BLOCK_SCHEMA = "block int, parcel binary"
# Steps that run to convergence use ``change`` to report how much their block changed, or 0.
MESSAGE_SCHEMA = "block int, sender int, change int, parcel binary"
IS_ORIGINAL_COL = "_is_original"
LABEL_PROPAGATION_ITERATIONS = 6
# A group of neighbors is co-located only if it fills at most this fraction of a block.
MAX_GROUP_FRACTION = 0.25

# Each row holds entire arrays, so read one row per batch.
BLOCK_LOOP_SETTINGS = {
    **LOOP_SETTINGS,
    "spark.sql.inMemoryColumnarStorage.batchSize": 1,
    "spark.sql.parquet.columnarReaderBatchSize": 1,
}


@dataclass
class VertexBlocks:
    """A graph cached as ``blocks(block, parcel)``. Created by :func:`in_blocks`."""

    blocks: DataFrame
    n_blocks: int
    id_type: str

    def read(
        self, messages: DataFrame | None, kernel: Callable, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block and its incoming messages, and return the output rows."""
        if messages is None:
            empty_message_exprs = "0 AS sender", "0 AS change", "binary(NULL) AS parcel"
            messages = self.blocks.selectExpr("block", *empty_message_exprs)
        grouped_messages = (
            to_child_session(messages)
            .repartitionById(self.n_blocks, "block")
            .groupBy("block")
        )
        blocks = self.blocks.toDF("number", "arrays").groupBy("number")
        return blocks.cogroup(grouped_messages).applyInArrow(
            kernels.wrap_block_kernel(kernel), schema
        )

    def exchange(
        self, step: Callable, n_steps: int, messages: DataFrame | None = None
    ) -> DataFrame:
        """Run ``n_steps`` supersteps, truncating lineage periodically. The final messages are lazy."""
        for n_completed in range(n_steps):
            if n_completed and n_completed % STEPS_PER_CHECKPOINT == 0:
                messages = stage(messages)
            messages = self.read(messages, step, MESSAGE_SCHEMA)
        return messages

    def revise(self, messages: DataFrame, kernel: Callable) -> None:
        """Replace each block with the result of applying ``kernel`` to it and its messages."""
        updated_blocks = stage(self.read(messages, kernel, BLOCK_SCHEMA))
        self.blocks.unpersist()
        self.blocks = _sort_and_persist(
            to_child_session(updated_blocks).repartitionById(self.n_blocks, "block")
        )

    def vertices(
        self, messages: DataFrame, kernel: Callable, value_schema: str
    ) -> DataFrame:
        """Stage the vertex rows that ``kernel`` builds from the final messages, then discard those.

        The result has ``id`` followed by the columns in ``value_schema``.
        """
        vertices_df = stage(
            self.read(messages, kernel, f"id {self.id_type}, {value_schema}")
        )
        discard(messages)
        return vertices_df


@contextmanager
def in_blocks(
    edges: DataFrame,
    n_edges: int,
    weights: Sequence[str] = (),
    grouped: bool = False,
    edges_stay: bool = False,
) -> Iterator[VertexBlocks]:
    """Partition staged edges into cached blocks. Results must be staged before the context exits.

    If ``grouped``, closely connected vertices of a large graph are first co-located in one block.
    That costs extra passes over the edges but reduces shuffle volume in every step. Results do not
    depend on the block assignment.

    Lost blocks are recomputed from a staged copy, so the caller may discard the edges. With
    ``edges_stay``, the caller retains them until the context exits and no copy is written.
    """
    spark = edges.sparkSession
    n_blocks = _n_blocks(edges, n_edges)
    id_type = edges.select(coalesce(*ENDPOINT_COLUMNS)).dtypes[0][1]
    edges = edges.select(
        *[col(endpoint).cast(id_type) for endpoint in ENDPOINT_COLUMNS], *weights
    )
    hubs = HotKeys.find(edges, "src", n_rows=n_edges)
    if grouped and n_edges > VERTEX_GROUPING_EDGE_THRESHOLD.of(spark):
        with _with_block_assignments(
            edges, n_edges, n_blocks, weights
        ) as assigned_edges:
            init_messages = stage(
                _build_init_messages(assigned_edges, hubs, n_blocks, weights)
            )
    else:
        unassigned_edges = edges.withColumns(
            {f"{endpoint}_home": lit(None) for endpoint in ENDPOINT_COLUMNS}
        )
        init_messages = _build_init_messages(unassigned_edges, hubs, n_blocks, weights)
        if not edges_stay:
            init_messages = stage(init_messages)
    with child_session(
        spark, {**BLOCK_LOOP_SETTINGS, "spark.sql.shuffle.partitions": n_blocks}
    ):
        blocks = _assemble_blocks(init_messages, n_blocks, weights)
        graph = VertexBlocks(_sort_and_persist(blocks), n_blocks, id_type)
        try:
            yield graph
        finally:
            graph.blocks.unpersist()
            discard(init_messages)


def _build_init_messages(
    edges: DataFrame, hubs: HotKeys, n_blocks: int, weights: Sequence[str]
) -> DataFrame:
    """Partition the edges and build the initial messages, hash-partitioning unassigned endpoints."""
    for endpoint in ENDPOINT_COLUMNS:
        vertex_block = coalesce(f"{endpoint}_home", _hash_block_id(endpoint, n_blocks))
        vertex_block = when(col(N_SHARDS) > 1, kernels.EVERYWHERE).otherwise(
            vertex_block
        )
        with_shard_counts = replace(hubs, fingerprint=xxhash64(endpoint)).counted(edges)
        edges = with_shard_counts.withColumn(f"{endpoint}_home", vertex_block).drop(
            N_SHARDS
        )
    edge_block = expr(
        f"CASE WHEN src_home != {kernels.EVERYWHERE} THEN src_home"
        f" WHEN dst_home != {kernels.EVERYWHERE} THEN dst_home"
        f" ELSE int(pmod(xxhash64(src, dst), {n_blocks})) END"
    )
    return (
        _pack_rows_by_block(edges, edge_block)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda table: kernels.build_routing_messages(table, n_blocks, weights),
            MESSAGE_SCHEMA,
        )
    )


def _assemble_blocks(
    init_messages: DataFrame, n_blocks: int, weights: Sequence[str]
) -> DataFrame:
    """Build one block per partition. Aggregating preserves partitioning, avoiding later shuffles."""

    @arrow_udf("binary")
    def assemble(block: pa.Array, sender: pa.Array, payload: pa.Array) -> bytes:
        messages = pa.table({"block": block, "sender": sender, "parcel": payload})
        return kernels.assemble_block(messages, n_blocks, weights)["parcel"][0].as_py()

    grouped_messages = (
        to_child_session(init_messages)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
    )
    return grouped_messages.agg(assemble("block", "sender", "parcel").alias("parcel"))


def _pack_rows_by_block(df: DataFrame, block_id: Column) -> DataFrame:
    """Serialize rows into per-block binary payloads, which are much smaller than the rows."""
    return df.withColumn("block", block_id).mapInArrow(kernels.deal, BLOCK_SCHEMA)


def _hash_block_id(key: str, n_blocks: int) -> Column:
    return pmod(seeded_hash(0, key), lit(n_blocks)).cast("int")


def _sort_and_persist(partitioned_blocks: DataFrame) -> DataFrame:
    return partitioned_blocks.sortWithinPartitions("block").persist()


def _n_blocks(edges: DataFrame, n_edges: int) -> int:
    spark = edges.sparkSession
    parallelism = min(
        choose_num_partitions(spark, n_edges),
        max(2, spark.sparkContext.defaultParallelism),
    )
    return parallelism * max(
        1, math.ceil(n_edges / (parallelism * BLOCK_EDGES.of(spark)))
    )


def assign_blocks_by_locality(
    edges: DataFrame, n_edges: int, n_blocks: int
) -> DataFrame | None:
    """Return ``(id, home)``, assigning a block to each small group found by label propagation.

    Vertices in large groups are omitted. Returns None if the graph is too small to benefit.
    """
    if n_edges <= VERTEX_GROUPING_EDGE_THRESHOLD.of(edges.sparkSession):
        return None
    with in_blocks(
        symmetrize_edges(edges.select(*ENDPOINT_COLUMNS)), 2 * n_edges, edges_stay=True
    ) as graph:
        return _assign_blocks_by_label_propagation(graph, n_edges, n_blocks)


@contextmanager
def _with_block_assignments(
    edges: DataFrame, n_edges: int, n_blocks: int, weights: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the edges with ``src_home`` and ``dst_home`` as in :func:`assign_blocks_by_locality`.

    The label propagation blocks already hold every edge, so the assignments are sent to those
    blocks to avoid shuffling the edges.
    """
    original_weights = {name: when(col(IS_ORIGINAL_COL), col(name)) for name in weights}
    symmetric_edges = symmetrize_edges(edges, IS_ORIGINAL_COL).withColumns(
        original_weights
    )
    with in_blocks(
        symmetric_edges, 2 * n_edges, [IS_ORIGINAL_COL, *weights], edges_stay=True
    ) as graph:
        assignments = _pack_rows_by_block(
            _assign_blocks_by_label_propagation(graph, n_edges, n_blocks),
            _hash_block_id("id", graph.n_blocks),
        )
        assignment_messages = graph.read(
            assignments, kernels.tell_homes, MESSAGE_SCHEMA
        )
        endpoint_fields = [
            f"{endpoint} {graph.id_type}, {endpoint}_home int"
            for endpoint in ENDPOINT_COLUMNS
        ]
        schema = ", ".join(
            [*endpoint_fields, *(f"`{name}` double" for name in weights)]
        )
        yield graph.read(
            assignment_messages,
            partial(kernels.housed_edges, IS_ORIGINAL_COL, weights),
            schema,
        )


def _assign_blocks_by_label_propagation(
    graph: VertexBlocks, n_edges: int, n_blocks: int
) -> DataFrame:
    label_messages = graph.exchange(kernels.vote_step, LABEL_PROPAGATION_ITERATIONS)
    vertex_labels = graph.vertices(
        label_messages, kernels.voted_groups, "label long, degree long"
    )
    group_loads = vertex_labels.groupBy("label").agg(F.sum("degree").alias("load"))
    # Safe to broadcast: only a few groups per block can be this large.
    large_groups = stage(
        group_loads.filter(col("load") > MAX_GROUP_FRACTION * 2 * n_edges / n_blocks)
    )
    small_group_vertices = vertex_labels.join(
        broadcast(large_groups), "label", "left_anti"
    )
    return small_group_vertices.select(
        "id", _hash_block_id("label", n_blocks).alias("home")
    )
