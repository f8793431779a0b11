"""Connected and strongly connected components of graphs with bigint ids.

Labels are hashed ids. With raw ids, a sequentially numbered path would need as many passes as it
has vertices.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, nvl

from linkloom.functions.numbers import seeded_hash
from linkloom.operators.bypass import restore_contracted_vertices, contract_paths
from linkloom.operators.edges import (
    symmetrize_edges,
    deduplicate_edges,
    edge_endpoints,
    to_undirected_edges,
    with_self_loops,
)
from linkloom.operators.encoding import encode_vertex_ids
from linkloom.operators.graph import Graph, relabel_edges, triplets
from linkloom.plans.layout import (
    EdgeLayout,
    iterate_with_limit,
    laid_out,
    iterate_n_times,
)
from linkloom.plans.scratch import discard, scratch_scope, stage, stage_with_count
from linkloom.plans.skew import Keys, as_key_list, lookup

# Hops per level. A few hops contract most of a small-world graph, and extra hops are cheap on the
# much smaller graph that remains.
FIRST_RADIUS, LATER_RADIUS = 3, 8
MIN_LABEL = -(1 << 63)
# Labels that have not converged after this many steps are propagating along a long path.
MAX_STEPS_BEFORE_CONTRACTION = 40


def label_groups_by_min_id(
    members: DataFrame, keys: Keys, output_col: str
) -> DataFrame:
    """Label each group of the staged ``members`` with its minimum id.

    Returns ``(id, <output_col>, <output_col>_size)``.
    """
    groups = members.groupBy(as_key_list(keys)).agg(
        F.min("id").alias("_name"), F.count("*").alias("_size")
    )
    labeled = lookup(members, groups, keys).select("id", "_name", "_size")
    return labeled.toDF("id", output_col, f"{output_col}_size")


def connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, component_size)`` for every vertex, ignoring edge direction.

    Each vertex takes the minimum label within a few hops, vertices with the same label are
    contracted, and the much smaller graph is solved recursively. The number of levels is
    logarithmic regardless of path length. Every edge endpoint must be in ``graph.vertices``.
    """
    singletons = graph.vertices.select(
        "id", col("id").alias("component"), lit(1).cast("long").alias("component_size")
    )
    return _merge_connected(
        singletons, *stage_with_count(to_undirected_edges(graph.edges)), level=0
    )


def _merge_connected(
    vertices: DataFrame, edges: DataFrame, n_edges: int, level: int
) -> DataFrame:
    """Assign connected ``vertices`` their minimum ``component`` and total ``component_size``."""
    own_label = seeded_hash(level, "id")
    min_label = least(F.min("label"), seeded_hash(level, "dst")).alias("label")
    with laid_out(symmetrize_edges(edges), n_rows=2 * n_edges) as layout:

        def propagate(labels: DataFrame) -> DataFrame:
            return (
                layout.send(labels)
                .groupBy("dst")
                .agg(min_label)
                .withColumnRenamed("dst", "id")
            )

        initial_labels = layout.senders().withColumn("label", own_label)
        labels = stage(
            iterate_n_times(
                propagate, initial_labels, LATER_RADIUS if level else FIRST_RADIUS
            )
        )
    vertices = stage(
        vertices.join(labels, "id", "left").withColumn("label", nvl("label", own_label))
    )
    contracted, n_remaining = stage_with_count(
        to_undirected_edges(relabel_edges(edges, labels, "label"))
    )
    discard(edges, labels)
    merged = vertices.groupBy(col("label").alias("id")).agg(
        F.min("component").alias("component"),
        F.sum("component_size").alias("component_size"),
    )
    if n_remaining:
        merged = _merge_connected(merged, contracted, n_remaining, level + 1)
    by_label = merged.withColumnRenamed("id", "label")
    return lookup(vertices.select("id", "label"), by_label, "label").drop("label")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)`` for every endpoint, respecting edge direction.

    Each pass trims vertices that lie on no cycle and assigns the rest their minimum upstream and
    downstream labels. If the two match, the vertex belongs to that label's component. An edge whose
    endpoints have different labels lies in no component and is removed before the next pass.
    If a pass encounters long paths, it restarts on a graph with those paths contracted.
    """
    return _compute_scc(stage(deduplicate_edges(edges)))


def _compute_scc(edges: DataFrame) -> DataFrame:
    members = _find_cycle_members(
        edges.filter(col("src") != col("dst")), shortened=False
    )
    all_vertices = edge_endpoints(edges).join(members, "id", "left")
    assignments = stage(
        all_vertices.select("id", nvl("component", "id").alias("member"))
    )
    return label_groups_by_min_id(assignments, "member", "component")


def _find_cycle_members(edges: DataFrame, shortened: bool) -> DataFrame:
    """Return ``(id, component)`` for at least the vertices that lie on a cycle.

    ``component`` is the id of a representative vertex.
    """
    results = []
    is_resolved = col("upstream") == col("downstream")
    for attempt in count():
        symmetric_edges = symmetrize_edges(edges, "forward")
        with laid_out(
            with_self_loops(symmetric_edges, edge_endpoints(edges))
        ) as layout:
            labels, converged = _propagate_cycle_labels(
                layout, attempt, to_the_end=shortened
            )
        if not converged:
            active_edges = stage(
                triplets(Graph(labels.select("id"), edges), how="inner")
            )
            contracted, steps = contract_paths(active_edges)
            results.append(
                restore_contracted_vertices(
                    stage(_find_cycle_members(contracted, shortened=True)), steps
                )
            )
            break
        roots = (
            labels.filter(is_resolved)
            .filter("is_owner")
            .selectExpr("upstream", "id AS component")
        )
        results.append(
            lookup(labels.filter(is_resolved), roots, "upstream").select(
                "id", "component"
            )
        )
        colors = labels.filter(~is_resolved).selectExpr(
            "id", "(upstream, downstream) AS color"
        )
        colored_edges = triplets(Graph(colors, edges), how="inner")
        remaining, n_remaining = stage_with_count(
            colored_edges.filter("src_color = dst_color").select("src", "dst")
        )
        discard(edges)
        if not n_remaining:
            break
        edges = remaining
    return reduce(DataFrame.union, results)


def _propagate_cycle_labels(
    layout: EdgeLayout, seed: int, to_the_end: bool
) -> tuple[DataFrame, bool]:
    """Propagate minimum labels in both directions while trimming vertices that lie on no cycle.

    Returns ``(id, upstream, downstream, is_owner)`` for the remaining vertices, and whether the
    labels converged. With ``to_the_end``, pointer jumping continues until they do.

    ``n_in`` and ``n_out`` count a vertex's edges to other remaining vertices. The vertex is trimmed
    when either reaches 0: it notifies its neighbours once and sends no message to itself, which
    removes it from the state.
    """
    degrees = layout.edges.groupBy(expr("src AS id")).agg(
        expr("count_if(NOT forward) AS n_in"), expr("count_if(forward) AS n_out")
    )
    # Give the best-connected vertex the minimum label, so a giant component resolves in one pass.
    pivot_row = degrees.orderBy(least("n_in", "n_out").desc()).first()
    pivot = lit(pivot_row["id"] if pivot_row else 0).cast("long")
    label = seeded_hash(seed, "id").bitwiseXOR(
        seeded_hash(seed, pivot).bitwiseXOR(MIN_LABEL)
    )
    is_trimmed = "least(n_in, n_out) = 0"
    upstream = "min(IF(stay OR forward, upstream, NULL))"
    downstream = "min(IF(stay OR NOT forward, downstream, NULL))"
    receiver = expr("dst AS id")
    aggs = [
        expr(f"sum(IF(stay, n_in, -int({is_trimmed} AND forward))) AS n_in"),
        expr(f"sum(IF(stay, n_out, -int({is_trimmed} AND NOT forward))) AS n_out"),
        expr(f"{upstream} AS upstream"),
        expr(f"{downstream} AS downstream"),
        expr(
            f"{upstream} < min(IF(stay, upstream, NULL))"
            f" OR {downstream} < min(IF(stay, downstream, NULL)) AS changed"
        ),
    ]

    def propagate(state: DataFrame) -> DataFrame:
        messages = layout.send(state).filter(
            f"IF({is_trimmed}, NOT stay, stay OR changed)"
        )
        return messages.groupBy(receiver).agg(*aggs).filter("changed IS NOT NULL")

    def jump_pointers(state: DataFrame) -> DataFrame:
        """Adopt the labels of the vertices the current labels point to, halving long cycles."""
        updated = state
        for label_col in ("upstream", "downstream"):
            next_labels = state.select(
                label.alias(label_col), col(label_col).alias("onward")
            )
            updated = lookup(updated, next_labels, label_col, "left", like=state)
            updated = updated.withColumn(label_col, least(label_col, "onward")).drop(
                "onward"
            )
        return updated.withColumn("changed", lit(True))

    initial_state = degrees.withColumns(
        {"upstream": label, "downstream": label, "changed": lit(True)}
    )
    state, converged = iterate_with_limit(
        propagate, initial_state, every=8, most_steps=MAX_STEPS_BEFORE_CONTRACTION
    )
    while to_the_end and not converged:
        with scratch_scope():
            state, converged = iterate_with_limit(
                propagate, jump_pointers(stage(state)), every=1, most_steps=1
            )
    is_owner = (col("upstream") == label).alias("is_owner")
    remaining = state.filter(f"NOT {is_trimmed}").select(
        "id", "upstream", "downstream", is_owner
    )
    return stage(remaining), converged


def find_rank_sinks(links: DataFrame) -> DataFrame:
    """Find strongly connected components with at least one internal link and no outgoing links.

    Returns one row ``(trap_id, n_pages, inner_links, entering_links)`` per component, identified by
    its minimum id. Ids may be of any type.
    """
    id_dictionary, edges = encode_vertex_ids(deduplicate_edges(links))
    edges = stage(edges)
    components = stage(_compute_scc(edges))
    is_internal = col("src") == col("dst")
    is_outgoing = col("leaving")
    sinks = (
        symmetrize_edges(relabel_edges(edges, components, "component"), "leaving")
        .groupBy(col("src").alias("component"))
        .agg(
            count_if(is_internal & is_outgoing).alias("inner_links"),
            count_if(~is_internal & ~is_outgoing).alias("entering_links"),
            count_if(~is_internal & is_outgoing).alias("leaving_links"),
        )
        .filter("inner_links > 0 AND leaving_links = 0")
    )
    component_stats = (
        id_dictionary.join(components.withColumnRenamed("id", "number"), "number")
        .groupBy("component")
        .agg(F.min("id").alias("trap_id"), F.count("*").alias("n_pages"))
    )
    return component_stats.join(sinks, "component").drop("component", "leaving_links")
