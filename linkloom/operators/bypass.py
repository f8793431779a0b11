"""Contract long paths in a directed graph while preserving reachability.

A vertex is *contractible* if it has low degree and connecting its predecessors directly to its
successors adds no more edges than it removes. Each step contracts an independent set of such
vertices, about a third of a chain, so chains, cycles and chains of cycles collapse in a
logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, explode, expr

from linkloom.functions.numbers import seeded_hash
from linkloom.operators.edges import symmetrize_edges, directed_degrees, simple_edges
from linkloom.plans.scratch import discard, stage, stage_with_count
from linkloom.plans.skew import lookup

MAX_BYPASS_DEGREE = 8
# Stop when a step selects fewer vertices than this, since no long contractible path remains.
MIN_BYPASSED_VERTICES = 4


def contract_paths(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Contract paths in the materialized edges of a simple graph.

    Returns the remaining edges and the ``(id, sources, targets)`` contracted in each step.
    """
    steps, remaining_edges = [], edges
    while True:
        selected, n_selected = stage_with_count(
            _select_low_degree_independent_set(remaining_edges, seed=len(steps))
        )
        if n_selected < MIN_BYPASSED_VERTICES:
            discard(selected)
            return remaining_edges, steps
        steps.append(selected)
        retained_edges = remaining_edges
        for endpoint in ("src", "dst"):
            retained_edges = lookup(
                retained_edges,
                selected.select(col("id").alias(endpoint)),
                endpoint,
                "left_anti",
                like=remaining_edges,
            )
        by_source = selected.withColumn("src", explode("sources"))
        shortcut_edges = by_source.select("src", explode("targets").alias("dst"))
        previous_edges = remaining_edges
        remaining_edges = stage(
            simple_edges(retained_edges.unionByName(shortcut_edges))
        )
        if previous_edges is not edges:
            discard(previous_edges)


def restore_contracted_vertices(
    components: DataFrame, steps: list[DataFrame]
) -> DataFrame:
    """Extend the strongly connected components of a contracted graph to the original graph.

    In ``components(id, component)``, each component is labelled with one of its member ids, and a
    vertex without a row is a singleton. A contracted vertex belongs to the component, if any, that
    contains both one of its predecessors and one of its successors.
    """
    for step in reversed(steps):
        adjacency_lists = step.selectExpr(
            "id AS bypassed", "posexplode(array(sources, targets))"
        )
        neighbors = adjacency_lists.select(
            "bypassed", "pos", explode("col").alias("id")
        )
        restored_vertices = (
            lookup(neighbors, components, "id", "left")
            .groupBy("bypassed", coalesce("component", "id"))
            .agg((F.min("pos") < F.max("pos")).alias("on_both_sides"))
            .filter("on_both_sides")
        )
        components = components.union(
            stage(restored_vertices.drop("on_both_sides").toDF("id", "component"))
        )
        discard(step)
    return components


def _select_low_degree_independent_set(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, sources, targets)`` for an independent set of contractible vertices.

    A vertex is selected if none of its contractible neighbours has a smaller seeded hash.
    """
    degree = expr("in_degree + out_degree")
    is_contractible = (degree <= MAX_BYPASS_DEGREE) & (
        expr("double(in_degree) * out_degree") <= degree
    )
    candidates = (
        directed_degrees(edges).filter(is_contractible).select(col("id").alias("src"))
    )
    adjacency_lists = (
        lookup(symmetrize_edges(edges, "forward"), candidates, "src")
        .groupBy(col("src").alias("id"))
        .agg(
            expr("collect_list(IF(forward, NULL, dst)) AS sources"),
            expr("collect_list(IF(forward, dst, NULL)) AS targets"),
        )
    )
    neighbors = adjacency_lists.withColumn(
        "other", explode(concat("sources", "targets"))
    )
    excluded_neighbors = neighbors.filter(
        seeded_hash(seed, "id") < seeded_hash(seed, "other")
    )
    return adjacency_lists.join(
        excluded_neighbors.select(col("other").alias("id")), "id", "left_anti"
    )
