"""K-core decomposition. Edge direction and duplicate edges are ignored.

Every vertex holds an upper bound on its core number and lowers it to the h-index of its
neighbours' bounds until convergence (Montresor et al., 2013). Most bounds converge within a few
steps, followed by a long tail of steps that each update few vertices. Vertex blocks therefore cache
the bounds and exchange only the deltas, as compressed arrays that are nearly all zero.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.core_kernels import core_rows, core_step, remember_bounds
from linkloom.operators.edges import symmetrize_edges, to_undirected_edges
from linkloom.operators.vertex_blocks import in_blocks
from linkloom.plans.layout import STEPS_PER_CHECKPOINT
from linkloom.plans.scratch import discard, stage_with_count, stage_with_metrics

H_INDEX_STEPS = 6
# Refresh the cached bounds once any bound has decreased by at least this much.
COUNTED_LEVELS = 5


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, core)``, with the largest k for which each vertex is in the k-core."""
    undirected_edges, n_edges = stage_with_count(to_undirected_edges(edges))
    # A k-core has more than k * k / 2 edges. This also limits the size of a hub's histogram.
    max_core = math.isqrt(2 * n_edges)
    with in_blocks(symmetrize_edges(undirected_edges), 2 * n_edges) as graph:
        discard(undirected_edges)
        deltas, n_steps = None, H_INDEX_STEPS
        while True:
            old_deltas, new_deltas = deltas, graph.exchange(
                partial(core_step, max_core), n_steps, deltas
            )
            deltas, metrics = stage_with_metrics(new_deltas, deepest=F.max("change"))
            if old_deltas is not None:
                discard(old_deltas)
            if not metrics["deepest"]:
                return graph.vertices(
                    deltas, partial(core_rows, max_core), "degree long, core int"
                )
            if metrics["deepest"] >= COUNTED_LEVELS:
                graph.revise(deltas, partial(remember_bounds, max_core))
                discard(deltas)
                deltas = None
            n_steps = STEPS_PER_CHECKPOINT
