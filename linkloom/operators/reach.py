"""Estimate degrees of separation with breadth-first searches from a sample of vertices.

Each search is one bit in a per-vertex bitmask, so a bitwise OR per edge advances all of them. The
number of searches is fixed, and the cost is linear in the number of edges.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    floor,
    lit,
    log,
    row_number,
    when,
)

from linkloom.functions.numbers import seeded_uniform
from linkloom.operators.edges import (
    edge_endpoints,
    reverse_edges,
    simple_edges,
    with_self_loops,
)
from linkloom.operators.rank_variants import weighted_pagerank
from linkloom.plans.layout import laid_out
from linkloom.plans.scratch import stage

MASK_BITS = 64
PILOT_ITERATIONS = 5
STRATUM_RATIO = 4.0
# Oversample candidates so that a stratum is very unlikely to yield too few source vertices.
OVERSAMPLING_FACTOR = 4


class _Stratum(NamedTuple):
    """A group of similarly ranked vertices: its size and the bitmask indices for its searches."""

    size: int
    masks: range

    @property
    def n_searches(self) -> int:
        return min(self.size, MASK_BITS * len(self.masks))

    def n_pairs(self) -> Column:
        bit_count_sql = " + ".join(f"bit_count(mask_{index})" for index in self.masks)
        return expr(f"sum({bit_count_sql})") * (self.size / self.n_searches)


def estimate_reach_by_hops(
    edges: DataFrame, max_hops: int = 10, n_searches: int = 1_024, seed: int = 0
) -> DataFrame:
    """Return ``(hops, n_pairs)``: the estimated count of ordered pairs at most ``hops`` apart."""
    edges = stage(simple_edges(edges))
    vertices, strata = _stratify(edges, n_searches)
    reached = _sample_source_bitmasks(vertices, strata, seed)
    mask_aggs = [bit_or(mask).alias(mask) for mask in reached.drop("id").columns]
    n_pairs = sum((stratum.n_pairs() for stratum in strata.values()), lit(0.0))
    estimates = []
    with laid_out(with_self_loops(edges, edge_endpoints(edges))) as layout:
        for hops in range(1, max_hops + 1):
            reached = stage(
                layout.send(reached).groupBy(col("dst").alias("id")).agg(*mask_aggs)
            )
            estimates.append(reached.agg(lit(hops), F.round(n_pairs).cast("long")))
    return reduce(DataFrame.union, estimates).toDF("hops", "n_pairs")


def _stratify(
    edges: DataFrame, n_searches: int
) -> tuple[DataFrame, dict[int, _Stratum]]:
    """Assign each vertex a ``stratum`` and allocate the searches across the strata.

    Reach is highly skewed, so a uniform sample would miss or overweight the few vertices with the
    most. PageRank on the reversed graph predicts reach, so searches are allocated by rank.
    """
    ranks = weighted_pagerank(
        reverse_edges(edges).withColumn("weight", lit(1)), PILOT_ITERATIONS
    )
    vertices = ranks.withColumn("stratum", floor(log(STRATUM_RATIO, "rank")))
    # Safe to collect: there is only one row per power of STRATUM_RATIO.
    stratum_stats = sorted(
        vertices.groupBy("stratum").agg(count("*"), F.sum("rank")).collect()
    )
    total_rank = sum(rank for _, _, rank in stratum_stats)
    strata, n_masks = {}, 0
    for stratum_id, size, rank in stratum_stats:
        n_stratum_masks = math.ceil(
            min(size, n_searches * rank / total_rank) / MASK_BITS
        )
        strata[stratum_id] = _Stratum(size, range(n_masks, n_masks + n_stratum_masks))
        n_masks += n_stratum_masks
    return vertices, strata


def _sample_source_bitmasks(
    vertices: DataFrame, strata: dict[int, _Stratum], seed: int
) -> DataFrame:
    """Return ``(id, mask_0, ...)`` for a sample of each stratum, with a unique bit per vertex."""
    sample_key = seeded_uniform(seed, "id")
    position = col("place")
    is_candidate, bit_index, n_masks = lit(False), lit(None), 1
    for stratum_id, stratum in strata.items():
        in_stratum = col("stratum") == stratum_id
        is_candidate |= in_stratum & (
            sample_key < OVERSAMPLING_FACTOR * stratum.n_searches / stratum.size
        )
        first_bit = stratum.masks.start * MASK_BITS
        bit_index = when(
            in_stratum & (position < stratum.n_searches), first_bit + position
        ).otherwise(bit_index)
        n_masks = stratum.masks.stop
    mask_exprs = [
        f"IF(bit div {MASK_BITS} = {index}, shiftleft(1L, bit % {MASK_BITS}), 0L) AS mask_{index}"
        for index in range(n_masks)
    ]
    return (
        vertices.filter(is_candidate)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("stratum").orderBy(sample_key)) - 1,
        )
        .withColumn("bit", bit_index.cast("int"))
        .filter("bit IS NOT NULL")
        .selectExpr("id", *mask_exprs)
    )
