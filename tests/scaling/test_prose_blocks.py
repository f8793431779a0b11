"""Tests that exact neighbor totals do not replicate a document for every block it is paired with."""

import random

from linkloom.operators import prose
from linkloom.plans.sizing import BLOCK_DOCUMENTS, overridden
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_replication_does_not_grow_with_block_count(spark, make_files):
    rng = random.Random(0)
    documents = [
        (n, [f"w{rng.randrange(5000)}" for _ in range(1 + n % 7)]) for n in range(2000)
    ]
    with overridden(spark, {BLOCK_DOCUMENTS.key: 80}), traffic_of(spark) as metrics:
        rows = prose.prose_neighbor_totals(make_files(documents)).collect()
    reference_graph = brute.WordGraph(documents)
    sizes = reference_graph.sizes
    averages = dict(reference_graph.averages())
    expected = [
        (
            a,
            sizes[a],
            len(neighbors),
            sum(sizes[b] < sizes[a] for b in neighbors),
            averages.get(a),
        )
        for a, neighbors in reference_graph.neighbors.items()
    ]
    assert_same_rows(rows, expected)
    assert metrics.shuffled_rows < 20 * len(documents)


def test_totals_are_summed_across_duplicate_ids(make_files, crowded):
    documents = [(n, [f"w{n // 2}"]) for n in range(200)]
    totals_df = prose.prose_neighbor_totals(make_files([*documents, (0, ["w7"])]))
    assert_same_rows(totals_df.filter("id = 0"), [(0, 1, 3, 0, 1.0)] * 2)
