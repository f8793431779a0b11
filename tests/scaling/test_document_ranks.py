"""Tests that ranking a graph with high-frequency words prepares its message routing only once."""

from linkloom.operators.folded import FoldedGraph
from linkloom.operators.word_structure import document_ranks
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_iterations_do_not_repeat_hot_key_detection(spark, make_files):
    files = [(n, ["common"] * (n < 900) + [f"w{n % 500}"]) for n in range(1000)]
    graph = FoldedGraph.from_files(make_files(files))
    job_counts = []
    assert graph.families is not None and graph.neighbor_counts.count() == 1000
    for iterations in (1, 5):
        with traffic_of(spark) as metrics:
            ranks = document_ranks(graph, iterations).collect()
        job_counts.append(metrics.jobs)
    edges = [
        (a, b)
        for a, neighbors in brute.WordGraph(files).neighbors.items()
        for b in neighbors
    ]
    assert_same_rows(ranks, brute.reference_pagerank(edges, 5).items())
    assert job_counts[1] - job_counts[0] < 2 * 4
