"""Check edge-list and folded shared-word graphs against hand-computed and brute-force results."""

import numpy as np
import pytest

from linkloom.operators import word_analytics as analytics
from linkloom.operators import word_structure, words
from linkloom.operators.folded import FoldedGraph
from linkloom.plans.sizing import PAIR_TILE_ROWS, overridden
from linkloom.queries.words import word_link_impact
from linkloom.sources.word_files import read_word_files
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import FORCE_SKEW_CONF

SIX_DOCUMENTS = list(
    enumerate(map(list, ["abc", "ab", "addx", "cy", "zzzzz", "dqrst"]), 1)
)
RANDOM_DOCUMENTS = brute.random_files(1, 45)
REFERENCE_GRAPH = brute.WordGraph(RANDOM_DOCUMENTS)


@pytest.mark.parametrize("listed", [False, True])
def test_analytics_match_hand_computed_results(make_files, listed):
    files = make_files(SIX_DOCUMENTS)
    if listed:
        graph = FoldedGraph.from_graph(words.word_graph(files))
    else:
        graph = FoldedGraph.from_files(files)
    expected_averages = {1: 2.0, 2: 3.0, 3: 3.0, 4: 3.0, 6: 4.0}
    degrees = analytics.document_degrees(graph)
    assert_same_rows(analytics.count_larger_source_edges(graph), [(5,)])
    assert_same_rows(analytics.average_neighbor_words(graph), expected_averages.items())
    assert_same_rows(analytics.max_words_vertices(graph.documents), [(5, 5), (6, 5)])
    assert_same_rows(analytics.max_words_vertex(graph.documents), [(5, 5)])
    assert_same_rows(analytics.max_degree_vertices(degrees), [(1, 3), (3, 3)])
    assert_same_rows(analytics.max_degree_vertex(degrees), [(1, 3)])


def test_analytics_on_graph_without_edges(make_files):
    graph = FoldedGraph.from_files(make_files([(1, ["a"]), (2, ["b", "c"])]))
    assert_same_rows(analytics.count_larger_source_edges(graph), [(0,)])
    assert_same_rows(analytics.average_neighbor_words(graph), [])
    assert_same_rows(analytics.top_vertices_by_measure(graph), [("words", 2, 0, 2)])
    assert_same_rows(analytics.word_count_assortativity(graph), [(0, 0, None, None)])


def test_assortativity_is_null_for_equal_word_counts(make_files):
    graph = FoldedGraph.from_files(make_files([(1, ["a", "b"]), (2, ["a", "c"])]))
    assert_same_rows(analytics.word_count_assortativity(graph), [(2, 2, None, None)])


def test_tiled_edges_match_reference(make_files, crowded):
    assert_same_rows(
        words.word_graph(make_files(RANDOM_DOCUMENTS)).edges,
        REFERENCE_GRAPH.shared_word_edges(),
    )


@pytest.fixture(scope="module")
def folded(spark, make_files):
    with overridden(spark, FORCE_SKEW_CONF):
        return FoldedGraph.from_files(make_files(RANDOM_DOCUMENTS))


def test_folded_graph_totals_match_reference(folded, crowded):
    assert folded.links.count() < len(REFERENCE_GRAPH.edges) / 5
    assert_same_rows(
        analytics.average_neighbor_words(folded), REFERENCE_GRAPH.averages()
    )
    assert_same_rows(
        analytics.count_larger_source_edges(folded),
        [(REFERENCE_GRAPH.n_larger_source(),)],
    )


def test_folded_graph_assortativity_matches_reference(folded):
    word_counts = np.array(
        [
            (REFERENCE_GRAPH.sizes[a], REFERENCE_GRAPH.sizes[b])
            for a, b in REFERENCE_GRAPH.edges
        ]
    ).T
    degrees = np.array(
        [
            [len(REFERENCE_GRAPH.neighbors[vertex]) for vertex in edge]
            for edge in REFERENCE_GRAPH.edges
        ]
    ).T
    correlations = [
        float(np.corrcoef(endpoint_values)[0, 1])
        for endpoint_values in (word_counts, degrees)
    ]
    expected = (
        len(REFERENCE_GRAPH.edges),
        int(sum(word_counts[0] == word_counts[1])),
        *correlations,
    )
    assert_same_rows(analytics.word_count_assortativity(folded), [expected])


def test_folded_graph_pagerank_matches_reference(folded):
    expected = dict.fromkeys(REFERENCE_GRAPH.sizes, 0.0) | brute.reference_pagerank(
        REFERENCE_GRAPH.edges, 4
    )
    assert_same_rows(word_structure.document_ranks(folded, 4), expected.items())


def test_related_documents_match_reference(make_files, crowded):
    assert_same_rows(
        analytics.related_documents(make_files(RANDOM_DOCUMENTS), 3),
        REFERENCE_GRAPH.related(3),
    )


def test_word_link_impact_matches_reference(make_files, any_skew):
    assert_same_rows(
        analytics.word_link_impact(make_files(RANDOM_DOCUMENTS)),
        REFERENCE_GRAPH.link_impact(),
    )


def test_word_link_impact_on_boilerplate_heavy_files(spark, small_dir):
    files = read_word_files(spark, f"{small_dir}/ticket_files.parquet").accepted
    with overridden(spark, {PAIR_TILE_ROWS.key: 20}):
        actual = word_link_impact(spark, small_dir)
    assert_same_rows(
        actual, brute.WordGraph(files.select("id", "words").collect()).link_impact()
    )


def test_word_in_every_document_generates_no_pairs(spark):
    n = 30_000
    files = spark.range(n).selectExpr(
        "id", "array_repeat('the', int(1 + id % 2)) AS words"
    )
    graph = FoldedGraph.from_files(files)
    assert graph.pairs.count() == 0
    assert_same_rows(analytics.count_larger_source_edges(graph), [((n // 2) ** 2,)])


def test_families_sharing_most_frequent_word_are_not_paired(spark):
    # Each document has a unique subset of 12 common words and shares a rare word with 7 others.
    n = 4_096
    common_words_expr = (
        "filter(sequence(0, 11), bit -> getbit(id, bit) = 1)::array<string>"
    )
    files = spark.range(n).selectExpr(
        "id", f"array('the', 'r' || id div 8) || {common_words_expr} AS words"
    )
    extra_files = spark.createDataFrame(
        [(-1, ["0"]), (-2, ["r0"]), (-3, ["r0"])], files.schema
    )
    graph = FoldedGraph.from_files(files.union(extra_files))
    assert graph.families.bridges.count() == n and graph.links.count() == 2 * (
        8 + 8 + 1
    )
    degrees = [(id_, n - 1 + id_ % 2 + 2 * (id_ < 8)) for id_ in range(n)]
    assert_same_rows(
        analytics.document_degrees(graph), [*degrees, (-1, n // 2), (-2, 9), (-3, 9)]
    )


def test_folded_graph_totals_match_reference_on_free_text(spark, tiny_dir):
    documents = spark.read.parquet(f"{tiny_dir}/documents.parquet").dropna(
        subset="text"
    )
    files = documents.selectExpr("doc_id AS id", "split(text, ' ') AS words")
    reference = brute.WordGraph(files.collect())
    with overridden(spark, {PAIR_TILE_ROWS.key: 16}):
        graph = FoldedGraph.from_files(files)
        assert_same_rows(analytics.average_neighbor_words(graph), reference.averages())
        assert_same_rows(
            analytics.count_larger_source_edges(graph), [(reference.n_larger_source(),)]
        )
    assert (
        0 < graph.links.count() + graph.families.bridges.count() < len(reference.edges)
    )


def test_clusters_separate_two_vocabularies_joined_by_one_word(make_files):
    files = [(n, [f"{'ab'[n // 6]}{word}" for word in range(8)]) for n in range(12)]
    files += [(0, ["bridge"]), (6, ["bridge"]), (12, ["alone"])]
    expected = [(n, n // 6 * 6, 6 if n < 12 else 1) for n in range(13)]
    assert_same_rows(word_structure.document_clusters(make_files(files)), expected)
