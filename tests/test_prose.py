"""Tests for neighbor statistics on free text: the bitset kernel, exact totals and estimates."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from linkloom.operators import prose
from linkloom.sources.tables import Tables
from tests import brute
from tests.compare import assert_same_rows

N_COPIES = 16
WORD_SET_STRATEGY = st.sets(
    st.sampled_from([*"abcdefé", "", "a b"]), min_size=1, max_size=3
)
DOCUMENT_STRATEGY = st.tuples(
    WORD_SET_STRATEGY, st.integers(1, 4), st.integers(1, 1000), st.booleans()
)


def test_exact_totals_over_many_blocks(make_files, crowded):
    words_by_id = dict(brute.random_files(2, 160))
    documents = [
        (n, [word for word in words if word]) for n, words in words_by_id.items()
    ]
    reference = brute.WordGraph(documents)
    sizes = reference.sizes
    averages = dict(reference.averages())
    expected = [
        (
            a,
            sizes[a],
            len(neighbors),
            sum(sizes[b] < sizes[a] for b in neighbors),
            averages.get(a),
        )
        for a, neighbors in reference.neighbors.items()
    ]
    assert_same_rows(prose.prose_neighbor_totals(make_files(documents)), expected)


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    """Replicate each document enough times to trigger sampling under the default settings."""
    documents = Tables(spark, small_dir).prose()
    replicated_df = documents.selectExpr(
        f"explode(sequence(1, {N_COPIES})) AS copy", "id", "words"
    )
    assert replicated_df.count() > 5 * prose.PANEL_DOCUMENTS
    replicated_df = replicated_df.selectExpr(
        f"{N_COPIES} * id + copy - 1 AS id", "words"
    )
    return replicated_df, brute.WordGraph(documents.collect())


def test_estimated_neighbors_are_within_ten_percent(corpus):
    documents, reference = corpus
    rows = prose.estimate_prose_neighbors(documents).collect()
    assert len(rows) == N_COPIES * sum(size > 0 for size in reference.sizes.values())
    n_within_tolerance = 0
    for row in rows:
        original_id = row.id // N_COPIES
        degree = N_COPIES * len(reference.neighbors[original_id]) + N_COPIES - 1
        mean = (
            N_COPIES * reference.total(original_id)
            + (N_COPIES - 1) * reference.sizes[original_id]
        ) / degree
        assert row.n_words == reference.sizes[original_id]
        n_within_tolerance += (row.n_neighbors, row.mean_words) == pytest.approx(
            (degree, mean), rel=0.1
        )
    assert n_within_tolerance >= 0.95 * len(rows)


def test_estimated_edge_counts_are_within_three_percent(corpus):
    documents, reference = corpus
    n_documents, n_edges, n_larger = prose.estimate_prose_edge_counts(documents).first()
    n_edges_between_copies = (
        N_COPIES * (N_COPIES - 1) * sum(size > 0 for size in reference.sizes.values())
    )
    assert n_documents == N_COPIES * len(reference.sizes)
    assert n_edges == pytest.approx(
        N_COPIES**2 * len(reference.edges) + n_edges_between_copies, rel=0.03
    )
    assert n_larger == pytest.approx(
        N_COPIES**2 * reference.n_larger_source(), rel=0.03
    )
    assert 2 * n_larger <= n_edges


def test_small_corpus_also_uses_estimator(spark, tiny_dir):
    documents = Tables(spark, tiny_dir).prose()
    reference = brute.WordGraph(documents.collect())
    with patch.object(prose.PackedCorpus, "sums_within", side_effect=AssertionError):
        counts = prose.estimate_prose_edge_counts(documents).first()
    expected = len(reference.sizes), len(reference.edges), reference.n_larger_source()
    assert tuple(counts) == pytest.approx(expected, rel=0.03)


@pytest.mark.parametrize("documents", [[], [(1, [])]])
def test_corpus_without_words_has_no_edges(make_files, documents):
    counts = prose.estimate_prose_edge_counts(make_files(documents))
    assert_same_rows(counts, [(len(documents), 0, 0)])
    totals = prose.prose_neighbor_totals(make_files(documents))
    assert_same_rows(totals, [(1, 0, 0, 0, None)] * len(documents))


def test_documents_sharing_most_frequent_word_skip_pairwise_comparison(
    make_files, crowded
):
    def fail_if_called(tile: pa.Table) -> pa.Table:
        raise AssertionError

    documents = make_files([(n, ["the", *[f"word{n}"] * (n % 2)]) for n in range(200)])
    with patch("linkloom.operators.blocks.tile_sums", fail_if_called):
        totals = prose.prose_neighbor_totals(documents)
    assert_same_rows(
        totals, [(n, 1 + n % 2, 199, 100 * (n % 2), 1.0) for n in range(200)]
    )
