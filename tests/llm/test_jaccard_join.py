"""Test near-duplicate clusters and link counts against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from linkloom.llm import jaccard_join, queries
from linkloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from linkloom.llm.minhash import SimilarityConfig, compute_signatures
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    prose,
    with_conflicting_columns,
    split_words,
)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


SLIDING_WINDOW_WORDS = prose(3, 600).split()
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, apply_random_edits(prose(1, 150), n % 4, n)) for n in range(60)),
    *(
        (150 - n, " ".join(SLIDING_WINDOW_WORDS[8 * n : 8 * n + 100]))
        for n in range(40)
    ),
    # Sharing 40 of 50 shingles is exactly at the threshold; sharing 39 is below it.
    *((200 + n, " ".join(prose(4, 54).split()[:n])) for n in (43, 44, 54)),
    (300, "Too  short"),
    (301, "too\nSHORT"),
    (None, prose(1, 150)),
    (302, apply_random_edits(prose(910, 40_000), 300, 1)),
]


def brute_force_jaccard_join(rows, threshold=0.8):
    tokenized = [split_words(ascii_lower(text)) for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in tokenized
    ]
    clusters = [{row_idx} for row_idx in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        n_common = len(shingles[a] & shingles[b])
        if n_common / (len(shingles[a]) + len(shingles[b]) - n_common) >= threshold:
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    for row_idx, members in enumerate(clusters):
        min_doc_id = min({rows[member][0] for member in members} - {None}, default=None)
        yield rows[row_idx][0], min_doc_id, n_links[row_idx], len(members)


@pytest.mark.parametrize(
    ("threshold", "tile_sets", "crowded_sets"),
    [(0.8, 1_024, 128), (0.6, 8, 128), (0.8, 8, 3)],
)
def test_counts_each_link_exactly_once(
    make_docs, monkeypatch, threshold, tile_sets, crowded_sets
):
    monkeypatch.setattr(jaccard_join, "CROWDED_SETS", crowded_sets)
    clusters = cluster_near_duplicates(
        with_conflicting_columns(make_docs(ROWS)),
        SimilarityConfig(threshold),
        tile_sets,
    )
    assert_same_rows(clusters, brute_force_jaccard_join(ROWS, threshold))


def test_clusters_template_variants_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_plausible_pairs", None)
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{prose(1, 80)} ' || id AS text"
    )
    clusters = (
        cluster_near_duplicates(docs)
        .groupBy("class_id", "n_links", "class_size")
        .count()
    )
    assert_same_rows(clusters, [(0, 19_999, 20_000, 20_000)])


def test_keeps_one_row_per_cluster(make_docs):
    rows = [
        (3, prose(1, 99)),
        (2, prose(1, 100)),
        (None, prose(1, 98)),
        (4, None),
        (5, ""),
    ]
    rows += [(6, prose(6, 9)), (6, prose(6, 9)), (6, prose(7, 9)), (None, "alone")]
    docs = with_conflicting_columns(make_docs(rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[n] for n in (1, 3, 5, 7, 8)]
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(n_common: int) -> int:
        pool = np.random.default_rng(n_common).integers(
            0, 2**64, (4_000, 100), np.uint64
        )
        size = (100 + n_common) // 2
        hashes = np.hstack([pool[:, :size], pool[:, -size:]]).ravel()
        signatures = compute_signatures(hashes, np.arange(0, len(hashes) + 1, size))
        return len(
            SimilarityConfig().prune(signatures, np.arange(8_000).reshape(-1, 2))
        )

    assert count_retained_pairs(80) == 4_000 and count_retained_pairs(50) < 10


def test_rejects_too_low_threshold():
    with pytest.raises(ValueError, match="cannot find"):
        SimilarityConfig(threshold=0.01)


def test_handles_empty_input(make_docs):
    assert cluster_near_duplicates(make_docs([])).count() == 0


def test_query_matches_brute_force(spark, tiny_dir):
    rows = (
        queries.read_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.jaccard_join(spark, tiny_dir), brute_force_jaccard_join(rows)
    )
