"""Test line deduplication against brute-force document frequencies of normalized lines."""

from collections import Counter

import numpy as np
import pytest

from linkloom.llm import line_dedup
from linkloom.llm.line_dedup import build_line_index, drop_common_lines
from linkloom.llm.perfect_hash import CountTable
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    prose,
    with_conflicting_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"{prose(n, 4)}\n\n  Home | About\r\nline {n % 9}\n") for n in range(30)),
    (40, "HOME | ABOUT"),
    (41, "often\n" * 50),
    *((50 + n, f"{'Éé'[n % 2]}\n home | about") for n in range(4)),
]


def brute_force_line_dedup(rows, min_documents, min_length=1):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    counts = Counter(
        k
        for _, lines in doc_lines
        for k in set(map(normalize, lines))
        if len(k) >= min_length
    )
    for doc_id, lines in doc_lines:
        kept_lines = [line for line in lines if counts[normalize(line)] < min_documents]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def select_result_columns(df):
    return df.select("doc_id", "text", "n_lines", "n_dropped")


@pytest.mark.parametrize("n_keys", [1, 63, 64, 20_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(n_keys):
    keys, unknown_keys = np.random.default_rng(n_keys).integers(
        0, 2**64, (2, n_keys, 2), np.uint64
    )
    counts = np.arange(1, n_keys + 1)
    serialized = CountTable.build(keys, counts).to_bytes()
    table = CountTable.from_bytes(serialized)
    assert sorted(table.slots(keys)) == list(range(n_keys))
    assert table.probe(keys).tolist() == counts.tolist()
    assert not table.probe(unknown_keys).any()
    assert sum(map(len, serialized)) < 13 * n_keys + 100


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "routed"])
@pytest.mark.parametrize("min_documents", [2, 4])
def test_drop_common_lines_matches_brute_force(
    make_docs, monkeypatch, min_documents, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 7)
    docs = with_conflicting_columns(make_docs(ROWS))
    deduped_df = drop_common_lines(docs, min_documents, broadcast_bytes=broadcast_bytes)
    assert sorted(deduped_df.columns) == sorted(docs.columns)
    assert_same_rows(
        select_result_columns(deduped_df), brute_force_line_dedup(ROWS, min_documents)
    )


def test_full_index_is_reusable_across_thresholds(make_docs):
    docs = make_docs(ROWS)
    index = build_line_index(docs, min_length=2)
    for min_documents in (2, 31, 32):
        deduped_df = drop_common_lines(docs, min_documents, index)
        assert_same_rows(
            select_result_columns(deduped_df),
            brute_force_line_dedup(ROWS, min_documents, min_length=2),
        )


def test_rejects_index_built_with_higher_threshold(make_docs):
    docs = make_docs(ROWS[:3])
    with pytest.raises(ValueError, match="no counts below 5"):
        drop_common_lines(docs, 2, build_line_index(docs, min_documents=5))


def test_handles_empty_input(make_docs):
    assert drop_common_lines(make_docs([])).count() == 0
