"""Test the prefix-filtered decontamination join against a brute-force sliding-window search."""

import math
import re

import pytest

from linkloom.llm.decontamination import build_contamination_report, drop_contaminated
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    prose,
    with_conflicting_columns,
)

LONG_ITEM_WORDS = prose(1, 30).split()
BENCHMARK_ITEMS = [
    (9, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS[5:20])),
    (10, "Ünique"),
    (11, "two words"),
    (11, "two words"),
    (12, "la " * 14),
    (13, " ?! "),
    (14, None),
    (None, "an item without an id"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, f"{prose(n + 50, 3 * n)} {' '.join(LONG_ITEM_WORDS[n : 2 * n])}")
        for n in range(10, 17)
    ),
    (20, ",\n".join(LONG_ITEM_WORDS).encode().upper().decode()),
    (21, " ".join([*LONG_ITEM_WORDS[:6], "changed", *LONG_ITEM_WORDS[7:13]])),
    (22, f"TWO_words {prose(22, 38)}"),
    (23, f"{prose(23, 39)} two words"),
    (24, "ünique is not Ünique, nor are words two"),
    (25, "la " * 12 + "di " + "la " * 40),
    (25, "An item, without an ID."),
    (None, "two words"),
    (None, "two words"),
]


def brute_force_decontamination(rows, items, containment):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def is_match(window, candidate):
        width = min(3, len(window))
        offsets = range(len(window) - width + 1)
        n_matching = sum(
            window[i : i + width] == candidate[i : i + width] for i in offsets
        )
        return n_matching >= math.ceil(containment * len(offsets))

    tokenized = [(item_id, tokenize(text)) for item_id, text in items if tokenize(text)]
    windows = [
        (i, words[s : s + 13])
        for i, words in tokenized
        for s in range(max(1, len(words) - 12))
    ]
    for doc_id, text in rows:
        words, hit_positions, item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), contaminated


@pytest.fixture
def make_items(spark):
    return lambda items: with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    ("containment", "most_broadcast"), [(1, 1 << 20), (1, 0), (0.7, 1 << 20)]
)
def test_report_matches_brute_force(
    make_docs, make_items, crowded, containment, most_broadcast
):
    options = {"containment": containment, "broadcast_shingles": most_broadcast}
    report = build_contamination_report(
        with_conflicting_columns(make_docs(ROWS)),
        make_items(BENCHMARK_ITEMS),
        **options,
    )
    assert_same_rows(
        report.drop("spans"),
        brute_force_decontamination(ROWS, BENCHMARK_ITEMS, containment),
    )


def test_drops_only_contaminated_rows(make_docs, make_items):
    docs = with_conflicting_columns(make_docs(ROWS))
    clean_df = drop_contaminated(docs, make_items(BENCHMARK_ITEMS))
    expected = [
        row
        for row, report_row in zip(
            ROWS, brute_force_decontamination(ROWS, BENCHMARK_ITEMS, 1)
        )
        if not report_row[-1]
    ]
    assert (
        clean_df.columns == docs.columns
        and 23 in dict(expected)
        and 22 not in dict(expected)
    )
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_reports_all_items_sharing_an_instruction(make_docs, make_items, crowded):
    instruction = prose(70, 16)
    items = [
        (n, f"{instruction if n % 3 else ''} {prose(100 + n, 14)}") for n in range(60)
    ]
    rows = [(n, f"{prose(200 + n, n)} {instruction}") for n in range(20)]
    rows += [(20 + n, f"{items[n][1]} and {items[2 * n][1]}") for n in range(7)]
    report = build_contamination_report(make_docs(rows), make_items(items))
    assert_same_rows(report.drop("spans"), brute_force_decontamination(rows, items, 1))


def test_handles_empty_input(make_docs, make_items):
    assert (
        build_contamination_report(make_docs([]), make_items(BENCHMARK_ITEMS)).count()
        == 0
    )
    report = build_contamination_report(make_docs([(1, "two words")]), make_items([]))
    assert_same_rows(report, [(1, 2, 0, [], [], False)])
