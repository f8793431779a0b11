"""Test prefix-doubling substring deduplication against a brute-force index of all windows."""

import math
import random
from collections import Counter

import pytest

from linkloom.llm import hash_exchange
from linkloom.llm.substring_dedup import find_longest_repeats, remove_repeated_passages
from linkloom.plans.sizing import overridden
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
    split_words,
)

PASSAGE_WORDS = prose(1, 90).split()
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (60 - n, f"{prose(n + 2, n)}\n{'  '.join(PASSAGE_WORDS[n : 2 * n])} end{n}")
        for n in range(45)
    ),
    (70, "echo " * 64),
    (71, f"{prose(71, 20)} pause {prose(71, 20)}"),
    (72, f"{prose(72, 19)} pause {prose(72, 19)}"),
    (None, " ".join(PASSAGE_WORDS)),
    *((200 + n, prose(200, 30)) for n in range(30)),
    *((300 + n, " ".join(random.Random(n).choices("ab", k=200))) for n in range(8)),
]


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_substring_dedup(rows, width):
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text), width):
            min_doc_ids[window] = min(
                min_doc_ids.get(window, math.inf),
                math.inf if doc_id is None else doc_id,
            )
    for doc_id, text in rows:
        words, seen, removed = split_words(text), set(), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen or min_doc_ids[window] < (
                math.inf if doc_id is None else doc_id
            ):
                removed.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed)


@pytest.mark.parametrize(
    ("width", "block_bytes", "fan_out"),
    [(20, 1 << 22, 1_000), (13, 5_000, 5), (37, 9_000, 20), (1, 9_000, 1_000)],
)
def test_removes_later_occurrences(make_docs, monkeypatch, width, block_bytes, fan_out):
    monkeypatch.setattr(hash_exchange, "FAN_OUT", fan_out)
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(make_docs(ROWS)), width, block_bytes
    )
    assert_same_rows(deduped_df, brute_force_substring_dedup(ROWS, width))


def test_reuses_text_shuffle_across_levels(spark, tiny_dir, capsys):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 3


def test_recomputes_lost_shuffle_output_deterministically(spark, make_docs):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        row_iterator = remove_repeated_passages(make_docs(ROWS)).toLocalIterator()
        first_row = next(row_iterator)
        tracker.removeOutputsOnExecutor(
            spark.sparkContext.getConf().get("spark.executor.id")
        )
        assert_same_rows(
            [first_row, *row_iterator], brute_force_substring_dedup(ROWS, 20)
        )


def test_doubles_window_width_until_no_repeats_remain(make_docs):
    expected = {}
    for width in (10, 20, 40, 80, 160):
        doc_windows = [
            (doc_id, sliding_windows(split_words(text), width)) for doc_id, text in ROWS
        ]
        counts = Counter(window for _, windows in doc_windows for window in windows)
        expected |= {
            i: width
            for i, windows in doc_windows
            if any(counts[w] > 1 for w in windows)
        }
    assert_same_rows(
        find_longest_repeats(make_docs(ROWS), shortest=10), expected.items()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(make_docs, rows):
    assert_same_rows(
        remove_repeated_passages(make_docs(rows)), brute_force_substring_dedup(rows, 20)
    )
    assert find_longest_repeats(make_docs(rows)).count() == 0
