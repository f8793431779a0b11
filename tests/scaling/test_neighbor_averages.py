"""Tests that stored averages are updated incrementally rather than recomputed (synthetic data)."""

import re
from datetime import datetime

from linkloom.jobs.stored_words import NeighborAverageStore
from linkloom.plans.sizing import overridden
from linkloom.plans.skew import SHARD
from linkloom.sources import schemas
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def create_loaded_store(spark, store_dir, texts: dict) -> NeighborAverageStore:
    store = NeighborAverageStore(spark, str(store_dir))
    files = [(f"words_{n}.txt", text) for n, text in texts.items()]
    store.load(spark.createDataFrame(files, "path string, text string").coalesce(2))
    return store


def make_changes_df(spark, texts: dict):
    rows = [
        (n, f"words_{n}.txt", text, datetime(2026, 1, 1)) for n, text in texts.items()
    ]
    return spark.createDataFrame(rows, schemas.WORD_FILE_CHANGES_SCHEMA).coalesce(1)


def averages(texts: dict):
    return brute.WordGraph(
        [(n, text.split("\n")) for n, text in texts.items() if text]
    ).averages()


def test_batch_skips_unrelated_postings_of_neighbors(spark, tmp_path):
    texts = {
        n: "\n".join(["all", *(f"w{n // 2}-{k}" for k in range(500))])
        for n in range(20)
    }
    store = create_loaded_store(spark, tmp_path, texts)
    with traffic_of(spark) as metrics:
        store.apply(make_changes_df(spark, {99: "all"}), 1)
    assert_same_rows(store.averages.read(), averages({**texts, 99: "all"}))
    assert metrics.shuffled_rows + metrics.written_rows < 3000


def test_next_batch_backfills_missing_totals(spark, tmp_path, request):
    texts = {**{n: "a" + "\nb" * n for n in range(8)}, 8: "c", 9: "c\nd", 10: "e"}
    store = create_loaded_store(spark, tmp_path, texts)
    store.totals.path = str(tmp_path / "none-yet")
    request.getfixturevalue("crowded")
    changes = {1: "e\na", 2: None, 3: "b\nf", 8: None, 11: "f\nf\nb"}
    store.apply(make_changes_df(spark, changes), 1)
    assert_same_rows(store.averages.read(), averages(texts | changes))


def test_batch_scans_postings_once_and_skips_unchanged_document_pairs(spark, tmp_path):
    texts = {
        n: "\n".join(["all", *(f"w{n}-{k}" for k in range(99))]) for n in range(200)
    }
    store = create_loaded_store(spark, tmp_path, texts)
    n_postings = 200 * 100
    broadcast_disabled = overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with broadcast_disabled, traffic_of(spark) as metrics:
        store.apply(make_changes_df(spark, {999: "all"}), 1)
    assert_same_rows(store.averages.read(), averages({**texts, 999: "all"}))
    assert metrics.read_rows < 1.5 * n_postings
    assert metrics.written_rows < 10 * len(texts)


def test_hot_word_postings_are_sharded(spark, tmp_path, request):
    texts = {n: "all" + "\nmore" * (n % 3) for n in range(30)}
    store = create_loaded_store(spark, tmp_path, texts)
    request.getfixturevalue("crowded")
    executed_plans = request.getfixturevalue("executed_plans")
    store.apply(make_changes_df(spark, {99: "all"}), 1)
    assert re.search(rf"Left keys \[2\]: \[word#\d+, {SHARD}#", executed_plans())
    assert_same_rows(store.averages.read(), averages({**texts, 99: "all"}))


def test_empty_store_handles_malformed_and_duplicate_changes(spark, tmp_path):
    batches = [
        (
            {"1": "a\nb", "2": "a", "3": "", "4": "\n", "5": None, "x": "a"},
            [(1, 1.0), (2, 2.0)],
        ),
        ({"01": "\na", None: "a"}, [(1, 1.0), (2, 4.0), (3, 4.0)]),
        ({"01": None, "2": None, "4": "b\nb\nb", "6": None}, [(1, 3.0), (4, 2.0)]),
    ]
    store = NeighborAverageStore(spark, str(tmp_path))
    for version, (texts, expected) in enumerate(batches, 1):
        rows = [
            (version, n and f"words_{n}.txt", text, None) for n, text in texts.items()
        ]
        store.apply(
            spark.createDataFrame(rows * 2, schemas.WORD_FILE_CHANGES_SCHEMA).coalesce(
                1
            ),
            version,
        )
        assert_same_rows(store.averages.read(), expected)
