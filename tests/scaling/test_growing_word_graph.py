"""Tests that incremental word graph updates scan each table at most once (synthetic data)."""

from datetime import datetime

from linkloom.jobs.stored_words import WordGraphStore
from linkloom.plans.sizing import overridden
from linkloom.sources import schemas
from tests import brute
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def make_changes_df(spark, texts: dict, day: int):
    paths = {name: None if name is None else f"words_{name}.txt" for name in texts}
    rows = [
        (0, paths[name], text, datetime(2026, 1, day)) for name, text in texts.items()
    ]
    return spark.createDataFrame(rows * 2, schemas.WORD_FILE_CHANGES_SCHEMA).coalesce(1)


def test_document_insert_scans_postings_once_and_skips_edges(spark, tmp_path):
    texts = {n: "\n".join(f"w{n // 20}-{k}" for k in range(50)) for n in range(100)}
    n_postings, n_edges = 100 * 50, 100 * 19 + 2 * 20
    store = WordGraphStore(spark, str(tmp_path))
    store.apply(make_changes_df(spark, texts, 1))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with traffic_of(spark) as batch_metrics:
            store.apply(make_changes_df(spark, {100: "w0-0"}, 2))
        with traffic_of(spark) as read_metrics:
            assert len(store.graph().edges.collect()) == n_edges
    assert batch_metrics.read_rows < 1.2 * n_postings
    assert (read_metrics.read_rows, read_metrics.shuffled_rows) == (n_edges, 0)


def test_added_merged_replaced_and_malformed_files_match_full_rebuild(
    spark, tmp_path, any_skew
):
    batches = [
        {"1": "a\nb", "2": "a\nc", "3": "", "4": "\n", "5": None, "x": "a", None: "a"},
        {"03": "d\n\nd", "6": "a\nd"},
        {"01": "a\nc", "7": ""},
        {"1": "d", "2": None, "03": None, "8": None},
        {"2": "c"},
    ]
    store, texts = WordGraphStore(spark, str(tmp_path)), {}
    for day, batch in enumerate(batches, 1):
        store.apply(make_changes_df(spark, batch, day))
        texts |= batch
        files = [
            (int(name), [] if text == "\n" else text.split("\n"))
            for name, text in texts.items()
            if name not in ("x", None) and text is not None
        ]
        reference_graph = brute.WordGraph(files)
        assert_same_rows(store.graph().edges, reference_graph.shared_word_edges())
        assert_same_rows(store.graph().vertices, reference_graph.sizes.items())
        postings = {(word, doc_id) for doc_id, words in files for word in words}
        assert_same_rows(store.corpus.postings.read(), postings)
    assert_same_rows(
        store.corpus.quarantine.read(), [("words_x.txt", "a"), (None, "a")]
    )
