"""Tests that word join parallelism scales with the corpus size."""

from linkloom.operators import prose
from linkloom.plans.sizing import overridden
from tests.compare import assert_same_rows
from tests.traffic import traffic_of


def test_word_join_parallelism_scales_with_corpus_size(spark, make_files, monkeypatch):
    monkeypatch.setattr(prose, "WORD_BYTES_PER_TASK", 40, raising=False)
    documents_df = make_files([(n, [f"w{n // 2:03d}"]) for n in range(300)])
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with overridden(spark, no_coalesce_conf), traffic_of(spark) as metrics:
        rows = prose.estimate_prose_neighbors(documents_df).collect()
    assert_same_rows(rows, [(n, 1, 1, 1.0) for n in range(300)])
    assert metrics.most_tasks >= 30


def test_sample_merge_parallelism_scales_with_sample_size(
    spark, make_files, monkeypatch
):
    monkeypatch.setattr(prose, "MEETINGS_PER_TASK", 2000, raising=False)
    monkeypatch.setattr(prose, "LISTED_HOLDERS", 60, raising=False)
    documents_df = make_files([(n, [f"a{n % 2}", f"b{n % 2}"]) for n in range(300)])
    with traffic_of(spark) as metrics:
        rows = prose.estimate_prose_neighbors(documents_df).collect()
    assert_same_rows(rows, [(n, 2, 149, 2.0) for n in range(300)])
    assert metrics.most_tasks >= 300 * 2 * 150 / 2000
    assert metrics.shuffled_rows < 300 * 149 / 2
