"""Tests that the word graph store writes its large tables only once (synthetic data)."""

from linkloom.jobs.stored_words import WordGraphStore
from linkloom.plans.sizing import BUCKET_BYTES, overridden
from tests.traffic import traffic_of


def test_bucketing_does_not_rewrite_postings_and_edges(spark, tmp_path):
    words_expr = "transform(sequence(1, 10), k -> md5(concat(id div 10, '-', k)))"
    files_df = spark.range(1000, numPartitions=2).selectExpr(
        "concat('words_', id, '.txt') AS path",
        f"concat_ws('\\n', sha2(string(id), 512), {words_expr}) AS text",
    )
    store = WordGraphStore(spark, str(tmp_path))
    with overridden(spark, {BUCKET_BYTES.key: 64_000}), traffic_of(spark) as metrics:
        store.load(files_df)
    assert (store.corpus.postings.read().count(), store.edges.read().count()) == (
        11_000,
        9000,
    )
    assert metrics.written_rows < 25_000
