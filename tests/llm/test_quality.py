"""Test quality metrics against plain Python, and boosted trees for accuracy and monotonicity."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from linkloom.llm import queries
from linkloom.llm.boosting import fit_boosted_trees
from linkloom.llm.quality import fit_quality_model, score_quality
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b\n\n \n\n \na b\na b \nA b\na b"),
    (2, "ha " * 8),
    (3, "ha " * 9),
    (4, "#1 *a* $%& |<>| @!"),
    *((n, f"{prose(1, 15)} {prose(n, n)} {prose(1, 15)}") for n in (69, 70)),
    *((n, prose(n, n)) for n in (19, 20)),
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [x for x in (text or "").split("\n") if split_words(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        i + j
        for i, window in enumerate(windows)
        if counts[window] > 1
        for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(None, 0, 1), (1, None, None), (905, 1, None), (905, 1, 0), (77, 0, 0)]],
)
def test_applies_only_base_rules_without_negative_examples(spark, make_docs, labels):
    docs = with_conflicting_columns(make_docs(ROWS))
    scored_df = score_quality(
        docs, fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    expected = [brute_force_quality_metrics(*row) for row in ROWS]
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_handles_empty_input(spark, make_docs):
    docs = make_docs([])
    labels = spark.createDataFrame([(1, 1, 0)], LABELS_SCHEMA)
    assert score_quality(docs, fit_quality_model(docs, labels)).count() == 0


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(3)
    features = rng.random((3_000, 3))
    signal = np.sin(9 * features[:, 0]) + np.cos(7 * features[:, 1]) + features[:, 0]
    labels = signal + 3 * np.abs(features[:, 2] - 0.5) > 1.2

    def diff_margins(forest, feature_idx):
        grid = np.repeat(features[:60, None], 40, axis=1)
        grid[:, :, feature_idx] = np.linspace(0, 1, 40)
        return np.diff(forest.margins(grid.reshape(-1, 3)).reshape(60, 40))

    unconstrained, constrained = (
        fit_boosted_trees(features, labels, constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert np.mean((unconstrained.probabilities(features) > 0.5) == labels) > 0.95
    assert (
        diff_margins(unconstrained, 0).min() < -0.1
        and diff_margins(unconstrained, 1).max() > 0.1
    )
    assert (
        diff_margins(constrained, 0).min() > -1e-9
        and diff_margins(constrained, 1).max() < 1e-9
    )
    assert diff_margins(constrained, 2).min() < 0 < diff_margins(constrained, 2).max()


def test_classifies_held_out_documents_accurately(spark):
    # Smaller scale factors have too few labeled toxic documents to cover each language's insults.
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels.filter(~is_held_out))
    )
    eval_df = scored_df.join(labels.filter(is_held_out), "doc_id").filter(
        "NOT base_failed"
    )
    rate_rows = (
        eval_df.groupBy("quality", "toxic").agg(avg(col("kept").cast("int"))).collect()
    )
    keep_rates = {(quality, toxic): rate for quality, toxic, rate in rate_rows}
    assert (
        keep_rates[1, 0] >= 0.97 and keep_rates[0, 0] <= 0.1 and keep_rates[1, 1] <= 0.2
    )
    toxic_df = eval_df.filter("quality = 1 AND toxic = 1")
    recall = dict(
        toxic_df.groupBy("lang").agg(avg((~col("kept")).cast("int"))).collect()
    )
    assert recall.keys() == {"de", "en", "es", "fr"}
    assert min(recall.values()) >= 0.75, recall


def test_learns_toxic_words_in_underrepresented_language(spark, make_docs):
    # The texts are synthetic; "rascal" and "bribón" are placeholders for insults.
    suffixes = ["rascal"] * 960 + ["bribón"] * 12 + ["meadow"] * 960 + ["jardín"] * 12
    docs = make_docs((n, f"{prose(n, 30)} {word}") for n, word in enumerate(suffixes))
    labels = spark.createDataFrame(
        [(n, 1, int(n < 972)) for n in range(len(suffixes))], LABELS_SCHEMA
    )
    held_out_words = list(
        enumerate(["rascal", "bribón", "meadow", "jardín"] * 10, start=2_000)
    )
    held_out_df = make_docs((n, f"{prose(n, 30)} {word}") for n, word in held_out_words)
    model = fit_quality_model(docs, labels)
    expected = [(n, word in ("meadow", "jardín")) for n, word in held_out_words]
    assert_same_rows(
        score_quality(held_out_df, model).select("doc_id", "kept"), expected
    )


def test_does_not_flag_word_with_insignificant_toxic_association(spark, make_docs):
    # The texts are synthetic; "rascal" is a placeholder for an insult.
    suffixes = ["rascal meadow"] * 4 + ["rascal"] * 16 + [""] * 20
    docs = make_docs(
        (n, f"{prose(n, 30)} {suffix}") for n, suffix in enumerate(suffixes)
    )
    labels = spark.createDataFrame(
        [(n, 1, int(n < 20)) for n in range(40)], LABELS_SCHEMA
    )
    assert fit_quality_model(docs, labels).flagged_words == ("rascal",)


def test_flags_rare_toxic_word_among_many_common_ones(spark, make_docs):
    # The texts are synthetic; the numbered words and "bribón" are placeholders for insults.
    common_words = [f"rascal{n}" for n in range(1_200)]
    doc_words = (
        [common_words[n::12] for n in range(12)] * 8
        + [["bribón"]] * 4
        + [["meadow"]] * 900
    )
    docs = make_docs(
        (n, " ".join(f"{w} {n}" for w in words)) for n, words in enumerate(doc_words)
    )
    labels = [(n, 1, int(n < 100)) for n in range(len(doc_words))]
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert set(model.flagged_words) == {*common_words, "bribón"}


def test_duplicate_toxic_documents_do_not_flag_benign_words(spark, make_docs):
    # "rascal" is a placeholder for an insult.
    toxic_texts = [f"{prose(n, 30)} rascal" for n in range(6)] + [
        f"rascal {prose(99, 30)} meadow"
    ] * 40
    docs = make_docs(enumerate(toxic_texts + [prose(n, 300) for n in range(100, 120)]))
    labels = spark.createDataFrame(
        [(n, 1, int(n < len(toxic_texts))) for n in range(66)], LABELS_SCHEMA
    )
    assert fit_quality_model(docs, labels).flagged_words == ("rascal",)


def test_respects_max_training_rows(spark, small_dir):
    docs, labels = (
        queries.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.drop("toxic"), max_training_rows=3)
    assert model.flagged_words == () and len(model.forest.value) == len(
        model.forest.roots
    )


def test_query_reports_base_metrics(spark, tiny_dir):
    rows = (
        queries.read_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.quality_rules(spark, tiny_dir)
    assert result.columns[:8] == [*BASE_COLUMNS, "kept"]
    assert_same_rows(
        result.select(BASE_COLUMNS), [brute_force_quality_metrics(*row) for row in rows]
    )
