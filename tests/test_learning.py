"""Check that models meet quality thresholds on held-out data without label leakage."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from linkloom.learning.links import predict_links
from linkloom.learning.scoring import is_held_out
from linkloom.learning.spam import score_spam
from linkloom.learning.topics import predict_topics
from linkloom.queries import estimates
from linkloom.sources.tables import Tables
from linkloom.sources.word_files import read_word_files
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def get_scores_by_key(predictions) -> dict:
    predictions = predictions.collect()
    assert all(
        held_out == (key % 5 == 0) and 0 <= score <= 1
        for key, held_out, score in predictions
    )
    return {key: score for key, _, score in predictions}


def held_out_auc(scores: dict, labels: dict) -> float:
    assert scores.keys() == labels.keys()
    negatives, positives = (
        [scores[k] for k in labels if k % 5 == 0 and labels[k] == y] for y in (0, 1)
    )
    return float((1 + np.sign(np.subtract.outer(positives, negatives)).mean()) / 2)


def flip_held_out_labels(df, key_col: str, label_col: str):
    return df.withColumn(
        label_col,
        when(is_held_out(key_col), 1 - df[label_col]).otherwise(df[label_col]),
    )


def test_link_prediction(tables):
    offers = tables.read("follow_offers")
    scores = get_scores_by_key(estimates.link_prediction(tables.spark, tables.folder))
    auc = held_out_auc(scores, dict(offers.select("offer_id", "accepted").collect()))
    assert auc >= 0.65
    flipped_result = predict_links(
        flip_held_out_labels(offers, "offer_id", "accepted"), tables.follows()
    )
    assert get_scores_by_key(flipped_result.rows) == pytest.approx(scores, abs=1e-6)
    assert flipped_result.quality == pytest.approx(1 - auc, abs=0.01)


def test_spam_scores(tables):
    accounts = tables.accounts("n_words", "is_spam")
    scores = get_scores_by_key(
        estimates.spam_account_scores(tables.spark, tables.folder)
    )
    assert (
        held_out_auc(scores, dict(accounts.select("id", "is_spam").collect())) >= 0.85
    )
    flipped_result = score_spam(
        flip_held_out_labels(accounts, "id", "is_spam"), tables.follows()
    )
    assert get_scores_by_key(flipped_result.rows) == pytest.approx(scores, abs=1e-6)


def test_spam_scores_default_to_half_with_single_training_class(spark, make_edges):
    accounts = [(1, None, None), (2, -4, 1), (3, 7, 9), (-5, 0, 0)]
    schema = "id long, n_words long, is_spam int"
    predictions = score_spam(
        spark.createDataFrame(accounts, schema), make_edges([(1, 8), (2, 2)])
    )
    assert get_scores_by_key(predictions.rows) == dict.fromkeys([1, 2, 3, -5], 0.5)
    assert predictions.quality is None


def test_link_scores_equal_training_base_rate_on_empty_graph(spark, make_edges):
    rows = [(n, n, 7, int(n == 1)) for n in range(6)]
    offers = spark.createDataFrame(
        rows, "offer_id long, src long, dst long, accepted int"
    )
    scores = get_scores_by_key(predict_links(offers, make_edges([])).rows)
    assert scores == pytest.approx(dict.fromkeys(range(6), 0.25), abs=1e-4)


def test_topic_prediction(tables):
    files = read_word_files(tables.spark, tables.path("word_files")).accepted
    labels = files.join(tables.read("file_topics").dropna(), "path").filter(
        is_held_out("id")
    )
    rows = estimates.document_topic_prediction(tables.spark, tables.folder).collect()
    predicted = {row.id: row.topic for row in rows}
    assert len(rows) == files.select("id").distinct().count()
    assert np.mean([predicted[row.id] == row.topic for row in labels.collect()]) >= 0.7


def test_topics_propagate_transitively_and_ignore_held_out_labels(spark, make_files):
    words_by_id = {1: ["a"], 2: ["a", "b"], 5: ["b"], 3: ["x"], 4: ["x"], 10: []}
    files = make_files(list(words_by_id.items())).withColumn(
        "path", col("id").cast("string")
    )
    labels = [
        ("1", "music"),
        ("2", None),
        ("3", "games"),
        ("4", "games"),
        ("5", "travel"),
    ]
    predictions = predict_topics(
        files, spark.createDataFrame(labels, "path string, topic string")
    )
    expected = [
        (n, n % 5 == 0, "music" if n in (1, 2, 5) else "games") for n in words_by_id
    ]
    assert_same_rows(predictions.rows, expected)
    assert predictions.quality == 0


def test_neighbor_embeddings_are_more_similar_than_random_pairs(tables):
    adjacency = brute.neighbors(tables.follows().select("src", "dst").collect())
    rows = estimates.vertex_embeddings(tables.spark, tables.folder).collect()
    vectors = {vertex: np.array(embedding) for vertex, embedding in rows}
    assert vectors.keys() == adjacency.keys()
    assert all(
        len(v) == 32 and abs(np.linalg.norm(v) - 1) < 1e-3 for v in vectors.values()
    )
    rng = random.Random(0)
    vertex_ids = sorted(vectors)
    neighbor_is_closer = [
        vectors[u] @ vectors[v] > vectors[u] @ vectors[rng.choice(vertex_ids)]
        for u in vertex_ids
        for v in adjacency[u]
    ]
    assert np.mean(neighbor_is_closer) >= 0.8
