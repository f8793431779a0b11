"""Document topic classification by label propagation over shared words."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, mode

from linkloom.learning.scoring import Predictions, is_held_out
from linkloom.operators.words import word_frequencies, word_postings
from linkloom.plans.ordering import top_k_per_group
from linkloom.plans.scratch import stage
from linkloom.plans.skew import lookup

log = logging.getLogger(__name__)

# Weight of a predicted topic relative to a ground-truth label.
PSEUDO_LABEL_WEIGHT = 0.3
SCORE_DECIMALS = 9


def predict_topics(
    files: DataFrame, topics: DataFrame, n_iterations: int = 3
) -> Predictions:
    """Return ``(id, held_out, topic)`` for each document; ``quality`` is the holdout accuracy.

    ``files`` has ``(path, id, words)`` and ``topics`` has ``(path, topic)``. Labels propagate from
    documents to words and back, so a common word costs one row per document rather than per pair.
    Documents that no label reaches fall back to the most frequent training topic.
    """
    labels = stage(
        files.select("path", "id").join(topics.dropna(), "path").drop("path")
    )
    train_labels = labels.filter(~is_held_out("id")).withColumn("belief", lit(1.0))
    postings = stage(word_postings(files))
    shared_postings = stage(
        lookup(postings, word_frequencies(postings).filter("frequency > 1"), "word")
    )

    def propagate(beliefs: DataFrame) -> DataFrame:
        by_word = shared_postings.join(beliefs, "id").groupBy("word", "topic")
        votes = by_word.agg(F.sum(col("belief") / col("frequency")).alias("vote"))
        by_document = lookup(shared_postings, votes, "word").groupBy("id", "topic")
        totals = by_document.agg(F.sum("vote").alias("vote"))
        vote_share = col("vote") / F.sum("vote").over(Window.partitionBy("id"))
        return totals.select(
            "id", "topic", (PSEUDO_LABEL_WEIGHT * vote_share).alias("belief")
        ).union(train_labels)

    beliefs = train_labels
    for _ in range(n_iterations):
        beliefs = propagate(beliefs)
    top_topics = top_k_per_group(
        beliefs, "id", [F.round("belief", SCORE_DECIMALS).desc(), "topic"], 1
    )
    fallback_topic = train_labels.agg(mode("topic", deterministic=True)).scalar()
    topic = coalesce("topic", fallback_topic).alias("topic")
    documents = files.select("id").distinct().join(top_topics, "id", "left")
    predictions = stage(
        documents.select("id", is_held_out("id").alias("held_out"), topic)
    )
    holdout_df = predictions.filter("held_out").join(
        labels.withColumnRenamed("topic", "given"), "id"
    )
    accuracy = holdout_df.agg(avg((col("topic") == col("given")).cast("int"))).first()[
        0
    ]
    log.info("held-out topic accuracy: %s", accuracy)
    return Predictions(predictions, accuracy)
