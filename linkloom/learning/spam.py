"""Detect link farm accounts from their attributes, edges and neighbours' labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, greatest, lit, log1p, when

from linkloom.learning.links import compute_arc_degrees, build_neighbor_arcs
from linkloom.learning.scoring import Predictions, is_held_out, fit_and_score_logistic
from linkloom.operators.graph import Graph, triplets
from linkloom.plans.scratch import stage

COUNT_FEATURES = (
    "n_words",
    "n_out",
    "n_in",
    "spam_followers",
    "spam_followed",
    "clean_neighbors",
)


def score_spam(accounts: DataFrame, edges: DataFrame) -> Predictions:
    """Return ``(id, held_out, score)`` for each row of ``accounts(id, n_words, is_spam)``.

    To avoid label leakage, an account's features use its neighbours' training labels but never its
    own, so training rows look the same as unlabelled ones.
    """
    arcs = build_neighbor_arcs(edges)
    account_vertices = accounts.withColumn("is_account", lit(True))
    vertices = stage(account_vertices.join(compute_arc_degrees(arcs), "id", "full"))
    neighbor_label = when(~is_held_out("dst"), col("dst_is_spam"))
    follows = col("follows")
    followed = col("followed")
    neighbor_features = (
        triplets(Graph(vertices, arcs), ["dst"])
        .groupBy(col("src").alias("id"))
        .agg(
            count_if(followed & (neighbor_label == 1)).alias("spam_followers"),
            count_if(follows & (neighbor_label == 1)).alias("spam_followed"),
            count_if(neighbor_label == 0).alias("clean_neighbors"),
            avg((follows & followed).cast("int")).alias("mutual_share"),
            avg(log1p(greatest("dst_n_words", lit(0)))).alias("neighbor_words"),
            avg(when(follows, log1p("dst_n_in"))).alias("followed_fame"),
            avg(when(followed, log1p("dst_n_out"))).alias("follower_activity"),
        )
    )
    features = {
        **{name: log1p(greatest(name, lit(0))) for name in COUNT_FEATURES},
        **{
            name: col(name)
            for name in neighbor_features.drop("id", *COUNT_FEATURES).columns
        },
        "has_word_count": col("n_words").isNotNull(),
        "has_ties": col("degree").isNotNull(),
    }
    examples = vertices.filter("is_account").join(neighbor_features, "id", "left")
    return fit_and_score_logistic(examples, "id", "is_spam", features)
