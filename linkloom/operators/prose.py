"""Shared-word statistics for natural-language text, where common words link most documents.

The input is ``documents(id, words)`` with unique ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    size,
    when,
    xxhash64,
)

from linkloom.functions.numbers import truncated_mean, seeded_uniform
from linkloom.functions.words import word_count
from linkloom.operators.blocks import PackedCorpus
from linkloom.operators.words import word_frequencies
from linkloom.plans.scratch import stage, stage_with_metrics
from linkloom.plans.sessions import child_session
from linkloom.plans.skew import lookup, tiled_join

PANEL_DOCUMENTS = 3_000
FEWEST_SEEN = 500
# A word takes about ten times its raw size as a row in a sort or hash table, so the partition
# count for joins on words is derived from the corpus size.
WORD_BYTES_PER_TASK = 8 << 20
# Document pairs deduplicated per task, and the approximate length of each posting list page.
MEETINGS_PER_TASK = 500_000
LISTED_HOLDERS = 2_000
PARTITIONS = "spark.sql.shuffle.partitions"
MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def prose_neighbor_totals(documents: DataFrame) -> DataFrame:
    """Compute exact ``(id, n_words, n_neighbors, n_smaller, avg_words)`` for every document.

    The cost is quadratic in the corpus size, whereas that of :func:`estimate_prose_neighbors` is
    linear.
    """
    corpus = _pack_corpus(documents)
    avg_words = truncated_mean(col("total_words"), col("n_neighbors")).alias(
        "avg_words"
    )
    sums = corpus.with_sums(corpus.sums_within())
    return sums.select("id", "n_words", "n_neighbors", "n_smaller", avg_words)


def estimate_prose_neighbors(
    documents: DataFrame,
    panel_size: int = PANEL_DOCUMENTS,
    min_samples: int = FEWEST_SEEN,
    seed: int = 0,
) -> DataFrame:
    """Estimate ``(id, n_words, n_neighbors, mean_words)`` for every document with a neighbour.

    Each estimate is based on roughly ``min_samples`` neighbours or more, or on all of them.
    """
    sums = _estimate_neighbor_sums(
        _pack_corpus(documents), panel_size, min_samples, seed
    )
    return sums.filter(col("n_neighbors") > 0).select(
        "id",
        "n_words",
        F.round("n_neighbors").cast("long").alias("n_neighbors"),
        (col("total_words") / col("n_neighbors")).alias("mean_words"),
    )


def estimate_prose_edge_counts(
    documents: DataFrame,
    panel_size: int = PANEL_DOCUMENTS,
    min_samples: int = FEWEST_SEEN,
    seed: int = 0,
) -> DataFrame:
    """Return one row ``(n_documents, n_edges, n_larger_source)``; both edge counts are estimates."""
    sums = _estimate_neighbor_sums(
        _pack_corpus(documents), panel_size, min_samples, seed
    )
    n_unequal = F.sum(col("n_neighbors") - col("n_equal"))
    return sums.agg(
        count("*").alias("n_documents"),
        F.round(F.sum("n_neighbors")).cast("long").alias("n_edges"),
        floor(n_unequal / 2).alias("n_larger_source"),
    ).fillna(0)


def _pack_corpus(documents: DataFrame) -> PackedCorpus:
    return PackedCorpus.of(documents.withColumn("n_words", word_count(col("words"))))


def _sampling_weight(corpus: PackedCorpus, n_words: str = "n_words") -> Column:
    """Return the relative sampling probability, higher for long documents as they dominate totals."""
    return 1 + col(n_words) * (corpus.n_rows / max(corpus.weighted_words, 1))


def _estimate_neighbor_sums(
    corpus: PackedCorpus, panel_size: int, min_samples: int, seed: int
) -> DataFrame:
    """Compute Horvitz-Thompson estimates of the neighbour sums for every document.

    All documents are compared with one shared sample of bounded size (the panel). Those with too
    few neighbours in the panel fall back to a denser per-document sample.
    """
    inverse_prob = floor(2 * corpus.n_rows / panel_size / _sampling_weight(corpus))
    weighted = corpus.rows.withColumn("weight", greatest(inverse_prob, lit(1)))
    panel = PackedCorpus.store(
        weighted.filter(seeded_uniform(seed + 1, "id") * col("weight") < 1)
    )
    # Calibrate to the known corpus totals to cancel the panel's sampling error in those totals.
    row_scale = corpus.weighted_rows / max(panel.weighted_rows, 1)
    word_scale = corpus.weighted_words / max(panel.weighted_words, 1)
    scales = {"n_neighbors": row_scale, "total_words": word_scale, "n_equal": row_scale}
    panel_sums = stage(
        corpus.sums_over(panel)
        .filter(col("n_seen") >= min_samples)
        .select(
            "id", *[(col(name) * scale).alias(name) for name, scale in scales.items()]
        )
    )
    spark = corpus.rows.sparkSession
    n_partitions = max(
        int(spark.conf.get(PARTITIONS)), corpus.n_bytes // WORD_BYTES_PER_TASK + 1
    )
    with child_session(
        spark, {PARTITIONS: n_partitions, MERGED_BYTES: 2 * WORD_BYTES_PER_TASK}
    ):
        fallback_sums = stage(
            _sample_neighbors_per_document(
                corpus, panel_sums.select("id"), min_samples, seed + 2
            )
        )
    return corpus.with_sums(panel_sums.unionByName(fallback_sums))


def _sample_neighbors_per_document(
    corpus: PackedCorpus, excluded_ids: DataFrame, min_samples: int, seed: int
) -> DataFrame:
    """Estimate neighbour sums for documents not in ``excluded_ids``; exact for low-degree ones.

    A document's most frequent word gives a lower bound on its degree. That bound sets a sampling
    rate that keeps enough neighbours overall and a bounded number per word. Each word's sampled
    postings are joined to the document as arrays, and the total length of those arrays determines
    the number of tasks that merge them.
    """

    def inverse_prob_weight(n_words: str) -> Column:
        return greatest(col("one_in") / _sampling_weight(corpus, n_words), lit(1.0))

    query_postings = stage(corpus.postings().join(excluded_ids, "id", "left_anti"))
    candidate_postings = stage(
        lookup(
            corpus.postings(),
            query_postings.select("word").distinct(),
            "word",
            "left_semi",
        )
    )
    query_postings = stage(
        lookup(query_postings, word_frequencies(candidate_postings), "word")
    )
    downsample_factor = F.pow(
        2, floor(log2(greatest(F.max("frequency") / min_samples, lit(1))))
    )
    # Cast to long: with a floating-point join key Spark would reshuffle the tiles into fewer tasks.
    rates = query_postings.groupBy("id").agg(
        downsample_factor.cast("long").alias("one_in")
    )
    query_postings = stage(query_postings.join(rates, "id"))
    join_keys = ["word", "one_in"]
    query_counts = stage(
        query_postings.groupBy(*join_keys, "frequency").agg(
            count("*").alias("n_askers")
        )
    )
    n_pages = ceil(col("frequency") / col("one_in") / LISTED_HOLDERS)
    samples, metrics = stage_with_metrics(
        lookup(candidate_postings, query_counts, "word")
        .filter(seeded_uniform(seed, "id") * inverse_prob_weight("n_words") < 1)
        .withColumn("page", pmod(xxhash64("id"), n_pages))
        .repartition(*join_keys, "page")
        .groupBy(*join_keys, "page", "n_askers")
        .agg(expr("collect_list(struct(id, int(n_words) AS n_words)) AS holders"))
        .selectExpr(
            *join_keys, "n_askers", "holders.id AS others", "holders.n_words AS lengths"
        ),
        n_meetings=F.sum(col("n_askers") * size("others")),
    )
    parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, (metrics["n_meetings"] or 0) // MEETINGS_PER_TASK + 1)
    equal_length_weight = when(
        col("n_words") == col("other_words"), col("weight")
    ).otherwise(0)
    return (
        tiled_join(query_postings, samples, join_keys)
        .repartition(n_tasks, "id")
        .selectExpr("*", "inline(arrays_zip(others, lengths)) AS (other, other_words)")
        .filter(col("id") != col("other"))
        .select(
            "id",
            "other",
            "n_words",
            "other_words",
            inverse_prob_weight("other_words").alias("weight"),
        )
        .distinct()
        .groupBy("id")
        .agg(
            F.sum("weight").alias("n_neighbors"),
            F.sum(col("weight") * col("other_words")).alias("total_words"),
            F.sum(equal_length_weight).alias("n_equal"),
        )
    )
