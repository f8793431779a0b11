"""Build the shared-word graph, which links documents that share a word, from word lists.

The input is always ``files(id, words)``. Files with the same id are treated as a single
document.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    size,
    sort_array,
    struct,
)

from linkloom.functions.words import word_count
from linkloom.operators.edges import symmetrize_edges, deduplicate_edges
from linkloom.operators.graph import Graph
from linkloom.plans.ordering import (
    collect_sorted_pages,
    collect_sorted_sets,
    top_k_per_group,
)
from linkloom.plans.skew import pairs_within_key, tiled_join


def select_documents(files: DataFrame, n: int = 3) -> DataFrame:
    """Return the files with ids from 1 to n."""
    return files.filter(col("id").between(1, n))


def document_sizes(files: DataFrame) -> DataFrame:
    """Return ``(id, n_words)`` per document, including repeated words."""
    return files.groupBy("id").agg(F.sum(word_count(col("words"))).alias("n_words"))


def repeated_ids(files: DataFrame) -> DataFrame:
    """Return ``(id, n_files)`` for ids that appear in more than one file."""
    return (
        files.groupBy("id").agg(count("*").alias("n_files")).filter(col("n_files") > 1)
    )


def explode_words(files: DataFrame) -> DataFrame:
    """Return one ``(id, word)`` row per word occurrence."""
    # With a plain explode, Spark would infer a non-empty filter that tokenizes each text twice more.
    return files.select("id", explode_outer("words").alias("word")).filter(
        "word IS NOT NULL"
    )


def file_postings(files: DataFrame) -> DataFrame:
    """Return one ``(id, word)`` row per distinct word in each file, without a shuffle."""
    return explode_words(files.withColumn("words", array_distinct("words")))


def word_postings(files: DataFrame) -> DataFrame:
    """Return one ``(id, word)`` row per distinct word in each document."""
    return file_postings(files).distinct()


def word_occurrences(files: DataFrame) -> DataFrame:
    """Return ``(id, word, occurrences)`` per distinct word in each document."""
    return (
        explode_words(files).groupBy("id", "word").agg(count("*").alias("occurrences"))
    )


def word_frequencies(postings: DataFrame) -> DataFrame:
    """Return ``(word, frequency)``: the number of documents that contain each word."""
    return postings.groupBy("word").agg(count("*").alias("frequency"))


def inverted_index(postings: DataFrame) -> DataFrame:
    """Return ``(word, ids, n_documents)`` with distinct document ids in ascending order."""
    index = collect_sorted_sets(postings, "word", "id", "ids")
    return index.withColumn("n_documents", size("ids").cast("long"))


def inverted_index_pages(postings: DataFrame, page_size: int) -> DataFrame:
    """Return the inverted index as ``(word, page, ids)``, with at most ``page_size`` ids per row."""
    return collect_sorted_pages(postings, "word", "id", "ids", page_size)


def word_fanout_profile(postings: DataFrame) -> DataFrame:
    """Count the ordered document pairs generated at each word frequency, with a running total."""
    frequency = col("frequency")
    n_pairs = col("n_distinct_words") * frequency * (frequency - 1)
    # n postings have at most sqrt(2n) distinct frequencies, which bounds the unpartitioned window.
    return (
        word_frequencies(postings)
        .groupBy(frequency)
        .agg(count("*").alias("n_distinct_words"))
        .withColumn("n_pairs", n_pairs)
        .withColumn("pairs_up_to", F.sum("n_pairs").over(Window.orderBy(frequency)))
    )


def word_pairs(postings: DataFrame, dst_postings: DataFrame | None = None) -> DataFrame:
    """Return ``(word, src, dst)`` for pairs of different documents that share a word.

    ``dst`` comes from ``dst_postings`` if given. A word in k documents produces k * (k - 1) rows,
    generated in tiles of bounded size. Use this only when the edges themselves are the output:
    :mod:`linkloom.operators.word_analytics` computes graph metrics more cheaply.
    """
    if dst_postings is None:
        return symmetrize_edges(pairs_within_key(postings, "word", "id")).select(
            "word", "src", "dst"
        )
    sources = postings.select("word", col("id").alias("src"))
    targets = dst_postings.select("word", col("id").alias("dst"))
    return tiled_join(sources, targets, "word").filter(col("src") != col("dst"))


def shared_word_edges(pairs: DataFrame) -> DataFrame:
    """Return ``(src, dst, shared_words)`` per pair, with the words deduplicated and sorted."""
    return deduplicate_edges(pairs, shared_words=sort_array(collect_set("word")))


def word_graph(files: DataFrame) -> Graph:
    """Build a graph with vertices ``(id, n_words)`` and symmetric edges ``(src, dst, shared_words)``."""
    unordered_pairs = pairs_within_key(file_postings(files), "word", "id")
    return Graph(
        document_sizes(files), symmetrize_edges(shared_word_edges(unordered_pairs))
    )


def build_rare_word_edges(postings: DataFrame, max_documents: int = 20) -> DataFrame:
    """Return edges ``(src, dst, n_shared, rarest_word)``, ``src < dst``, using only rare words.

    A word is rare if it occurs in at most ``max_documents`` documents. One extra posting is enough
    to rule a word out, so no task shuffles more than ``max_documents + 1`` rows per word.
    """
    posting_lists = (
        top_k_per_group(postings, "word", ["id"], max_documents + 1)
        .groupBy("word")
        .agg(collect_list("id").alias("ids"), count("*").alias("frequency"))
        .filter(col("frequency").between(2, max_documents))
    )
    pairs = posting_lists.withColumn("src", explode("ids")).withColumn(
        "dst", explode("ids")
    )
    return deduplicate_edges(
        pairs.filter(col("src") < col("dst")),
        n_shared=count("*"),
        rarest_word=F.min(struct("frequency", "word"))["word"],
    )
