"""Exact analytics on the shared-word graph, computed from its compressed representation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from linkloom.functions.numbers import truncated_mean
from linkloom.operators.edges import deduplicate_edges
from linkloom.operators.folded import Families, FoldedGraph
from linkloom.operators.graph import Graph, triplets
from linkloom.operators.words import word_frequencies, word_postings
from linkloom.plans.ordering import filter_max_rows, top_k_per_group
from linkloom.plans.scratch import stage
from linkloom.plans.skew import lookup, pairs_within_key

EXACT_INTEGER_TYPE = "decimal(19)"


def neighbor_word_totals(graph: FoldedGraph) -> DataFrame:
    """Return ``(id, n_neighbors, total_words)`` for every document that has a neighbour."""
    return graph.neighbor_counts.drop("n_equal")


def average_neighbor_words(graph: FoldedGraph) -> DataFrame:
    """Return ``(id, avg_words)``: the neighbours' mean word count, truncated to an integer."""
    average = truncated_mean(col("total_words"), col("n_neighbors"))
    return neighbor_word_totals(graph).select("id", average.alias("avg_words"))


def document_degrees(graph: FoldedGraph) -> DataFrame:
    """Return ``(id, out_degree)`` for every document that has a neighbour."""
    return graph.neighbor_counts.selectExpr("id", "n_neighbors AS out_degree")


def count_larger_source_edges(graph: FoldedGraph) -> DataFrame:
    """Count edges whose source has more words than their destination, as one row ``n_edges``.

    The graph is symmetric, so these are half of the edges whose endpoints differ in word count.
    """
    return graph.neighbor_counts.selectExpr(
        "sum(n_neighbors - n_equal) div 2 AS n_edges"
    ).fillna(0)


def max_words_vertices(documents: DataFrame) -> DataFrame:
    """Return all documents ``(id, n_words)`` tied for the most words, regardless of neighbours."""
    return filter_max_rows(documents, "n_words")


def max_words_vertex(documents: DataFrame) -> DataFrame:
    """Return the document with the most words, breaking ties by smallest id."""
    return documents.orderBy(desc("n_words"), "id").limit(1)


def max_degree_vertices(degrees: DataFrame) -> DataFrame:
    """Return all ``(id, out_degree)`` rows tied for the highest degree."""
    return filter_max_rows(stage(degrees), "out_degree")


def max_degree_vertex(degrees: DataFrame) -> DataFrame:
    """Return the vertex with the highest degree, breaking ties by smallest id."""
    return degrees.orderBy(desc("out_degree"), "id").limit(1)


def top_vertices_by_measure(graph: FoldedGraph) -> DataFrame:
    """Return ``(measure, id, out_degree, n_words)`` for the top vertex by degree, words and both."""
    with_degrees = graph.documents.join(document_degrees(graph), "id", "left").fillna(0)
    documents = stage(with_degrees.select("id", "out_degree", "n_words"))
    non_isolated = documents.filter(col("out_degree") > 0)
    top_by_both = non_isolated.orderBy(desc("out_degree"), desc("n_words"), "id").limit(
        1
    )

    def with_measure(measure: str, top_vertex: DataFrame) -> DataFrame:
        return top_vertex.select(lit(measure).alias("measure"), "*")

    return (
        with_measure("degree", max_degree_vertex(non_isolated))
        .union(with_measure("words", max_words_vertex(documents)))
        .union(with_measure("degree_then_words", top_by_both))
    )


def word_count_assortativity(graph: FoldedGraph) -> DataFrame:
    """Return one row with the word count and degree correlations between edge endpoints.

    The sum of x(u) * x(v) over edges is the sum of x(u) times u's neighbour total, so edges are
    never materialized. Sums use exact decimals; a correlation is null if the variance is zero.
    """
    documents = stage(graph.documents.join(graph.neighbor_counts, "id"))
    degree_totals = graph.neighbor_sums(
        documents.selectExpr("id", "n_neighbors AS total_degree")
    )
    degree = col("n_neighbors").cast(EXACT_INTEGER_TYPE)

    def correlation(value_col: str, neighbor_total_col: str) -> Column:
        value = col(value_col).cast(EXACT_INTEGER_TYPE)
        sum_squares = F.sum(degree * value * value)
        sum_products = F.sum(value * col(neighbor_total_col))
        # Shift by the minimum value to keep the subtraction below numerically stable.
        minimum = F.min(value)
        n_edges = F.sum(degree)
        total = F.sum(degree * value)
        shifted_total = (total - n_edges * minimum).cast("double")
        shifted_squares = (
            sum_squares - 2 * minimum * total + n_edges * minimum * minimum
        ).cast("double")
        centered_squares = (
            shifted_squares - shifted_total * shifted_total / n_edges.cast("double")
        )
        return when(
            minimum < F.max(value),
            1.0 - (sum_squares - sum_products).cast("double") / centered_squares,
        )

    return (
        documents.join(degree_totals, "id")
        .agg(
            F.sum("n_neighbors").alias("n_edges"),
            F.sum("n_equal").alias("n_equal_edges"),
            correlation("n_words", "total_words").alias("words_correlation"),
            correlation("n_neighbors", "total_degree").alias("degree_correlation"),
        )
        .fillna(0, ["n_edges", "n_equal_edges"])
    )


def word_link_impact(files: DataFrame) -> DataFrame:
    """Return ``(word, n_documents, n_pairs, n_sole_pairs)`` for words in two or more documents.

    ``n_sole_pairs`` counts the document pairs that share only this word, and so would lose their
    edge without it. For common words, pairs are counted per family rather than enumerated.
    """
    postings = stage(word_postings(files))
    families = Families.of(postings)
    uncommon_postings = (
        lookup(postings, families.common, "word", "left_anti") if families else postings
    )
    explicit_pairs = deduplicate_edges(
        pairs_within_key(uncommon_postings, "word", "id", crowded=False),
        word=when(count("*") == 1, F.min("word")),
    )
    if families is None:
        partial_counts = explicit_pairs.selectExpr("word", "2L AS n")
    else:
        partial_counts = _single_word_pair_counts(families, stage(explicit_pairs))
    totals = (
        partial_counts.dropna()
        .groupBy("word")
        .agg(expr("sum(n) div 2 AS n_sole_pairs"))
    )
    return (
        word_frequencies(postings)
        .filter("frequency > 1")
        .selectExpr(
            "word",
            "frequency AS n_documents",
            "frequency * (frequency - 1) div 2 n_pairs",
        )
        .join(totals, "word", "left")
        .fillna(0)
    )


def _single_word_pair_counts(
    families: Families, explicit_pairs: DataFrame
) -> DataFrame:
    """Return partial counts ``(word, n)`` that sum to the ordered pairs sharing only that word.

    Families that share exactly one common word contribute all pairs of their members, minus the
    ``explicit_pairs``, which also share an uncommon word.
    """
    family_links = families.linked_by(common_word=F.min("word"))
    sizes = families.members.groupBy(col("family").alias("id")).agg(
        count("*").alias("size")
    )
    single_word_links = (
        family_links.filter("n_common = 1")
        .drop("n_common")
        .toDF("src", "dst", "common_word")
    )
    family_counts = triplets(Graph(stage(sizes), single_word_links)).selectExpr(
        "common_word AS word", "src_size * (dst_size - int(src = dst)) AS n"
    )
    pairs_with_families = triplets(Graph(families.members, explicit_pairs))
    adjustments = lookup(
        pairs_with_families, family_links, ["src_family", "dst_family"], "left"
    ).selectExpr(
        "CASE WHEN n_common IS NULL THEN word WHEN n_common = 1 THEN common_word END AS word",
        "IF(n_common IS NULL, 2L, -2L) AS n",
    )
    return family_counts.union(adjustments)


def related_documents(files: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(id, position, related_id, n_shared, similarity)`` for each document's top k matches.

    Similarity is the Jaccard index of the word sets, with ties broken by smallest id.
    """
    graph = FoldedGraph.from_files(files)
    sizes = stage(word_postings(files).groupBy("id").agg(count("*").alias("size")))
    candidates = graph.pairs.select("src", "dst", "n_shared")
    if graph.families is not None:
        family_candidates = _common_word_candidates(graph.families, sizes, k)
        by_pair = candidates.unionByName(family_candidates).groupBy("src", "dst")
        candidates = stage(by_pair.agg(F.max("n_shared").alias("n_shared")))
    scored = triplets(Graph(sizes, candidates)).selectExpr(
        "src AS id",
        "dst AS related_id",
        "n_shared",
        "n_shared / (src_size + dst_size - n_shared) AS similarity",
    )
    top_matches = top_k_per_group(scored, "id", [desc("similarity"), "related_id"], k)
    return top_matches.select("id", "position", "related_id", "n_shared", "similarity")


def _common_word_candidates(families: Families, sizes: DataFrame, k: int) -> DataFrame:
    """Return the neighbours via common words that could be in a document's top k.

    Among neighbours that share the same number of common words, those with the fewest words are
    the most similar. A larger one can outrank them only by also sharing an uncommon word, in which
    case it is already an explicit pair. One extra candidate is kept to allow for self-matches.
    """
    order_by = ["size", "id"]
    smallest_members = top_k_per_group(
        families.members.join(sizes, "id"), "family", order_by, k + 1
    )
    dst_members = smallest_members.select(col("family").alias("dst_family"), *order_by)
    candidates = lookup(families.links, dst_members, "dst_family")
    top_candidates = top_k_per_group(
        candidates, ["src_family", "n_common"], order_by, k + 1
    )
    top_candidates = top_candidates.select("src_family", "id", "n_common").toDF(
        "family", "dst", "n_shared"
    )
    pairs = lookup(
        families.members.withColumnRenamed("id", "src"), top_candidates, "family"
    )
    return pairs.filter(col("src") != col("dst")).drop("family")
