"""A lossless compressed ("folded") shared-word graph that avoids enumerating common-word pairs.

Documents with the same set of common words form a *family*. If two families share a word, all their
members are neighbours, so one link between the families represents all those edges. A word that
appears in a third of all documents, or a file duplicated a billion times, thus costs only a few
rows. Only uncommon words are expanded into document pairs, and each yields a bounded number.

In natural language nearly every document is its own family, so families are grouped again. Those
with the same most frequent word form a *clan*, which is a clique, with roughly one per language.
Neighbour sums aggregate each clan as a whole and enumerate pairs only across clans.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from linkloom.functions.numbers import seeded_uniform
from linkloom.functions.words import word_count
from linkloom.operators.edges import symmetrize_edges, deduplicate_edges
from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph, triplets
from linkloom.operators.words import explode_words, word_frequencies
from linkloom.plans.concurrent import meanwhile
from linkloom.plans.ordering import with_global_row_number
from linkloom.plans.scratch import discard, stage, stage_with_count
from linkloom.plans.sizing import PAIR_TILE_ROWS
from linkloom.plans.skew import (
    lookup,
    pairs_across_groups,
    pairs_within_key,
    sample_fraction,
    tiled_join,
)


@dataclass(frozen=True)
class Families:
    """Documents grouped by their set of common words.

    ``common(word)`` lists the common words, and ``holders(id, family, clan, words)`` the documents
    that contain at least one of them.
    """

    common: DataFrame
    holders: DataFrame

    @classmethod
    def of(cls, postings: DataFrame) -> "Families | None":
        """Group documents by their common words, or return None if no word is common.

        A word is common if its frequency, estimated from a sample, exceeds the join tile size.
        The resulting graph is the same whichever words are selected.
        """
        tile_rows = PAIR_TILE_ROWS.of(postings.sparkSession)
        fraction = sample_fraction(tile_rows)
        # The id filter is pushed down to the scan, so only the sampled word lists are exploded.
        sampled_counts = word_frequencies(
            postings.filter(seeded_uniform(0, "id") < fraction)
        )
        frequent = sampled_counts.filter(col("frequency") > tile_rows * fraction)
        common, n_common = stage_with_count(frequent)
        if not n_common:
            return None
        word_set = sort_array(collect_set("word"))
        family_key = unhex(sha2(to_json(word_set), 256))
        ranked = with_global_row_number(
            common, [desc("frequency"), "word"], "rank"
        ).drop("frequency")
        by_document = lookup(postings, ranked, "word").groupBy("id")
        documents = by_document.agg(family_key, F.min("rank"), word_set)
        return cls(
            common.select("word"),
            stage(documents.toDF("id", "family", "clan", "words")),
        )

    @property
    def members(self) -> DataFrame:
        """The ``(id, family)`` assignment of each document that contains a common word."""
        return self.holders.select("id", "family")

    @cached_property
    def _postings(self) -> DataFrame:
        return stage(
            self.holders.selectExpr(
                "explode(words) AS word", "clan", "family"
            ).distinct()
        )

    def linked_by(self, **aggs: Column) -> DataFrame:
        """Return :attr:`links` with extra aggregates over each link's common ``word`` values."""
        sides = (
            self._postings.drop("clan").toDF("word", f"{endpoint}_family")
            for endpoint in ENDPOINT_COLUMNS
        )
        by_link = tiled_join(*sides, "word", same_keys=True).groupBy(
            "src_family", "dst_family"
        )
        agg_cols = [
            agg.alias(name) for name, agg in {"n_common": count("*"), **aggs}.items()
        ]
        return stage(by_link.agg(*agg_cols))

    @cached_property
    def links(self) -> DataFrame:
        """Family-level edges ``(src_family, dst_family, n_common)``, including self-loops."""
        return self.linked_by()

    @cached_property
    def bridges(self) -> DataFrame:
        """The :attr:`links` ``(src_family, dst_family)`` that connect two different clans.

        For each of its words, a family probes the clans that also contain the word and are defined
        by a more frequent word than its own clan. The join key is ``(word, clan)``, so families in
        the same clan are never paired.
        """
        word_clans = stage(self._postings.select("word", "clan").distinct())
        probes = tiled_join(
            self._postings.toDF("word", "home", "src"), word_clans, "word"
        )
        probes = stage(probes.filter("clan < home").drop("home"))
        matches = tiled_join(
            probes, self._postings.toDF("word", "clan", "dst"), ["word", "clan"]
        )
        directed_edges = stage(deduplicate_edges(matches))
        discard(word_clans, probes)
        return symmetrize_edges(directed_edges).toDF("src_family", "dst_family")

    def neighbor_terms(self, values: DataFrame, alike: Sequence[str] = ()) -> DataFrame:
        """Return partial sums of ``values`` over each member's common-word neighbours.

        One row covers the rest of the member's clan, and another covers the families linked to its
        own by :attr:`bridges`.
        """
        value_cols = values.drop("id", *alike).columns
        sums = [F.sum(column).alias(column) for column in value_cols]
        members = self.holders.drop("words").join(values, "id")

        def join_group_totals(df: DataFrame, group_col: str) -> DataFrame:
            totals = df.groupBy(group_col, *alike).agg(struct(*sums).alias("received"))
            return lookup(
                members,
                totals,
                [group_col, *alike],
                like=members if alike else self.holders,
            )

        family_totals = members.groupBy(col("family").alias("src_family"), *alike).agg(
            *sums
        )
        messages = lookup(self.bridges, family_totals, "src_family").withColumnRenamed(
            "dst_family", "family"
        )
        excluding_self = [
            (col("received")[name] - col(name)).alias(name) for name in value_cols
        ]
        clan_sums = join_group_totals(members, "clan").select("id", *excluding_self)
        return clan_sums.unionByName(
            join_group_totals(messages, "family").select("id", "received.*")
        )


@dataclass(frozen=True)
class FoldedGraph:
    """The shared-word graph on ``documents(id, n_words)``, defined by ``postings(id, word)``.

    Postings may contain duplicates. Derived tables are computed and staged on first use. Callers
    that need only some pairs can set ``needed`` to a symmetric SQL predicate on ``src`` and
    ``dst``; only matching pairs are materialized.
    """

    documents: DataFrame
    postings: DataFrame
    families: Families | None
    needed: str = "true"

    @classmethod
    def from_postings(cls, documents: DataFrame, postings: DataFrame) -> "FoldedGraph":
        """Build the graph, staging the documents and computing the families concurrently."""
        with meanwhile(
            documents.sparkSession, lambda: stage(documents)
        ) as documents_future:
            families = Families.of(postings)
        return cls(documents_future.result(), postings, families)

    @classmethod
    def from_files(cls, files: DataFrame) -> "FoldedGraph":
        """Build the graph from ``files(id, words)``, reading and tokenizing them only once."""
        words = col("words")
        tokenized = stage(
            files.select("id", word_count(words), array_distinct(words)).toDF(
                "id", "n", "words"
            )
        )
        word_counts = tokenized.groupBy("id").agg(F.sum("n").alias("n_words"))
        return cls.from_postings(word_counts, explode_words(tokenized))

    @classmethod
    def from_graph(cls, graph: Graph) -> "FoldedGraph":
        """Build the graph from a word graph with an explicit edge list, such as a saved one."""
        postings = graph.edges.selectExpr("src AS id", "explode(shared_words) AS word")
        return cls.from_postings(graph.vertices, stage(postings.distinct()))

    @cached_property
    def pairs(self) -> DataFrame:
        """Symmetric edges ``(src, dst, n_shared, n_common)`` for pairs sharing an uncommon word.

        ``n_shared`` counts all the pair's shared words and ``n_common`` the common ones.
        """
        if self.families is None:
            pairs = stage(
                _count_shared_words_by_pair(self.postings).filter(self.needed)
            )
            return symmetrize_edges(pairs.withColumn("n_common", lit(0)))
        uncommon = lookup(self.postings, self.families.common, "word", "left_anti")
        pairs = stage(_count_shared_words_by_pair(uncommon).filter(self.needed))
        with_families = triplets(Graph(self.families.members, pairs))
        pair_counts = (
            lookup(
                with_families, self.families.links, ["src_family", "dst_family"], "left"
            )
            .fillna(0, "n_common")
            .selectExpr(
                *ENDPOINT_COLUMNS, "n_shared + n_common AS n_shared", "n_common"
            )
        )
        return symmetrize_edges(stage(pair_counts))

    @cached_property
    def links(self) -> DataFrame:
        """The edges ``(src, dst)`` that are not already represented by a clan or a bridge."""
        if self.families is None:
            return self.pairs.select(*ENDPOINT_COLUMNS)
        uncommon = lookup(self.postings, self.families.common, "word", "left_anti")
        clans = self.families.holders.select("id", "clan")
        postings = lookup(uncommon, clans, "id", "left", like=self.postings)
        group_key = expr("struct(clan, IF(clan IS NULL, id, NULL))")
        cross_clan_pairs = pairs_across_groups(postings, "word", "id", group_key)
        pairs = stage(deduplicate_edges(cross_clan_pairs.filter(self.needed)))
        with_families = triplets(Graph(self.families.members, pairs))
        unbridged = lookup(
            with_families,
            self.families.bridges,
            ["src_family", "dst_family"],
            "left_anti",
        )
        directed_edges = stage(unbridged.select(*ENDPOINT_COLUMNS))
        discard(pairs)
        return symmetrize_edges(directed_edges)

    def neighbor_sums(self, values: DataFrame, alike: Sequence[str] = ()) -> DataFrame:
        """Sum each column of ``values(id, ...)`` over each document's neighbours.

        Columns listed in ``alike`` are not summed; only neighbours with equal values in them are
        included. A document with no matching neighbour gets zeros or no row.
        """
        value_cols = values.drop("id", *alike).columns
        edges = triplets(
            Graph(values, self.links), ENDPOINT_COLUMNS if alike else ["src"], "inner"
        )
        for name in alike:
            edges = edges.filter(col(f"src_{name}") == col(f"dst_{name}"))
        terms = edges.select("dst", *[f"src_{name}" for name in value_cols]).toDF(
            "id", *value_cols
        )
        if self.families is not None:
            terms = terms.unionByName(self.families.neighbor_terms(values, alike))
        return terms.groupBy("id").agg(
            *[F.sum(name).alias(name) for name in value_cols]
        )

    @cached_property
    def neighbor_counts(self) -> DataFrame:
        """``(id, n_neighbors, total_words, n_equal)`` for every document that has a neighbour.

        ``n_equal`` counts the neighbours with the same word count as the document.
        """
        lengths = self.documents.selectExpr(
            "id", "1 AS n_neighbors", "n_words AS total_words"
        )
        unit_counts = self.documents.selectExpr("id", "n_words", "1 AS n_equal")
        equal_counts = self.neighbor_sums(unit_counts, alike=["n_words"])
        counts = (
            self.neighbor_sums(lengths)
            .join(equal_counts, "id", "left")
            .fillna(0, "n_equal")
        )
        non_isolated = counts.filter("n_neighbors > 0")
        return non_isolated.select("id", "n_neighbors", "total_words", "n_equal")


def _count_shared_words_by_pair(uncommon_postings: DataFrame) -> DataFrame:
    """Return shared word counts ``(src, dst, n_shared)`` with ``src < dst``."""
    pairs = pairs_within_key(uncommon_postings, "word", "id", crowded=False)
    return deduplicate_edges(pairs, n_shared=count("*"))
