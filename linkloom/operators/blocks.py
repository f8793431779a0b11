"""Compute neighbour sums for dense shared-word graphs by comparing document blocks with bitsets.

The corpus is partitioned into blocks of bounded size, and each task compares two blocks, 64
documents per instruction. A task returns one row of sums per document, so document pairs are never
materialized. ``n_seen`` is the unweighted neighbour count. The other sums are weighted by each
neighbour's ``weight``: ``n_neighbors``, ``total_words``, and ``n_smaller`` and ``n_equal`` for
neighbours with a smaller or equal word count, respectively.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    split,
    when,
)

from linkloom.functions.numbers import seeded_hash, seeded_uniform
from linkloom.operators.kernels import (
    TILE_SUMS,
    WORD_SEPARATOR,
    block_pair_sums,
    encode_block,
    tile_sums,
)
from linkloom.plans.scratch import discard, stage, stage_with_metrics
from linkloom.plans.sessions import child_session
from linkloom.plans.sizing import BLOCK_DOCUMENTS
from linkloom.plans.skew import lookup

BLOCK_BYTES = 48 << 20
TILES_PER_CORE = 2
# Documents to sample for the most frequent words. The choice of anchors does not affect the sums.
ANCHOR_SAMPLE, N_ANCHORS = 500, 32
# Each row holds an entire block, so use single-row batches and let a band spill to disk.
BLOCK_SPARK_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": 1,
    "spark.sql.adaptive.enabled": "false",
}
SUMS_SCHEMA = ", ".join(f"{name} long" for name in ("id", *TILE_SUMS))


@dataclass(frozen=True)
class PackedCorpus:
    """A materialized corpus of ``rows(id, n_words, weight, words)`` with size statistics.

    ``words`` is a delimited string of distinct words. The statistics exclude empty documents.
    """

    rows: DataFrame
    n_rows: int
    n_bytes: int
    weighted_rows: int
    weighted_words: int

    @classmethod
    def of(cls, documents: DataFrame) -> "PackedCorpus":
        """Pack ``documents(id, n_words, words)``. Ids must be unique and words free of newlines."""
        packed_words = array_join(array_distinct("words"), WORD_SEPARATOR).alias(
            "words"
        )
        weight = lit(1).cast("long").alias("weight")
        return cls.store(documents.select("id", "n_words", weight, packed_words))

    @classmethod
    def store(cls, rows: DataFrame) -> "PackedCorpus":
        """Materialize already packed rows and collect their size statistics."""
        has_words = col("n_words") > 0
        weight = col("weight")
        staged_rows, metrics = stage_with_metrics(
            rows,
            n_rows=count_if(has_words),
            n_bytes=F.sum(octet_length("words")),
            weighted_rows=F.sum(when(has_words, weight)),
            weighted_words=F.sum(weight * col("n_words")),
        )
        return cls(staged_rows, **{name: value or 0 for name, value in metrics.items()})

    def postings(self) -> DataFrame:
        """Return one ``(id, n_words, word)`` row per document and distinct word."""
        word = explode(split("words", WORD_SEPARATOR)).alias("word")
        return self.rows.filter("n_words > 0").select("id", "n_words", word)

    def with_sums(self, sums: DataFrame) -> DataFrame:
        """Left join ``sums`` onto each document's ``(id, n_words)``, filling nulls with zero."""
        return self.rows.select("id", "n_words").join(sums, "id", "left").fillna(0)

    def sums_within(self) -> DataFrame:
        """Compute exact neighbour sums within the corpus. Every weight must be 1.

        Documents are grouped by their *anchor*, their word with the highest document frequency.
        Documents that share an anchor are all neighbours, so their sums within the group come from
        a word count histogram. Only blocks with different anchors, or with no anchor, are
        compared, and each pair is compared once.
        """
        rows, anchor_fractions = self._anchored()
        n_target_blocks = self._n_blocks(at_least=math.isqrt(2 * self._cores))
        block_offsets = list(
            accumulate(
                (
                    math.ceil(fraction * n_target_blocks)
                    for fraction in anchor_fractions
                ),
                initial=0,
            )
        )
        start, stop = (lit(block_offsets)[col("anchor") + shift] for shift in (0, 1))
        block = (start + pmod(seeded_hash(0, "id"), stop - start)).cast("int")
        block_sums = _compare_blocks(
            rows.withColumn("block", block), max(block_offsets[-1], 1)
        )
        return _sum_by_document(
            block_sums.unionByName(_sums_by_anchor(rows.filter("anchor > 0")))
        )

    def _anchored(self) -> tuple[DataFrame, list[float]]:
        """Return non-empty documents with an ``anchor`` id (0 if none), and each id's corpus fraction.

        A word becomes an anchor only if it is the top word of enough documents to fill half a block.
        """
        sample = self.postings().filter(
            seeded_uniform(1, "id") * self.n_rows < ANCHOR_SAMPLE
        )
        top_word_counts = (
            sample.groupBy("word")
            .count()
            .orderBy(desc("count"), "word")
            .take(N_ANCHORS)
        )
        words = [word for word, _ in top_word_counts]
        non_empty_docs = self.rows.filter("n_words > 0")
        corpus_fraction = greatest(
            count("*") / self.n_rows,
            F.sum(octet_length("words")) / max(self.n_bytes, 1),
        )
        candidates = dict(
            non_empty_docs.groupBy(_first_matching_word_position(words).alias("anchor"))
            .agg(corpus_fraction)
            .collect()
        )
        min_fraction = 0.5 / self._n_blocks(at_least=math.isqrt(2 * self._cores))
        selected = {
            n: fraction
            for n, fraction in candidates.items()
            if n and fraction >= min_fraction
        }
        anchor_ids = lit([n if n in selected else 0 for n in range(len(words) + 1)])
        unanchored_fraction = sum(
            fraction for n, fraction in candidates.items() if n not in selected
        )
        # Wrap in a generator so that predicate pushdown cannot duplicate the word search.
        anchor = explode(
            array(
                anchor_ids[
                    _first_matching_word_position(words[: max(selected, default=0)])
                ]
            )
        )
        anchor_fractions = [
            unanchored_fraction,
            *(selected.get(n + 1, 0) for n in range(len(words))),
        ]
        return non_empty_docs.withColumn("anchor", anchor), anchor_fractions

    def sums_over(self, reference: "PackedCorpus") -> DataFrame:
        """Compute each document's sums over its neighbours in the ``reference`` corpus."""
        n_query_blocks = self._n_blocks(at_least=self._cores)
        n_reference_blocks = reference._n_blocks()
        query_rows = self._facing(n_query_blocks, n_reference_blocks).withColumns(
            {
                "tile": col("block") * n_reference_blocks + col("other"),
                "asks": lit(True),
            }
        )
        reference_rows = reference._facing(
            n_reference_blocks, n_query_blocks
        ).withColumns(
            {
                "tile": col("other") * n_reference_blocks + col("block"),
                "asks": lit(False),
            }
        )
        rows = query_rows.union(reference_rows).withColumn("is_right", ~col("asks"))
        return _sum_by_document(
            _compare_tiles(rows, n_query_blocks * n_reference_blocks)
        )

    @property
    def _cores(self) -> int:
        return self.rows.sparkSession.sparkContext.defaultParallelism

    def _n_blocks(self, at_least: int = 1) -> int:
        blocks_by_row_count = self.n_rows / BLOCK_DOCUMENTS.of(self.rows.sparkSession)
        return math.ceil(max(at_least, blocks_by_row_count, self.n_bytes / BLOCK_BYTES))

    def _facing(self, n_blocks: int, n_other_blocks: int) -> DataFrame:
        """Hash each non-empty document to a ``block`` and replicate it for every ``other`` block."""
        return self.rows.filter("n_words > 0").select(
            "*",
            pmod(seeded_hash(0, "id"), n_blocks).alias("block"),
            explode(sequence(lit(0), lit(n_other_blocks - 1))).alias("other"),
        )


def _first_matching_word_position(words: list[str]) -> Column:
    """Return the 1-based index of the first of ``words`` that a document contains, or 0 if none."""
    padded_words = concat(lit(WORD_SEPARATOR), "words", lit(WORD_SEPARATOR))
    conditions = [
        padded_words.contains(f"{WORD_SEPARATOR}{word}{WORD_SEPARATOR}")
        for word in words
    ]
    return coalesce(
        *[when(condition, n) for n, condition in enumerate(conditions, 1)], lit(0)
    )


def _sums_by_anchor(rows: DataFrame) -> DataFrame:
    """Compute each document's sums over all other documents with the same anchor."""
    anchor_window = Window.partitionBy("anchor")
    n_same_length = col("count")
    n_others = F.sum("count").over(anchor_window) - 1
    histogram = rows.groupBy("anchor", "n_words").count()
    sums_by_length = histogram.withColumns(
        {
            "n_seen": n_others,
            "n_neighbors": n_others,
            "total_words": F.sum(n_same_length * col("n_words")).over(anchor_window)
            - col("n_words"),
            "n_smaller": F.sum(n_same_length).over(anchor_window.orderBy("n_words"))
            - n_same_length,
            "n_equal": n_same_length - 1,
        }
    )
    documents = rows.select("id", "anchor", "n_words")
    return lookup(documents, stage(sums_by_length), ["anchor", "n_words"]).select(
        "id", *TILE_SUMS
    )


def _compare_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Compute each document's sums over all block pairs that do not share an anchor.

    Blocks are encoded once and assigned round-robin to bands, and each task joins two bands. The
    number of bands scales with the core count rather than the corpus size, so each block is
    replicated a fixed number of times in the shuffle.
    """
    spark = rows.sparkSession
    n_bands = min(
        n_blocks, math.isqrt(2 * TILES_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    blocks = stage(
        rows.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(encode_block, "anchor int, block int, documents binary")
    )
    band = col("block") % n_bands
    other_band = col("other")
    low = least(band, other_band)
    high = greatest(band, other_band)
    replicated = blocks.withColumn("other", explode(sequence(lit(0), lit(n_bands - 1))))
    replicated = replicated.withColumn("tile", shiftright(high * (high + 1), 1) + low)
    left, right = (
        replicated.filter(condition)
        .drop("other")
        .repartitionById(n_bands * (n_bands + 1) // 2, "tile")
        for condition in (band <= other_band, band >= other_band)
    )
    block_pairs = (
        left.join(
            right.toDF("other_anchor", "other_block", "others", "tile").hint("merge"),
            "tile",
        )
        .filter("anchor = 0 OR anchor != other_anchor")
        .filter((band != col("other_block") % n_bands) | expr("block <= other_block"))
        .select("block", "documents", "other_block", "others")
    )
    with child_session(spark, BLOCK_SPARK_CONF):
        sums = stage(
            _sum_by_document(
                block_pairs.mapInArrow(partial(block_pair_sums, tile_sums), SUMS_SCHEMA)
            )
        )
    discard(blocks)
    return sums


def _compare_tiles(rows: DataFrame, n_tiles: int) -> DataFrame:
    """Compute partial sums per document and tile, using one task per tile."""
    return (
        rows.drop("block", "other")
        .withColumn("tile", col("tile").cast("int"))
        .repartitionById(n_tiles, "tile")
        .groupBy("tile")
        .applyInArrow(tile_sums, SUMS_SCHEMA)
    )


def _sum_by_document(sums: DataFrame) -> DataFrame:
    return sums.groupBy("id").agg(*[F.sum(name).alias(name) for name in TILE_SUMS])
