"""Substring deduplication by repeatedly doubling the length of duplicate word windows.

A window can occur twice only if every shorter window inside it does. Only the shortest windows are
therefore compared exhaustively; each subsequent level doubles the window length and checks only
positions where the previous level found duplicates. Words are delimited by ASCII whitespace.

Documents are hash-partitioned into blocks of a few megabytes, which compare their window hashes
through :mod:`linkloom.llm.hash_exchange`. Candidate-generation levels compare truncated hashes;
the final level compares all 64 bits.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from linkloom.llm.batches import ddl_to_arrow_schema, to_utf8_bytes
from linkloom.llm.documents import text_or_empty
from linkloom.llm.hash_exchange import (
    PACKETS,
    HashQuery,
    lookup_hash_packets,
    plan_hops,
)
from linkloom.llm.spans import (
    Spans,
    window_coverage_mask,
    lengths_to_offsets,
    duplicate_mask,
    window_hashes,
)
from linkloom.plans.scratch import stage, stage_with_count

CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long"
WIDTHS_SCHEMA = "doc_id long, width long"
BLOCK_BYTES = 4 << 20
MIN_WINDOW = 5
MAX_DOC_ID = np.iinfo(np.int64).max


class _Level(NamedTuple):
    """A window length and the hash query to run for windows of that length."""

    width: int
    question: HashQuery


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    An earlier occurrence is one in a document with a smaller ``doc_id``, or at an earlier position
    in the same row. Returns ``(doc_id, text, n_words, n_removed)`` per row, with the remaining
    words joined by single spaces. Doubling stops at ``window``, since any longer repeat consists
    of repeats of that length.

    A null text has no words, and a null id sorts last. Rows that share an id do not precede one
    another, so duplicate rows get the same result. Other columns are ignored.
    """
    # All levels share one query plan, so Spark shuffles the blocks once and reuses the output.
    blocks_df, hops = _assign_blocks(docs, block_bytes)
    levels = [_Level(window, HashQuery(hops, exact=True, by_holder=True))]
    while (half_width := (levels[0].width + 1) // 2) >= MIN_WINDOW:
        levels.insert(
            0, _Level(half_width, HashQuery(hops, exact=False, by_holder=False))
        )
    replies_df = None
    for prev_level, level in pairwise([None, *levels]):
        replies_df = _lookup_level_hashes(blocks_df, prev_level, replies_df, level)
    return _apply_to_blocks(
        blocks_df,
        replies_df,
        partial(_remove_block_repeats, levels[-1]),
        CLEANED_SCHEMA,
    )


def find_longest_repeats(
    docs: DataFrame, shortest: int = MIN_WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc_id, width)`` with each id's longest repeated window, ``shortest * 2 ** k``.

    Doubling continues until no repeated windows remain, so an id's longest passage that occurs
    twice in the corpus has at least ``width`` and fewer than ``2 * width`` words. Ids without a
    repeat of ``shortest`` words are omitted.
    """
    blocks_df, hops = _assign_blocks(docs, block_bytes)
    level = _Level(shortest, HashQuery(hops, exact=True, by_holder=False))
    level_dfs = []
    prev_level = None
    replies_df = None
    n_remaining = True
    while n_remaining:
        replies_df = stage(
            _lookup_level_hashes(blocks_df, prev_level, replies_df, level)
        )
        repeats_df = _apply_to_blocks(
            blocks_df,
            replies_df,
            partial(_find_docs_with_repeats, level),
            WIDTHS_SCHEMA,
        )
        repeats_df, n_remaining = stage_with_count(repeats_df)
        level_dfs.append(repeats_df)
        prev_level = level
        level = level._replace(width=2 * level.width)
    return (
        reduce(DataFrame.union, level_dfs)
        .groupBy("doc_id")
        .agg(F.max("width").alias("width"))
    )


def _assign_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[DataFrame, tuple[int, ...]]:
    """Return the documents with a ``block`` column, and the exchange hops for that block count."""
    docs = docs.select(col("doc_id").cast("long"), text_or_empty())
    n_bytes = docs.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_bytes // block_bytes + 1, 2 * parallelism)
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    return docs.withColumn("block", block_id), plan_hops(n_blocks)


def _apply_to_blocks(
    blocks_df: DataFrame, replies_df: DataFrame, func: Callable, ddl: str
) -> DataFrame:
    """Cogroup blocks with their replies and apply ``func(block, replies)``, which returns columns."""
    schema = ddl_to_arrow_schema(ddl)

    def process_block(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return pa.table(func(_DocumentBlock(rows), replies), schema=schema)

    return (
        blocks_df.groupBy("block")
        .cogroup(replies_df.groupBy("sender"))
        .applyInArrow(process_block, ddl)
    )


def _lookup_level_hashes(
    blocks_df: DataFrame,
    prev_level: _Level | None,
    prev_replies_df: DataFrame | None,
    level: _Level,
) -> DataFrame:
    """Look up the window hashes for ``level``, pruned by the previous level's replies, if any."""
    schema = ddl_to_arrow_schema(PACKETS)

    def query_all_windows(rows: pa.Table) -> pa.Table:
        return pa.table(_DocumentBlock(rows).packets(level, True), schema=schema)

    def query_candidate_windows(block: _DocumentBlock, replies: pa.Table) -> list:
        is_unique = ~block.confirmed(prev_level, replies)
        has_unique_subwindow = window_coverage_mask(
            is_unique[::-1], level.width - prev_level.width + 1
        )[::-1]
        return block.packets(level, ~has_unique_subwindow)

    if prev_level is None:
        packets_df = blocks_df.groupBy("block").applyInArrow(query_all_windows, PACKETS)
    else:
        packets_df = _apply_to_blocks(
            blocks_df, prev_replies_df, query_candidate_windows, PACKETS
        )
    return lookup_hash_packets(packets_df, level.question)


class _DocumentBlock:
    """A block of documents, sorted so that row order is deterministic across reads."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = Spans.words(to_utf8_bytes(self.rows["text"]))
        self.hashes = self.words.hashes()
        doc_ids = self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        self.holders = np.repeat(doc_ids, self.words.counts)

    def packets(self, level: _Level, candidate_mask: np.ndarray | bool) -> list:
        """Build query packets for the windows that start at the words in ``candidate_mask``.

        The memo stores a bitmap of the queried start positions.
        """
        start_mask = candidate_mask & (self.words.remaining() >= level.width)
        query_hashes = window_hashes(self.hashes, level.width)[start_mask]
        block_id = self.rows["block"][0].as_py()
        memo = np.packbits(start_mask).tobytes()
        return level.question.packets(
            block_id, query_hashes, self.holders[start_mask], memo
        )

    def candidates(self, replies: pa.Table) -> np.ndarray:
        """Return the mask of queried window starts, decoded from the memo in ``replies``."""
        memo = b"".join(replies["memo"].drop_null().to_pylist()) or bytes(
            len(self.hashes)
        )
        return np.unpackbits(
            np.frombuffer(memo, np.uint8), count=len(self.hashes)
        ).view(bool)

    def confirmed(self, level: _Level, replies: pa.Table) -> np.ndarray:
        """Return the mask of window starts that the hash lookup reported as duplicates."""
        start_mask = self.candidates(replies)
        query_hashes = window_hashes(self.hashes, level.width)[start_mask]
        start_mask[start_mask] = level.question.decide(
            query_hashes, self.holders[start_mask], replies
        )
        return start_mask


def _find_docs_with_repeats(
    level: _Level, block: _DocumentBlock, replies: pa.Table
) -> list:
    doc_ids = block.rows["doc_id"].filter(
        block.words.totals(block.confirmed(level, replies)) > 0
    )
    return [doc_ids, np.full(len(doc_ids), level.width)]


def _remove_block_repeats(
    level: _Level, block: _DocumentBlock, replies: pa.Table
) -> list:
    """Remove repeated passages from a block and return the ``CLEANED_SCHEMA`` columns.

    Repeats within a row are detected locally, since the final hash lookup does not report them.
    """
    words = block.words
    candidate_mask = block.candidates(replies)
    salted_hashes = words.per_text(window_hashes(block.hashes, level.width))
    is_duplicate = block.confirmed(level, replies)
    is_duplicate[candidate_mask] |= duplicate_mask(
        salted_hashes[candidate_mask], first_too=False
    )
    is_removed = window_coverage_mask(is_duplicate, level.width)

    # Copy each retained word with its trailing byte, which becomes the separating space.
    byte_values = np.frombuffer(words.data, np.uint8).copy()
    byte_values[words.ends] = 32
    mask_deltas = np.zeros(len(byte_values) + 1, np.int8)
    mask_deltas[words.starts[~is_removed]] += 1
    mask_deltas[words.ends[~is_removed] + 1] -= 1
    retained_bytes = byte_values[
        np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)
    ].tobytes()
    offsets = lengths_to_offsets(
        words.totals((words.ends - words.starts + 1) * ~is_removed)
    )
    texts = [
        retained_bytes[start:end][:-1] for start, end in pairwise(offsets.tolist())
    ]
    return [block.rows["doc_id"], texts, words.counts, words.totals(is_removed)]
