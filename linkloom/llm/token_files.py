"""Store token ids in entropy-coded files that can be decoded in parallel.

A token directory contains two Parquet tables:

``frequencies``
    ``(token, frequency)``: a single static rANS frequency table, computed over the whole corpus.
``blocks/shard=<n>``
    One row per block of complete documents; shards and blocks are ordered by ``doc_id``. ``start``
    (the global token offset) and ``states`` (the rANS lane states) form a checkpoint that lets
    ``payload`` be decoded independently of other blocks. ``crc32`` covers the decoded ids,
    ``start`` and the block's ``doc_ids`` and ``lengths``.

Files are committed by Spark's own writer, so task retries leave no duplicate or partial output.
"""

import zlib
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from linkloom.llm.batches import (
    BatchIterator,
    ddl_to_arrow_schema,
    broadcast_cached_model,
    slice_batches,
    to_utf8_bytes,
)
from linkloom.llm.documents import text_or_empty
from linkloom.llm.rans import RansCodec, normalize_frequencies
from linkloom.llm.spans import Spans, lengths_to_offsets
from linkloom.llm.word_cache import WordCache
from linkloom.plans.scratch import discard, stage
from linkloom.sources.folders import child

FREQUENCIES_SCHEMA = "token int, frequency long"
BLOCKS_SCHEMA = (
    "start long, doc_ids array<long>, lengths array<long>, states binary, payload binary, "
    "crc32 long, shard int"
)
TOKENIZED_SCHEMA = "doc_id long, shard int, start long, n_tokens long, ids binary"
DECODED_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Each row holds a large block, so the writer must check the row group size after every row.
BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
WORDS_PER_CALL = 1_000


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded or fails checksum validation."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    block_tokens: int = 1 << 20,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write a new token directory.

    Set ``by_word`` only if the tokenizer discards whitespace, never uses context across it, and
    splits trailing punctuation from words. Token ids are then cached, so each distinct word is
    encoded about once per worker. The output is the same.

    Null text is treated as empty and produces only ``end_id``. Every row is written, including
    duplicates. Null ids sort last, and rows with the same id are ordered by a hash of their text.
    Other columns are ignored, and an empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    encoder = broadcast_cached_model(spark, _load_encoder, definition, by_word)
    sorted_docs = docs.select(col("doc_id").cast("long"), text_or_empty()).orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    tokenize = partial(
        _tokenize, encoder, end_id, id_type, ddl_to_arrow_schema(TOKENIZED_SCHEMA)
    )
    tokenized = stage(
        sorted_docs.mapInArrow(tokenize, TOKENIZED_SCHEMA), compression="zstd"
    )

    frequencies = normalize_frequencies(_count_tokens(tokenized, id_type, vocab_size))
    frequency_table = pa.table(
        [np.arange(vocab_size), frequencies],
        schema=ddl_to_arrow_schema(FREQUENCIES_SCHEMA),
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        child(folder, "frequencies")
    )

    shard_sizes = dict(tokenized.groupBy("shard").sum("n_tokens").collect())
    shard_starts = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))]
    )
    coder = broadcast_cached_model(spark, RansCodec, frequencies)
    encode_blocks = partial(
        _encode_blocks,
        coder,
        shard_starts,
        id_type,
        block_tokens,
        ddl_to_arrow_schema(BLOCKS_SCHEMA),
    )
    blocks = tokenized.mapInArrow(encode_blocks, BLOCKS_SCHEMA).sortWithinPartitions(
        "shard", "start"
    )
    blocks.write.options(**BLOCK_FILE_OPTIONS).partitionBy("shard").parquet(
        child(folder, "blocks")
    )
    discard(tokenized)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document in a token directory.

    ``ids`` contains little-endian unsigned 32-bit integers, and ``start`` is the number of tokens
    in all preceding documents. A corrupt block fails its task with :class:`CorruptBlockError`.
    """
    frequency_table = (
        spark.read.schema(FREQUENCIES_SCHEMA)
        .parquet(child(folder, "frequencies"))
        .toArrow()
    )
    coder = broadcast_cached_model(
        spark, RansCodec, frequency_table.sort_by("token")["frequency"].to_numpy()
    )
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(child(folder, "blocks"))
    return blocks.mapInArrow(
        partial(_decode_blocks, coder, ddl_to_arrow_schema(DECODED_SCHEMA)),
        DECODED_SCHEMA,
    )


def _load_encoder(definition: str, by_word: bool) -> Callable:
    """Return a function that encodes texts into concatenated token ids and per-text offsets."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            tokenizer.encode(text.decode(), add_special_tokens=False) for text in texts
        )
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def encode_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = [word.decode() for word in words[start : start + WORDS_PER_CALL]]
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(chunk))
            )
        return np.concatenate(ids), np.concatenate(lengths)

    if not by_word:
        return encode_texts
    cache = WordCache(encode_words)
    return lambda texts: cache.encode(_split_trailing_punctuation(Spans.words(texts)))


def _split_trailing_punctuation(words: Spans) -> Spans:
    """Split a word's trailing punctuation mark into its own span if it follows an ASCII letter."""
    byte_values = np.frombuffer(words.data, np.uint8)
    ends = words.ends
    needs_split = np.isin(byte_values[ends - 1], list(b".,;:!?")) & (
        (byte_values[ends - 2] | 32) - 97 < 26
    )
    split_indices = np.flatnonzero(needs_split)
    starts = np.insert(words.starts, split_indices + 1, ends[split_indices] - 1)
    offsets = words.offsets + lengths_to_offsets(needs_split)[words.offsets]
    return Spans(
        words.data,
        starts,
        np.insert(ends, split_indices, ends[split_indices] - 1),
        offsets,
    )


def _tokenize(
    encoder, end_id: int, id_type: np.dtype, schema, batches: BatchIterator
) -> BatchIterator:
    shard = TaskContext.get().partitionId()
    token_offset = 0
    for batch in slice_batches(batches):
        ids, offsets = encoder()(to_utf8_bytes(batch["text"]))
        ids = np.insert(ids, offsets[1:], end_id).astype(id_type)
        offsets = offsets + np.arange(len(offsets))
        packed_ids = [
            ids[begin:end].tobytes() for begin, end in pairwise(offsets.tolist())
        ]
        position_columns = [
            np.full(len(batch), shard),
            token_offset + offsets[:-1],
            np.diff(offsets),
        ]
        yield pa.record_batch(
            [batch["doc_id"], *position_columns, packed_ids], schema=schema
        )
        token_offset += len(ids)


def _count_tokens(
    tokenized: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Each task and the final total emit one row per id."""

    def count_partition(batches: BatchIterator) -> BatchIterator:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids = np.frombuffer(b"".join(to_utf8_bytes(batch["ids"])), id_type)
            counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch([seen_ids, counts[seen_ids]], ["token", "n"])

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "token long, n long"
    )
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _checksum(
    start: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> int:
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    header = np.concatenate([[start], doc_ids.fill_null(0), null_mask, lengths]).astype(
        "<i8"
    )
    return zlib.crc32(ids.astype("<u4", copy=False), zlib.crc32(header))


def _encode_blocks(
    coder, shard_starts, id_type, block_tokens: int, schema, batches: BatchIterator
) -> BatchIterator:
    for batch in slice_batches(batches, "ids", block_tokens * id_type.itemsize):
        shards = batch["shard"].to_numpy()
        lengths = batch["n_tokens"].to_numpy()
        starts = shard_starts[shards] + batch["start"].to_numpy()
        # A task may read several files, so its documents are not necessarily contiguous.
        boundaries = (
            np.flatnonzero((np.diff(starts) != lengths[:-1]) | (np.diff(shards) != 0))
            + 1
        )
        for begin, end in pairwise([0, *boundaries, len(batch)]):
            ids = np.frombuffer(
                b"".join(to_utf8_bytes(batch["ids"][begin:end])), id_type
            )
            header = int(starts[begin]), batch["doc_id"][begin:end], lengths[begin:end]
            block = (
                *header,
                *coder().encode(ids),
                _checksum(*header, ids),
                int(shards[begin]),
            )
            yield pa.record_batch([[value] for value in block], schema=schema)


def _decode_blocks(coder, schema, batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for block in batch.to_struct_array():
            start = block["start"].as_py()
            doc_ids = block["doc_ids"].values
            lengths = block["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            try:
                ids = coder().decode(
                    block["states"].as_py(), block["payload"].as_py(), offsets[-1]
                )
            except ValueError as error:
                raise CorruptBlockError(f"block at token {start}: {error}") from error
            if _checksum(start, doc_ids, lengths, ids) != block["crc32"].as_py():
                raise CorruptBlockError(f"block at token {start}: wrong checksum")
            packed_ids = [
                ids[begin:end].tobytes() for begin, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                [doc_ids, start + offsets[:-1], lengths, packed_ids], schema=schema
            )
