"""Remove boilerplate lines shared by many documents, such as menus and licence notices.

Distinct line hashes are counted once and packed into a sharded minimal perfect hash table, using
under 13 bytes per line. Documents then probe the shards; individual lines are never shuffled or
joined.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh3_128_digest

from linkloom.llm.batches import (
    BatchIterator,
    with_arrow_columns,
    broadcast_cached_model,
    slice_batches,
    to_utf8_bytes,
)
from linkloom.llm.documents import document_key
from linkloom.llm.perfect_hash import CountTable
from linkloom.llm.spans import lengths_to_offsets
from linkloom.plans.scratch import discard, stage, stage_with_count, stage_with_metrics

SHARDS = "shard long, arrays array<binary>"
CLEANED = "text string, n_lines long, n_dropped long"
KEYS_PER_SHARD = 1_000_000
FEWEST_SHARDS = 8
PROBES_PER_TASK = 1_000_000
BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class LineIndex:
    """Staged shards with the document frequency of each key in ``min_documents`` or more rows."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_documents: int


def build_line_index(
    docs: DataFrame, min_documents: int = 1, min_length: int = 1
) -> LineIndex:
    """Index the document frequency of every line key of at least ``min_length`` code points.

    Every row counts as a document. Keys in fewer than ``min_documents`` documents are not stored;
    they fail the fingerprint check, so lookups return 0.
    """
    counts = (
        _extract_distinct_keys(docs.select("text"), min_length)
        .groupBy("high", "low")
        .count()
        .filter(col("count") >= min_documents)
    )
    counts, n_keys = stage_with_count(counts)
    n_shards = max(FEWEST_SHARDS, n_keys // KEYS_PER_SHARD + 1)
    by_shard = counts.withColumn("shard", _shard_column(n_shards)).groupBy("shard")
    total_bytes = expr(
        "sum(aggregate(arrays, 0L, (total, array) -> total + length(array)))"
    )
    shards, metrics = stage_with_metrics(
        by_shard.applyInArrow(_build_shard, SHARDS), n_bytes=total_bytes
    )
    discard(counts)
    return LineIndex(shards, n_shards, metrics["n_bytes"] or 0, min_documents)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop from every ``text`` the lines whose key occurs in at least ``min_documents`` documents.

    Adds ``n_lines`` (the original line count) and ``n_dropped``, replacing any existing columns
    with those names. If ``index`` is omitted, it is built from ``docs``. An index of up to
    ``broadcast_bytes`` is broadcast; otherwise the line hashes are shuffled to the index shards.

    A null text counts as one empty line, blank lines are always kept, and a text that loses all its
    lines becomes empty. Every row counts as a document and is returned, regardless of ``doc_id``.
    """
    index = index or build_line_index(docs, min_documents)
    if index.min_documents > min_documents:
        raise ValueError(f"the index has no counts below {index.min_documents}")
    if index.n_bytes > broadcast_bytes:
        with_fingerprints = _probe_shards(docs, index, min_documents)
        return with_arrow_columns(
            with_fingerprints,
            _drop_lines_by_fingerprint,
            CLEANED,
            reads=("text", "n_dropped"),
        )
    serialized_shards = {
        shard: list(map(bytes, arrays)) for shard, arrays in index.shards.collect()
    }
    get_tables = broadcast_cached_model(
        docs.sparkSession, _load_tables, serialized_shards
    )
    n_shards = index.n_shards

    def is_common(keys: np.ndarray) -> np.ndarray:
        common_mask = np.zeros(len(keys), bool)
        shard_ids = keys[:, 0].view(np.int64) % n_shards
        for shard, table in get_tables().items():
            indices = np.flatnonzero(shard_ids == shard)
            common_mask[indices] = table.probe(keys[indices]) >= min_documents
        return common_mask

    return with_arrow_columns(docs, partial(_drop_lines, is_common), CLEANED)


def _shard_column(n_shards: int) -> Column:
    return pmod("high", lit(n_shards))


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _to_key_array(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


def _extract_distinct_keys(df: DataFrame, min_length: int) -> DataFrame:
    """Explode ``text`` into one row per distinct line key, hashed into ``high`` and ``low``."""

    def meets_min_length(key: bytes) -> bool:
        return (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        )

    def hash_lines(batches: BatchIterator) -> BatchIterator:
        for batch in slice_batches(batches):
            keys_per_row = [
                list(
                    filter(
                        meets_min_length,
                        set(map(bytes.strip, text.lower().split(b"\n"))),
                    )
                )
                for text in to_utf8_bytes(batch["text"])
            ]
            hash_halves = _hash_keys(
                [key for keys in keys_per_row for key in keys]
            ).view(np.int64)
            row_indices = np.repeat(
                np.arange(len(keys_per_row)), [len(keys) for keys in keys_per_row]
            )
            passthrough_columns = [
                batch[name].take(row_indices) for name in schema.names[:-2]
            ]
            yield pa.record_batch(
                [*passthrough_columns, *map(pa.array, hash_halves.T)], schema.names
            )

    null_long = lit(None).cast("long")
    schema = df.withColumns({"high": null_long, "low": null_long}).drop("text").schema
    return df.mapInArrow(hash_lines, schema)


def _build_shard(counts: pa.Table) -> pa.Table:
    table = CountTable.build(_to_key_array(counts), counts["count"].to_numpy())
    return pa.table({"shard": counts["shard"][:1], "arrays": [table.to_bytes()]})


def _load_tables(stored: dict[int, list[bytes]]) -> dict[int, CountTable]:
    return {shard: CountTable.from_bytes(arrays) for shard, arrays in stored.items()}


def _drop_lines(
    is_common: Callable[[np.ndarray], np.ndarray], texts: pa.Array
) -> tuple:
    lines_per_text = [text.split(b"\n") for text in to_utf8_bytes(texts)]
    keep_mask = ~is_common(
        _hash_keys([line.strip().lower() for lines in lines_per_text for line in lines])
    )
    offsets = lengths_to_offsets([len(lines) for lines in lines_per_text])
    cleaned_texts = [
        b"\n".join(compress(lines, keep_mask[start:stop]))
        for lines, (start, stop) in zip(lines_per_text, pairwise(offsets))
    ]
    return (
        cleaned_texts,
        np.diff(offsets),
        np.diff(lengths_to_offsets(~keep_mask)[offsets]),
    )


def _drop_lines_by_fingerprint(texts: pa.Array, fingerprints: pa.Array) -> tuple:
    common_fingerprints = fingerprints.flatten().to_numpy().view(np.uint64)
    return _drop_lines(lambda keys: np.isin(keys[:, 1], common_fingerprints), texts)


def _probe_shards(docs: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """Return ``docs`` with each row's common-line fingerprints stored temporarily in ``n_dropped``.

    Each shard is replicated once per ``PROBES_PER_TASK`` probes to avoid skew from very common lines.
    """

    def filter_common_probes(probes: pa.Table, shard: pa.Table) -> pa.Table:
        table = CountTable.from_bytes(shard["arrays"][0].as_py())
        common_mask = table.probe(_to_key_array(probes)) >= min_documents
        return probes.select(["document", "low"]).filter(common_mask)

    probes = _extract_distinct_keys(docs.select(document_key(), "text"), min_length=0)
    probes = stage(probes.withColumn("shard", _shard_column(index.n_shards)))
    replica_counts = probes.groupBy("shard").agg(
        ceil(count("*") / PROBES_PER_TASK).alias("n_copies")
    )
    replica_counts = stage(replica_counts.join(index.shards, "shard", "left_semi"))
    salt = pmod(xxhash64("document", "low"), "n_copies").alias("copy")
    all_salts = explode(expr("sequence(0L, n_copies - 1)")).alias("copy")
    salted_probes = probes.join(replica_counts, "shard").select(*probes.columns, salt)
    replicated_shards = index.shards.join(replica_counts, "shard").select(
        "shard", "arrays", all_salts
    )
    common_fingerprints = (
        salted_probes.groupBy("shard", "copy")
        .cogroup(replicated_shards.groupBy("shard", "copy"))
        .applyInArrow(filter_common_probes, probes.select("document", "low").schema)
        .groupBy(col("document").alias("n_lines"))
        .agg(collect_set("low").alias("n_dropped"))
    )
    # Reuse the two output column names, the only ones that cannot collide with the caller's columns.
    keyed_docs = docs.drop("n_dropped").withColumn("n_lines", document_key())
    return keyed_docs.join(common_fingerprints, "n_lines", "left")
