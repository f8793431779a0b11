"""SentencePiece encoding and decoding, with long documents encoded across multiple tasks.

A text longer than one chunk is split at fixed byte offsets, regardless of token boundaries. The
chunks are distributed across the cluster and reduced to small transfer matrices. A max-plus scan
over the matrices determines the piece at each chunk boundary, and each chunk is then backtraced
independently. A single-chunk text has one state at each end, so it needs no scan or shuffle.
See :mod:`linkloom.llm.lattice`.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from linkloom.llm.batches import (
    BatchIterator,
    with_arrow_columns,
    ddl_to_arrow_schema,
    broadcast_cached_model,
    slice_batches,
    to_utf8_bytes,
)
from linkloom.llm.documents import text_or_empty
from linkloom.llm.lattice import (
    FRAME,
    SPACE_MARK,
    LatticeChunk,
    PieceModel,
    find_boundary_states,
)
from linkloom.plans.scratch import stage_with_count

CHUNK_BYTES = 32 << 10
TASK_BYTES = 16 << 20
IDS_SCHEMA = "ids array<int>"
MATRICES_SCHEMA = "row long, chunk int, n_entries int, weights binary"
STATES_SCHEMA = "row long, chunk int, first_state int, last_state int"

ModelLoader = Callable[[], PieceModel]


def encode_pieces(
    docs: DataFrame, model_file: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``(doc_id, digest, ids)`` per row, where ``ids`` is the encoding of the full text.

    ``digest`` is the ``xxhash64`` of the text. The model must be lossless, such as one with byte
    fallback and no normalization. A null or empty text yields no token ids. Rows are encoded
    independently, regardless of ``doc_id``, and other columns are ignored.
    """
    model, short_docs, long_encoded = _split_and_scan(docs, model_file, chunk_bytes)
    short_encoded = with_arrow_columns(
        short_docs,
        partial(_encode_batch, model),
        IDS_SCHEMA,
        reads=["data"],
        drop=["data"],
    )
    return short_encoded.union(long_encoded)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, which is null for a null array.

    A null id is decoded as the unknown piece. An out-of-vocabulary id fails the task.
    """
    model = broadcast_cached_model(
        encoded.sparkSession, PieceModel, Path(model_file).read_bytes()
    )
    return with_arrow_columns(
        encoded, partial(_decode_batch, model), "text string", reads=["ids"]
    )


def encode_and_verify(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode each document, returning ``(doc_id, n_tokens, round_trip, ids)``.

    ``round_trip`` is true if the ids decode to the original text. This holds unless the text
    contains U+2581, which SentencePiece treats as a space.
    """
    model, short_docs, long_encoded = _split_and_scan(docs, model_file, CHUNK_BYTES)

    # Use one Python step: two chained steps would each need a worker and a model copy per task.
    def encode_and_decode(stretches: pa.Array) -> tuple:
        (ids,) = _encode_batch(model, stretches)
        return ids, *_decode_batch(model, ids)

    short_decoded = with_arrow_columns(
        short_docs,
        encode_and_decode,
        f"{IDS_SCHEMA}, text string",
        reads=["data"],
        drop=["data"],
    )
    return short_decoded.union(decode_pieces(long_encoded, model_file)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        (xxhash64("text") == col("digest")).alias("round_trip"),
        "ids",
    )


def _split_and_scan(docs: DataFrame, model_file: str, chunk_bytes: int) -> tuple:
    """Return the model loader, single-chunk texts as model input bytes, and encoded long texts."""
    proto = Path(model_file).read_bytes()
    margin = PieceModel(proto).longest
    model = broadcast_cached_model(docs.sparkSession, PieceModel, proto)
    normalized = replace(make_valid_utf8(text_or_empty()), lit(SPACE_MARK), lit(" "))
    data = when(octet_length("text") > 0, concat(lit(" "), normalized)).cast("binary")
    columns = ["doc_id", xxhash64(text_or_empty()).alias("digest"), data.alias("data")]
    is_long = octet_length(text_or_empty()) > chunk_bytes
    long_encoded = _scan(
        docs.filter(is_long).select(columns), model, chunk_bytes, margin
    )
    return model, docs.filter(~is_long).select(columns), long_encoded


def _scan(
    long_docs: DataFrame, model: ModelLoader, chunk_bytes: int, margin: int
) -> DataFrame:
    """Encode multi-chunk documents as ``(doc_id, digest, ids)``.

    Computes a transfer matrix per chunk, scans each document's matrices for the boundary states,
    then backtraces each chunk.
    """
    chunks, n_chunks = stage_with_count(
        _split_into_chunks(long_docs, chunk_bytes, margin)
    )
    parallelism = long_docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1, min(n_chunks, parallelism), n_chunks * chunk_bytes // TASK_BYTES
    )
    chunks = chunks.repartition(n_partitions, "row", "chunk")
    matrix_schema = ddl_to_arrow_schema(MATRICES_SCHEMA)
    state_schema = ddl_to_arrow_schema(STATES_SCHEMA)

    def compute_transfer_matrices(batches: BatchIterator) -> BatchIterator:
        for batch in slice_batches(batches, "data"):
            lattices = _build_lattices(
                model, batch["data"], batch["left"], batch["right"]
            )
            batch_matrices = [lattice.transfer_matrix() for lattice in lattices]
            serialized = list(map(len, batch_matrices)), [
                matrix.tobytes() for matrix in batch_matrices
            ]
            yield pa.record_batch(
                [batch["row"], batch["chunk"], *serialized], schema=matrix_schema
            )

    def compute_boundary_states(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        serialized = zip(rows["weights"].to_pylist(), rows["n_entries"].to_pylist())
        states = find_boundary_states(
            [np.frombuffer(weights).reshape(n, -1) for weights, n in serialized]
        )
        return pa.table(
            [rows["row"], rows["chunk"], states[:-1], states[1:]], schema=state_schema
        )

    def backtrace_chunks(data, left, right, first_states, last_states) -> tuple:
        state_pairs = zip(first_states.to_pylist(), last_states.to_pylist())
        lattices = _build_lattices(model, data, left, right)
        return (
            [lattice.backtrace(*pair) for lattice, pair in zip(lattices, state_pairs)],
        )

    matrices = chunks.mapInArrow(compute_transfer_matrices, MATRICES_SCHEMA)
    states = matrices.groupBy("row").applyInArrow(
        compute_boundary_states, STATES_SCHEMA
    )
    input_cols = ["data", "left", "right", "first_state", "last_state"]
    encoded_chunks = with_arrow_columns(
        chunks.join(states, ["row", "chunk"]),
        backtrace_chunks,
        IDS_SCHEMA,
        input_cols,
        drop=input_cols,
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
    encoded_docs = encoded_chunks.groupBy("row", "doc_id", "digest").agg(
        flatten(sorted_chunks["ids"]).alias("ids")
    )
    return encoded_docs.drop("row")


def _split_into_chunks(
    long_docs: DataFrame, chunk_bytes: int, margin: int
) -> DataFrame:
    """Return one row per chunk: its ``data`` with margins, and its boundary offsets in ``data``."""
    chunk_start = col("chunk") * chunk_bytes
    left = least(chunk_start, lit(margin))
    last_chunk = floor((length("data") - 2) / chunk_bytes).cast("int")
    return (
        long_docs.withColumn("row", monotonically_increasing_id())
        .withColumn("data", concat(lit(FRAME), "data", lit(FRAME)))
        .withColumn("chunk", explode(sequence(lit(0), last_chunk)))
        .withColumn(
            "data",
            substring("data", chunk_start - left + 1, left + chunk_bytes + margin),
        )
        .withColumns(
            {"left": left, "right": least(left + chunk_bytes, length("data") - 1)}
        )
    )


def _build_lattices(model: ModelLoader, *columns: pa.Array) -> Iterator[LatticeChunk]:
    return (
        LatticeChunk(model(), *row)
        for row in zip(*(column.to_pylist() for column in columns))
    )


def _encode_batch(model: ModelLoader, stretches: pa.Array) -> tuple:
    ids, offsets = model().encode_closed(to_utf8_bytes(stretches))
    return (pa.ListArray.from_arrays(offsets.astype(np.int32), ids),)


def _decode_batch(model: ModelLoader, lists: pa.ListArray) -> tuple:
    """Decode lists of ids by concatenating the bytes of their pieces.

    Control ids and invalid bytes, which encoding never produces, fall back to the slower
    SentencePiece decoder.
    """
    processor = model().library
    surfaces = model().surfaces
    ids = lists.flatten().fill_null(processor.unk_id())
    offsets = np.append(0, pc.list_value_length(lists).fill_null(0).to_numpy().cumsum())
    pieces = pa.LargeListArray.from_arrays(offsets, surfaces.take(ids))
    joined = pc.binary_join(pieces, pa.scalar(b"", surfaces.type)).to_pylist()
    texts = []
    for data, start, stop in zip(joined, offsets, offsets[1:]):
        use_fast_path = data and not processor.is_byte(ids[start].as_py())
        text = (
            data.removeprefix(b" ").decode(errors="replace") if use_fast_path else None
        )
        if text is None or "�" in text:
            text = processor.decode(ids[start:stop].to_pylist()) if stop > start else ""
        texts.append(text)
    return (pc.if_else(lists.is_valid(), pa.array(texts, pa.string()), None),)
