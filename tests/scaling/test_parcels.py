"""Tests that array serialization is lossless and encodes integers compactly."""

import numpy as np
import pyarrow as pa
import pytest

from linkloom.functions.parcels import serialize_arrays, unpack
from linkloom.operators import vertex_kernels


@pytest.mark.parametrize("kind", [np.uint8, np.int16, np.uint32, np.int64, np.uint64])
def test_integer_round_trip(kind):
    low, high = np.iinfo(kind).min, np.iinfo(kind).max
    for values in (
        [],
        [7],
        [low, high],
        [high, low, 5],
        [low, *range(1, 100), high, low],
    ):
        array = np.array(values, kind)
        column = pa.array([0, None, *values], np.dtype(kind).name)
        decoded_array, decoded_table = unpack(
            serialize_arrays((array, pa.table({"n": column[1:]})))
        )
        assert decoded_array.dtype == kind and decoded_array.tolist() == values
        assert decoded_table.equals(pa.table({"n": column[1:]}))


def test_sorted_ids_compress_to_about_one_byte_each():
    ids = 10**12 + np.cumsum(np.random.default_rng(0).integers(1, 200, 100_000))
    assert len(serialize_arrays(pa.array(ids))) < 1.2 * len(ids)


def test_rows_split_across_chunks_are_routed_to_their_block(monkeypatch):
    monkeypatch.setattr(vertex_kernels, "DEALT_BYTES", 300)
    rows = pa.table({"id": np.arange(100), "block": np.arange(100, dtype=np.int32) % 3})
    chunks = pa.Table.from_batches(vertex_kernels.deal(iter(rows.to_batches(10))))
    assert chunks.num_rows > 3
    for block in range(3):
        block_rows = vertex_kernels.unpack_rows(
            chunks.filter(chunks["block"].to_numpy() == block)
        )
        assert block_rows.to_pydict() == {"id": list(range(block, 100, 3))}
