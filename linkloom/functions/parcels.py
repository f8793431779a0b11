"""Binary serialization of arrays for internal shuffles and scratch tables."""

import io
import pickle
import sys
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZE_BYTES = 8
# Integer arrays are delta-encoded if at most this fraction of the deltas is negative.
MAX_DESCENDING_FRACTION = 0.05


def serialize_arrays(arrays: Any) -> bytes:
    """Serialize and compress NumPy or Arrow arrays, or a container of them."""
    stream = io.BytesIO()
    _ArrayPickler(stream, pickle.HIGHEST_PROTOCOL).dump(arrays)
    pickled = stream.getbuffer()
    return len(pickled).to_bytes(SIZE_BYTES, "little") + pa.compress(
        pickled, "zstd", asbytes=True
    )


def unpack(payload: bytes) -> Any:
    """Decompress and deserialize the output of :func:`serialize_arrays`."""
    size = int.from_bytes(payload[:SIZE_BYTES], "little")
    pickled = pa.decompress(
        memoryview(payload)[SIZE_BYTES:], size, "zstd", asbytes=True
    )
    return _ArrayUnpickler(io.BytesIO(pickled)).load()


class _ArrayPickler(pickle.Pickler):
    """Pickler that byte-shuffles integer arrays, which greatly improves compression."""

    def persistent_id(self, value: Any) -> tuple | None:
        null_mask = None
        if isinstance(value, pa.IntegerArray):
            value, null_mask = value.fill_null(0).to_numpy(), value.is_null()
        if (
            not isinstance(value, np.ndarray)
            or value.ndim != 1
            or value.dtype.kind not in "iu"
        ):
            return None
        use_deltas = bool(
            np.count_nonzero(value[1:] < value[:-1])
            <= MAX_DESCENDING_FRACTION * len(value)
        )
        encoded = np.concatenate(
            [value[:1], np.diff(value) if use_deltas else value[1:]]
        )
        return (
            encoded.view(np.uint8).reshape(-1, encoded.itemsize).T.copy(),
            encoded.dtype,
            use_deltas,
            null_mask,
        )


class _ArrayUnpickler(pickle.Unpickler):
    def persistent_load(self, pid: tuple) -> np.ndarray | pa.Array:
        byte_planes, dtype, use_deltas, null_mask = pid
        values = np.stack(list(byte_planes), axis=1).reshape(-1).view(dtype)
        if use_deltas:
            values = np.cumsum(values, dtype=dtype)
        return (
            values
            if null_mask is None
            else pa.array(values, mask=np.asarray(null_mask))
        )
