"""Utilities for processing documents in Python tasks as size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's intermediate arrays can be tens of times larger than its input text.
SLICE_BYTES = 2 << 20

BatchIterator = Iterator[pa.RecordBatch]
T = TypeVar("T")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_utf8_bytes(strings: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each string, with empty bytes for nulls."""
    return [text or b"" for text in strings.cast(pa.large_binary()).to_pylist()]


def slice_batches(
    batches: BatchIterator, column: str = "text", max_size: int = SLICE_BYTES
) -> BatchIterator:
    """Split batches into slices of up to ``max_size`` bytes or elements of a column, plus one row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_size, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def with_arrow_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence],
    added_ddl: str,
    reads: Sequence[str] = ("text",),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``added_ddl`` by applying ``compute_fn`` to slices of the ``reads`` columns.

    Other columns pass through unless they are listed in ``drop`` or share a name with a new column.
    """
    added_schema = StructType.fromDDL(added_ddl)
    excluded_names = {name.lower() for name in (*added_schema.names, *drop)}
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in reads]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in excluded_names
    ]
    # Use positional names so Spark does not have to resolve dotted or duplicate column names.
    positional_df = df.toDF(*[f"_{i}" for i in range(len(names))])
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *added_schema]
    )
    arrow_types = to_arrow_schema(added_schema).types

    def process_batches(batches: BatchIterator) -> BatchIterator:
        for batch in slice_batches(batches, f"_{input_indices[0]}"):
            outputs = compute_fn(*(batch[i] for i in input_indices))
            columns = [
                _to_arrow_array(values, dtype)
                for values, dtype in zip(outputs, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[i] for i in passthrough_indices), *columns], schema.names
            )

    result = positional_df.mapInArrow(process_batches, schema)
    return result.toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def broadcast_cached_model(
    spark: SparkSession, load_fn: Callable[..., T], *model_args: object
) -> Callable[[], T]:
    """Broadcast a model of bounded size and return a getter that loads it once per Python worker.

    The loaded object lives as long as the worker's copy of the broadcast, so anything it caches is
    reused across the tasks of a stage and freed afterwards.
    """
    model_broadcast = spark.sparkContext.broadcast({"model": model_args})

    def get_model() -> T:
        cache = model_broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = load_fn(*cache["model"])
        return cache["loaded"]

    return get_model
