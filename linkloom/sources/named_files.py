"""PyArrow I/O for files with names that Spark's writers cannot set or its readers skip."""

import re
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkloom.sources.folders import qualify_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUALIFIED_PATH = re.compile(r"([^:/]+):(?://([^/]*))?(/.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3"}


def write_named_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each ``(name, text)`` row to a file in ``output_dir`` and return the file count.

    Files are written on the executors. An ``output_dir`` without a scheme resolves to the
    session's default file system, which ``pyarrow.fs`` must be able to open on every executor.
    Writes are idempotent so that tasks can be retried: an existing file with identical content
    is skipped, and one with different content is an error.
    """
    location = qualify_path(files_df.sparkSession, output_dir)
    written_df = files_df.select("name", "text").mapInArrow(
        partial(_write, location), "name string"
    )
    return written_df.count()


def read_named_files(paths_df: DataFrame) -> DataFrame:
    """Read a column of fully qualified paths on the executors and return ``(path, text)``."""
    return paths_df.mapInArrow(_read_file_batches, "path string, text string")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, uri_path = QUALIFIED_PATH.fullmatch(path).groups("")
    scheme = ARROW_SCHEMES.get(scheme, scheme)
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return file_system, root.rstrip("/") + uri_path


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            file_system, fs_path = _resolve_filesystem(path)
            with file_system.open_input_stream(fs_path, compression=None) as stream:
                text = stream.read().decode(errors="replace")
            yield pa.record_batch([[path], [text]], ["path", "text"])


def _write(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(location)
    for batch in batches:
        for name, text in zip(batch["name"].to_pylist(), batch["text"].to_pylist()):
            path, content = f"{root}/{name}", text.encode()
            if file_system.get_file_info(path).is_file:
                with file_system.open_input_stream(path, compression=None) as existing:
                    if existing.read() != content:
                        raise FileExistsError(f"{path} exists with other content")
                continue
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            file_system.create_dir(dirname(path))
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content)
            file_system.move(temp_path, path)
        yield batch.select(["name"])
