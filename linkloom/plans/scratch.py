"""Intermediate results materialized in the cluster's shared checkpoint directory.

Results that are reused, or whose query plan would otherwise grow without bound, are written there.
Recovering from a lost executor then takes one re-read instead of recomputing the full lineage.
"""

import atexit
import re
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from linkloom.plans.sessions import to_child_session, to_parent_session
from linkloom.sources.folders import ManagedDirectory, child

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_lock = threading.Lock()
_run_dirs: dict[str, ManagedDirectory] = {}
_staged_entries: weakref.WeakKeyDictionary[DataFrame, tuple[ManagedDirectory, str]] = (
    weakref.WeakKeyDictionary()
)
_scope_entries: ContextVar[list[tuple[ManagedDirectory, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Required except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="linkloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _new_scratch_entry(
    spark: SparkSession, prefix: str
) -> tuple[ManagedDirectory, str]:
    with _lock:
        shared_dir = get_shared_dir(spark)
        if shared_dir not in _run_dirs:
            _run_dirs[shared_dir] = ManagedDirectory(
                spark, child(shared_dir, f"linkloom-{uuid.uuid4().hex}")
            )
        return _run_dirs[shared_dir], f"{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, valid until :func:`release_scratch` or process exit."""
    run_dir, name = _new_scratch_entry(spark, prefix)
    return child(run_dir.path, name)


def stage(
    rows: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, in session ``reader`` if given.

    Unlike a checkpoint, the table is compressed, supports column pruning and has accurate size
    statistics, which Spark uses to choose between a broadcast join and a shuffle join.
    """
    spark = reader or rows.sparkSession
    run_dir, name = _new_scratch_entry(spark, "table")
    to_child_session(rows).write.parquet(
        child(run_dir.path, name), compression=compression
    )
    staged_df = to_parent_session(
        spark.read.schema(rows.schema).parquet(child(run_dir.path, name))
    )
    _staged_entries[staged_df] = run_dir, name
    if (entries := _scope_entries.get()) is not None:
        entries.append((run_dir, name))
    return staged_df


def stage_with_metrics(
    rows: DataFrame, reader: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        stage(to_child_session(rows).observe(observation, *metric_cols), reader),
        observation.get,
    )


def stage_with_count(
    rows: DataFrame, reader: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Stage ``rows`` and compute the row count in the same pass."""
    staged_df, metrics = stage_with_metrics(rows, reader, n_rows=count(lit(1)))
    return staged_df, metrics["n_rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged in this context on exit. Required for long-running processes."""
    entries: list[tuple[ManagedDirectory, str]] = []
    token = _scope_entries.set(entries)
    try:
        yield
    finally:
        _scope_entries.reset(token)
        for run_dir, name in entries:
            run_dir.remove_entry(name)


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`stage`. Other DataFrames are ignored."""
    for table in tables:
        if table in _staged_entries:
            run_dir, name = _staged_entries.pop(table)
            run_dir.remove_entry(name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which preserves partitioning."""
    get_shared_dir(rows.sparkSession)
    return to_parent_session(to_child_session(rows).checkpoint())


@atexit.register
def release_scratch() -> None:
    """Delete this process's scratch tables, invalidating any DataFrames that read from them."""
    while _run_dirs:
        _, run_dir = _run_dirs.popitem()
        with suppress(Py4JError, OSError):
            run_dir.remove()
