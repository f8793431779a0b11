"""Run independent Spark actions concurrently, so a small write does not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[Future]:
    """Run ``action`` in a background thread; on exit, wait for it and propagate any failure."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield future
        future.result()
