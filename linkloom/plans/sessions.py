"""Child sessions for overriding Spark configuration without affecting other threads."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.sizing import overridden

# The (parent, child) sessions of the current context.
_active_sessions: ContextVar[tuple[SparkSession, SparkSession] | None] = ContextVar(
    "child", default=None
)
# Spark compiles generated code per session, so each thread caches its child session for reuse.
_session_cache = threading.local()


@contextmanager
def child_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Activate a clone of ``spark`` with ``settings`` applied, for :func:`to_child_session`."""
    parent, child = _active_sessions.get() or (spark, _get_child_session(spark))
    token = _active_sessions.set((parent, child))
    try:
        with overridden(child, settings):
            yield
    finally:
        _active_sessions.reset(token)


def to_child_session(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to the child session, if one is active."""
    return (
        _rebind_to_session(df, sessions[1])
        if (sessions := _active_sessions.get())
        else df
    )


def to_parent_session(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to the parent session, if a child session is active."""
    return (
        _rebind_to_session(df, sessions[0])
        if (sessions := _active_sessions.get())
        else df
    )


def _get_child_session(spark: SparkSession) -> SparkSession:
    cache_key = spark, spark._jsparkSession.conf().getAll().toString()
    if getattr(_session_cache, "state", None) != cache_key:
        _session_cache.child = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        _session_cache.state = cache_key
    return _session_cache.child


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    if df.sparkSession is spark:
        return df
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    plan = df._jdf.queryExecution().analyzed()
    return DataFrame(dataset_cls(spark._jsparkSession, plan, df._jdf.encoder()), spark)
