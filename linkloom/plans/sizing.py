"""Tunable thresholds, size estimates and partition counts."""

import math
import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 40_000
SMALL_SCAN_BYTES = 512 << 10

# Spark configuration is session-wide, so threads must hold this lock while overriding it.
settings_lock = threading.RLock()


@dataclass(frozen=True)
class Threshold:
    """A session config that tunes partitioning without changing the results of exact operators."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


HOT_KEY_ROWS = Threshold("spark.linkloom.hotKeyRows", 100_000)
EDGES_PER_TASK = Threshold("spark.linkloom.edgesPerTask", 5_000_000)
MERGE_EDGES_PER_TASK = Threshold("spark.linkloom.mergeEdgesPerTask", 500_000)
BLOCK_EDGES = Threshold("spark.linkloom.blockEdges", 4_000_000)
VERTEX_GROUPING_EDGE_THRESHOLD = Threshold(
    "spark.linkloom.groupVerticesAboveEdges", 1_000_000
)
ENCODE_IDS_BYTES = Threshold("spark.linkloom.encodeIdsAboveBytes", 16 << 20)
PAIR_TILE_ROWS = Threshold("spark.linkloom.pairTileRows", 512)
BUCKET_BYTES = Threshold("spark.linkloom.bucketBytes", 64 << 20)
BLOCK_DOCUMENTS = Threshold("spark.linkloom.blockDocuments", 12_000)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    try:
        return int(stats.sizeInBytes())
    except ValueError:
        # Each join multiplies the estimate, so hundreds of joins exceed Python's int digit limit.
        return sys.maxsize


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return 0 <= threshold and estimate_size_bytes(df) <= threshold


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that bounds per-task memory, in full task waves for large inputs."""
    n_cores = spark.sparkContext.defaultParallelism
    if n_rows < n_cores * MIN_ROWS_PER_TASK:
        return max(2, math.ceil(n_rows / MIN_ROWS_PER_TASK))
    return n_cores * math.ceil(n_rows / (n_cores * EDGES_PER_TASK.of(spark)))


def repartition_small_scan(
    df: DataFrame, key: str, bytes_per_core: int = 32 << 20
) -> DataFrame:
    """Repartition a scan below ``bytes_per_core`` across all cores before an expensive step."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if SMALL_SCAN_BYTES < estimate_size_bytes(df) < n_cores * bytes_per_core:
        return df.repartition(n_cores, key)
    return df


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
