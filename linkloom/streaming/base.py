"""Base class for streaming jobs, and a helper to backfill a job from a stored table."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from linkloom.plans.scratch import scratch_path, scratch_scope, stage_with_count
from linkloom.plans.sizing import overridden, choose_num_partitions, settings_lock
from linkloom.sources.folders import ManagedDirectory, child, list_dir


class StreamJob(ABC):
    """Streams files from an input directory and updates versioned tables under ``folder``.

    Spark's checkpoint assigns each file to exactly one micro-batch, whose id determines the table
    version it writes. A batch retried after a failure reads the same prior state and skips the
    writes it has already committed, which gives exactly-once semantics.
    """

    schema: str
    default_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, input_dir: str, options: dict) -> DataFrame:
        """Return the input stream, with any stateful transformations applied."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(input_dir)
        )

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply one non-empty micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all input processed so far."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query. Without an ``interval``, it stops after processing the available files.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot be changed
        after the first run.
        """
        settings = {
            key: self.spark.conf.get(key, v) for key, v in self.default_settings.items()
        }
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        # By default, Spark would ignore new files whose timestamp is more than a week old.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if files_per_batch is not None:
            options["maxFilesPerTrigger"] = files_per_batch
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self.read(input_dir, options).writeStream.trigger(**trigger)
        with settings_lock, overridden(self.spark, settings):
            checkpoint_dir = child(self.folder, "checkpoint")
            return writer.foreachBatch(self._run_batch).start(
                checkpointLocation=checkpoint_dir
            )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir, files_per_batch).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Stage the batch so that stateful operators run once, however often it is read.
            staged_batch, n_rows = stage_with_count(batch, reader=self.spark)
            if n_rows:
                # Version 0 is reserved for the initial load.
                self.apply(staged_batch, batch_id + 1)


def backfill(
    job: StreamJob, df: DataFrame, order_col: Column, n_chunks: int = 3
) -> DataFrame:
    """Backfill a job from a table, in chunks ordered by the numeric column ``order_col``.

    The stream restarts from its checkpoint for each chunk, as it would under a scheduler.
    """
    spark = job.spark
    quantiles = [(index + 1) / n_chunks for index in range(n_chunks)]
    n_rows, bounds = df.agg(
        count("*"), percentile_approx(order_col, quantiles, 100)
    ).first()
    chunk_col = sum(
        (when(order_col > bound, 1).otherwise(0) for bound in bounds or []), lit(0)
    )
    replay_dir = ManagedDirectory(spark, scratch_path(spark, "replay"))
    pending_dir = child(replay_dir.path, "pending")
    input_dir = child(replay_dir.path, "inbox")
    df.withColumn("delivery", chunk_col).write.partitionBy("delivery").parquet(
        pending_dir
    )
    partition_dirs = list_dir(spark, pending_dir)
    for chunk_id in range(n_chunks + 1):
        if f"delivery={chunk_id}" in partition_dirs:
            replay_dir.move(f"pending/delivery={chunk_id}", f"inbox/{chunk_id}")
            job.start(
                input_dir, state_partitions=choose_num_partitions(spark, n_rows)
            ).awaitTermination()
    return job.result()
