"""Streaming jobs for follow and unfollow events, which may be late, duplicated or out of order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from linkloom.functions.utc import MICROS_PER_SECOND, micros_between, utc_hour
from linkloom.operators.changes import (
    ADD,
    REMOVE,
    to_edge_states,
    is_valid_change,
    latest_edge_states,
)
from linkloom.operators.graph import ENDPOINT_COLUMNS
from linkloom.plans.concurrent import meanwhile
from linkloom.plans.scratch import stage
from linkloom.plans.skew import tiled_join
from linkloom.sources import schemas
from linkloom.sources.folders import child
from linkloom.sources.intake import QUARANTINE_DIR
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.base import StreamJob

ONE_DAY = timedelta(hours=24)
MICROSECOND = timedelta(microseconds=1)
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


class ChangeStream(StreamJob):
    """Base class for change-feed jobs. Deduplicates by ``change_id`` using Spark's state store.

    Duplicates can arrive arbitrarily late, so there is no watermark: ids never expire and late
    rows are not dropped. State is kept on disk in RocksDB unless the session configures another
    state store provider.
    """

    schema = schemas.EDGE_CHANGES_SCHEMA
    default_settings = {
        STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def read(self, input_dir: str, options: dict) -> DataFrame:
        return super().read(input_dir, options).dropDuplicates(["change_id"])


class EdgeStateStream(ChangeStream):
    """Maintains the latest change and the change count of each changed edge in ``edges``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "src long, dst long, is_present boolean, change_id long, changed_at timestamp, "
            "n_changes long"
        )
        self.edges = VersionedTable(
            spark, child(folder, "edges"), schema, ENDPOINT_COLUMNS
        )
        self.quarantine = VersionedTable(
            spark, child(folder, QUARANTINE_DIR), self.schema
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        invalid = batch.filter(~is_valid_change())
        incoming = latest_edge_states(to_edge_states(batch))
        existing = self.edges.matching(incoming, before=version)
        with meanwhile(self.spark, lambda: self.quarantine.append(invalid, version)):
            self.edges.merge(
                latest_edge_states(existing.unionByName(incoming)), version
            )

    def result(self) -> DataFrame:
        return self.edges.read()


class FollowWindowStream(ChangeStream):
    """Maintains counts of adds and removes per account and event-time hour in ``hours``.

    Lateness is the delay between a change's ``changed_at`` and ``received_at``. An event-time
    watermark would depend on batch boundaries, and one fast clock would advance it past changes
    that have yet to arrive. Invalid and too-late changes are quarantined in ``set_aside``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = ONE_DAY
    ):
        super().__init__(spark, folder)
        self.max_delay = max_delay // MICROSECOND
        hours_schema = "hour_start timestamp, dst long, n_adds long, n_removes long"
        rejected_schema = f"{self.schema}, reason string"
        self.hours = VersionedTable(
            spark, child(folder, "hours"), hours_schema, ["hour_start", "dst"]
        )
        self.set_aside = VersionedTable(
            spark, child(folder, "set_aside"), rejected_schema
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        is_too_late = (
            micros_between(col("changed_at"), col("received_at")) > self.max_delay
        )
        rejection_reason = when(~is_valid_change(), "invalid").when(
            is_too_late, "too late"
        )
        validated = batch.withColumn("reason", rejection_reason)
        rejected = validated.filter("reason IS NOT NULL")
        counts = (
            validated.filter("reason IS NULL")
            .groupBy(utc_hour(col("changed_at")).alias("hour_start"), "dst")
            .agg(
                count_if(col("change_kind") == ADD).alias("n_adds"),
                count_if(col("change_kind") == REMOVE).alias("n_removes"),
            )
        )
        with meanwhile(self.spark, lambda: self.set_aside.append(rejected, version)):
            self.hours.add_counts(counts, version)

    def result(self) -> DataFrame:
        return self.hours.read()


class FollowBackStream(ChangeStream):
    """Appends every follow that is reciprocated within a time limit to ``matches``.

    The two events of a match can arrive in either order and arbitrarily late, so all follows are
    stored in ``adds``. A match is written by the batch containing whichever event arrives last.
    """

    def __init__(self, spark: SparkSession, folder: str, within: timedelta = ONE_DAY):
        super().__init__(spark, folder)
        self.within = within // MICROSECOND
        adds_schema = "change_id long, src long, dst long, changed_at timestamp"
        self.adds = VersionedTable(
            spark, child(folder, "adds"), adds_schema, bucket_by=ENDPOINT_COLUMNS
        )
        self.matches = VersionedTable(
            spark,
            child(folder, "matches"),
            "first_change_id long, reply_change_id long, src long, dst long, delay_seconds long",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        is_follow = (
            is_valid_change() & (col("change_kind") == ADD) & (col("src") != col("dst"))
        )
        new_adds = batch.filter(is_follow).select(self.adds.columns)
        reversed_edges = (
            new_adds.select("dst", "src").toDF(*ENDPOINT_COLUMNS).distinct()
        )
        existing_adds = self.adds.matching(reversed_edges, before=version)
        candidates = new_adds.withColumn("is_new", lit(True)).unionByName(
            existing_adds.withColumn("is_new", lit(False))
        )
        with meanwhile(self.spark, lambda: self.adds.append(new_adds, version)):
            self.matches.append(self._match(stage(candidates)), version)

    def _match(self, adds: DataFrame) -> DataFrame:
        """Self-join on account pair and time bin, to avoid cross-joining a hot pair's history."""
        time_bin = call_function("div", unix_micros("changed_at"), lit(self.within))

        def build_join_side(
            alias: str, endpoint_cols: list[str], bin_col: Column
        ) -> DataFrame:
            change = struct("change_id", "changed_at", "is_new")
            return adds.select(*endpoint_cols, bin_col, change).toDF(
                *ENDPOINT_COLUMNS, "slot", alias
            )

        follows = build_join_side(
            "first", ["src", "dst"], explode(array(time_bin, time_bin + 1))
        )
        follow_backs = build_join_side("reply", ["dst", "src"], time_bin)
        delay = micros_between(col("first.changed_at"), col("reply.changed_at"))
        return (
            tiled_join(follows, follow_backs, [*ENDPOINT_COLUMNS, "slot"])
            .filter(
                expr("first.is_new OR reply.is_new") & delay.between(1, self.within)
            )
            .select(
                col("first.change_id").alias("first_change_id"),
                col("reply.change_id").alias("reply_change_id"),
                *ENDPOINT_COLUMNS,
                call_function("div", delay, lit(MICROS_PER_SECOND)).alias(
                    "delay_seconds"
                ),
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read()
