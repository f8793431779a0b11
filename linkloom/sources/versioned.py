"""Versioned, keyed Parquet tables with atomic commits and no table-format dependency.

Each commit is a new directory, ``<version>-<kind>-<attempt>``, that becomes visible only once it
contains a success marker. A failed write leaves the previous version readable, commits are
idempotent per version, and no commit is ever overwritten or deleted.

The cost of a batch is roughly proportional to its size. A merge writes only the changed rows.
Large commits are partitioned into hash buckets, so a lookup reads only the buckets containing its
keys. To limit read amplification, recent commits are periodically compacted into one, but an
older commit is rewritten only once the later commits add up to half its size.
"""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from linkloom.plans.ordering import latest_per_key
from linkloom.plans.sizing import BUCKET_BYTES, fits_broadcast
from linkloom.plans.skew import lookup
from linkloom.sources.folders import (
    ManagedDirectory,
    child,
    exists,
    list_dir,
    get_size_bytes,
)

SNAPSHOT = "snapshot"
APPEND = "append"
MERGE = "merge"
LAYOUT = r"(?:-from([0-9]+)-in([0-9]+))?"
COMMIT_NAME = re.compile(rf"([0-9]+)-({SNAPSHOT}|{APPEND}|{MERGE})-[0-9a-f]+{LAYOUT}")
SUCCESS_MARKER = "_SUCCESS"
WRITE_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
COMMITS_PER_SNAPSHOT = 16
# Up to this many buckets, each task writes one file per bucket, which avoids a shuffle.
FILES_PER_TASK = 64
# Buckets may exceed their target size by this factor before a commit is rebucketed.
BUCKET_SLACK = 4
DELETED, BUCKET = "_deleted", "bucket"


class Commit(NamedTuple):
    """A completed write covering all versions from ``first`` to ``version``."""

    version: int
    kind: str
    path: str
    first: int
    n_buckets: int


class VersionedTable:
    """A single-writer versioned table. Writes use the next version unless one is specified.

    Rows are looked up by the ``bucket_by`` columns, which default to the keys and must be
    functionally dependent on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)
        self._expected_bytes = 0
        self._types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
        }

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self._types)

    def _commits(self, before: int | None = None) -> list[Commit]:
        """List completed commits below ``before``, from the latest snapshot on, oldest first."""
        commits: list[Commit] = []
        for name in reversed(list_dir(self.spark, self.path)):
            match = COMMIT_NAME.fullmatch(name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            layout = int(match[3] or match[1]), int(match[4] or 1)
            commit = Commit(int(match[1]), match[2], child(self.path, name), *layout)
            if exists(self.spark, child(commit.path, SUCCESS_MARKER)):
                commits.insert(0, commit)
                before = commit.first
                if commit.kind == SNAPSHOT:
                    break
        return commits

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below ``before``, if given), or None."""
        commits = self._commits(before)
        return commits[-1].version if commits else None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table does not exist."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before version ``before`` was committed."""
        return self._combine(self._commits(before))

    def written_by(self, version: int) -> DataFrame:
        """Read the rows written by one commit, including earlier changes compacted into it."""
        return self._scan(
            [c for c in self._commits(version + 1) if c.version == version]
        )

    def history(self, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` plus stale ones, as a plain scan that allows pushdown."""
        return self._scan(self._commits(before))

    def _combine(
        self, commits: list[Commit], buckets: set[int] | None = None
    ) -> DataFrame:
        first_merge = next(
            (i for i, c in enumerate(commits) if c.kind == MERGE), len(commits)
        )
        base_df = self._scan(commits[:first_merge], buckets)
        changes = [
            self._scan([commit], buckets, deletes=True)
            for commit in commits[first_merge:]
        ]
        if not changes:
            return base_df
        if fits_broadcast(reduce(DataFrame.union, changes).select(self.keys)):
            return self._apply(base_df, self._net_changes(changes))
        # Use a window: a join would also shuffle the base rows, and would read the changes twice.
        flagged_base_df = base_df.withColumn(DELETED, lit(None).cast("boolean"))
        return self._surviving(_union_with_order([flagged_base_df, *changes]))

    def _surviving(self, versioned_df: DataFrame) -> DataFrame:
        """Drop superseded and deleted rows. Null-key rows with ``_order`` 0 are retained."""
        max_order = F.max("_order").over(Window.partitionBy(self.keys))
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        is_current = f"(_order = _last OR (_order = 0 AND ({has_null_key}))) AND {DELETED} IS NULL"
        return (
            versioned_df.withColumn("_last", max_order)
            .filter(is_current)
            .select(self.columns)
        )

    def _bucket(self, n_buckets: int) -> Column:
        bucket_cols = [col(name).cast(self._types[name]) for name in self.bucket_by]
        return pmod(xxhash64(*bucket_cols), lit(n_buckets))

    def _near(self, keys_df: DataFrame, before: int | None) -> DataFrame:
        """Read with bucket pruning; exact only for the ``bucket_by`` values in ``keys_df``."""
        commits = self._commits(before)
        return self._combine(commits, self._buckets_of(keys_df, commits))

    def _buckets_of(self, df: DataFrame, commits: list[Commit]) -> set[int] | None:
        max_buckets = max((commit.n_buckets for commit in commits), default=1)
        if max_buckets == 1:
            return None
        return {
            bucket
            for (bucket,) in df.select(self._bucket(max_buckets)).distinct().collect()
        }

    def _folders(self, commit: Commit, buckets: set[int] | None) -> list[str]:
        # Bucket counts are powers of two, so each finer bucket maps to exactly one coarser bucket.
        commit_buckets = {bucket % commit.n_buckets for bucket in buckets or ()}
        if buckets is None or len(commit_buckets) == commit.n_buckets:
            return [commit.path]
        paths = (
            child(commit.path, f"{BUCKET}={bucket}")
            for bucket in sorted(commit_buckets)
        )
        return [path for path in paths if exists(self.spark, path)]

    def _scan(
        self,
        commits: list[Commit],
        buckets: set[int] | None = None,
        deletes: bool = False,
    ) -> DataFrame:
        schema = f"{self.schema}, {DELETED} boolean" if deletes else self.schema
        paths = [path for commit in commits for path in self._folders(commit, buckets)]
        if not paths:
            nulls = [
                lit(None).cast(f.dataType).alias(f.name)
                for f in StructType.fromDDL(schema)
            ]
            return self.spark.range(1).select(nulls).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _net_changes(self, changes: list[DataFrame]) -> DataFrame:
        """Return the latest change per key from change batches ordered oldest first."""
        if len(changes) == 1:
            return changes[0]
        return latest_per_key(_union_with_order(changes), self.keys, ["_order"]).drop(
            "_order"
        )

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base_df.join(changes, self.keys, "left_anti")
        return self._conform(unchanged).union(
            self._conform(changes.filter(f"{DELETED} IS NULL"))
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self._types.items()]
        )

    def _commit(self, kind: str, df: DataFrame, version: int | None) -> None:
        expected_bytes, self._expected_bytes = self._expected_bytes, 0
        commits = self._commits()
        next_version = commits[-1].version + 1 if commits else 0
        version = next_version if version is None else version
        if 0 < version < next_version - 1:
            # Only the initial load or the latest write is ever retried. This is new data with a
            # stale version number, e.g. from a stream that has lost its checkpoint.
            raise ValueError(f"{self.path} is past version {version}")
        if version < next_version:
            return
        first_version = version
        if kind != SNAPSHOT and len(commits) >= COMMITS_PER_SNAPSHOT:
            to_compact = self._worth_folding(commits)
            first_version = to_compact[0].first
            if to_compact == commits:
                df = (
                    self._apply(self.read(), df)
                    if kind == MERGE
                    else self.read().union(df)
                )
                kind = SNAPSHOT
            else:
                kind, df = self._fold(to_compact, kind, df)
        if kind == MERGE and not commits:
            kind = SNAPSHOT
            df = df.filter(f"{DELETED} IS NULL").drop(DELETED)
        self._write(
            df,
            f"{version:012d}-{kind}-{uuid.uuid4().hex}-from{first_version}",
            expected_bytes,
        )

    def _worth_folding(self, commits: list[Commit]) -> list[Commit]:
        """Select the commits to compact.

        Compaction starts at the first commit that is small, either in absolute terms or relative
        to the commits after it.
        """
        sizes = [get_size_bytes(self.spark, commit.path) for commit in commits]
        for index, size in enumerate(sizes):
            if size <= max(2 * sum(sizes[index + 1 :]), BUCKET_BYTES.of(self.spark)):
                return commits[index:]
        return commits[-1:]

    def _fold(
        self, commits: list[Commit], kind: str, df: DataFrame
    ) -> tuple[str, DataFrame]:
        """Compact ``commits`` and a new write into one commit, returning its kind and rows."""
        if kind == APPEND and all(commit.kind == APPEND for commit in commits):
            return APPEND, self._scan(commits).union(df)
        if kind == APPEND:
            df = df.withColumn(DELETED, lit(None).cast("boolean"))
        return MERGE, self._net_changes(
            [*(self._scan([c], deletes=True) for c in commits), df]
        )

    def _n_buckets(self, n_bytes: int) -> int:
        return (
            1 << (n_bytes // BUCKET_BYTES.of(self.spark)).bit_length()
            if self.bucket_by
            else 1
        )

    def _writer(self, df: DataFrame, n_buckets: int) -> DataFrameWriter:
        if n_buckets == 1:
            return df.write.option("compression", "zstd")
        df = df.withColumn(BUCKET, self._bucket(n_buckets))
        if n_buckets > FILES_PER_TASK:
            df = df.hint("rebalance", BUCKET)
        return df.write.option("compression", "zstd").partitionBy(BUCKET)

    def _write(self, df: DataFrame, name: str, expected_bytes: int) -> None:
        """Stage and commit ``df``, rebucketing it first if it is much larger than expected."""
        expected_buckets = self._n_buckets(expected_bytes)
        staging = ManagedDirectory(
            self.spark, child(self.path, f"{name}-in{expected_buckets}")
        )
        writer = self._writer(df, expected_buckets).option(WRITE_MARKER, "false")
        writer.parquet(staging.path, mode="append")
        n_buckets = self._n_buckets(get_size_bytes(self.spark, staging.path))
        if n_buckets <= (
            1 if expected_buckets == 1 else BUCKET_SLACK * expected_buckets
        ):
            staging.touch(SUCCESS_MARKER)
            return
        staged = self.spark.read.schema(df.schema).parquet(
            staging.path, recursiveFileLookup=True
        )
        commit_path = child(self.path, f"{name}-in{n_buckets}")
        self._writer(staged, n_buckets).option(WRITE_MARKER, "true").parquet(
            commit_path
        )
        staging.remove()

    def bytes_of(self, version: int) -> int:
        """Return the size in bytes of the commit for ``version``."""
        commits = [c for c in self._commits(version + 1) if c.version == version]
        return sum(get_size_bytes(self.spark, commit.path) for commit in commits)

    def publish(
        self, df: DataFrame, version: int | None = None, expected_bytes: int = 0
    ) -> None:
        """Overwrite the table. A rough ``expected_bytes`` avoids rebucketing a large write."""
        self._expected_bytes = expected_bytes
        self._commit(SNAPSHOT, self._conform(df), version)

    def append(
        self, df: DataFrame, version: int | None = None, expected_bytes: int = 0
    ) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._expected_bytes = expected_bytes
        self._commit(APPEND, self._conform(df), version)

    def merge(
        self,
        upserts: DataFrame,
        version: int | None = None,
        deletes: DataFrame | None = None,
        expected_bytes: int = 0,
    ) -> None:
        """Apply ``upserts`` and ``deletes``. Keys must be unique across both inputs."""
        changes = self._conform(upserts).withColumn(DELETED, lit(None).cast("boolean"))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias(DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._expected_bytes = expected_bytes
        self._commit(MERGE, changes, version)

    def matching(
        self, keys_df: DataFrame, before: int | None = None, crowded: bool = True
    ) -> DataFrame:
        """Look up stored rows by the ``bucket_by`` values in ``keys_df``, which must be distinct.

        Pass ``crowded=False`` if the values are known not to be skewed, to skip the hot-key scan.
        """
        if self.bucket_by == self.keys:
            return self._near(keys_df, before).join(keys_df, self.keys, "left_semi")
        # Filter first, so that only matching rows are compared with their later versions.
        commits = self._commits(before)
        buckets = self._buckets_of(keys_df, commits)
        scans = [
            self._scan(commits[i : i + 1], buckets, deletes=True)
            for i in range(max(len(commits), 1))
        ]
        # Spark would repeat a semi join for every commit. An inner join runs once over the union.
        join = lookup if crowded else DataFrame.join
        matched = join(
            _union_with_order(scans),
            keys_df.select(self.bucket_by),
            self.bucket_by,
            "inner",
        )
        if any(commit.kind == MERGE for commit in commits):
            return self._surviving(matched)
        return matched.select(self.columns)

    def add_counts(self, counts: DataFrame, version: int) -> None:
        """Add ``counts`` to the stored totals, summing every non-key column."""
        sums = [
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        ]
        combined = self.matching(counts, before=version).unionByName(counts)
        self.merge(combined.groupBy(self.keys).agg(*sums), version)

    def newer(
        self, df: DataFrame, order_by: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the rows that have a new key or are later by ``order_by`` than the stored row.

        ``df`` must have one row per key.
        """
        stored = self._near(df, before).select(
            *self.keys, struct(*order_by).alias("_stored")
        )
        is_newer = col("_stored").isNull() | (struct(*order_by) > col("_stored"))
        return df.join(stored, self.keys, "left").filter(is_newer).drop("_stored")


def _union_with_order(dfs: list[DataFrame]) -> DataFrame:
    """Union ``dfs``, given oldest first, adding each DataFrame's index as ``_order``."""
    indexed_dfs = [df.withColumn("_order", lit(order)) for order, df in enumerate(dfs)]
    return reduce(DataFrame.union, indexed_dfs)
