"""Salted joins for data with skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it measures input bytes rather than join fan-out. Graph joins usually hit one of these limitations,
so hot keys are detected by sampling and salted explicitly. Sampling only affects partitioning: an
undetected hot key is joined unsalted, with the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from linkloom.plans.scratch import discard, stage, stage_with_count
from linkloom.plans.sizing import (
    HOT_KEY_ROWS,
    PAIR_TILE_ROWS,
    fits_broadcast,
    choose_num_partitions,
)

# Maximum number of hot keys whose shard counts are broadcast. The rest use a shuffle join.
BROADCAST_KEYS = 200_000
# Many small shards balance evenly across partitions; a few large ones could share a partition.
SHARDS_PER_OVERFLOW = 8
SAMPLED_ROWS_AT_LIMIT = 64
SHARD = "_shard"
N_SHARDS = "_n_shards"
FINGERPRINT = "_fingerprint"
REPEATABLE_TYPES = (
    IntegralType,
    StringType,
    BinaryType,
    BooleanType,
    DateType,
    TimestampType,
)

Keys = str | Sequence[str]


def as_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def sample_fraction(threshold: int) -> float:
    """Return the sampling fraction needed to detect keys with more than ``threshold`` rows."""
    return min(1.0, SAMPLED_ROWS_AT_LIMIT / threshold)


def _deterministic_salt(rows: DataFrame) -> Column:
    """Hash each row's values with its input partition ID, which also spreads duplicate rows.

    Floats and arrays are excluded: a retried task may sum or collect in a different order,
    and must still send each row to the same partition.
    """
    stable_cols = [
        f.name for f in rows.schema if isinstance(f.dataType, REPEATABLE_TYPES)
    ]
    return xxhash64(spark_partition_id(), *stable_cols)


@dataclass(frozen=True)
class HotKeys:
    """Staged lookup tables that map each hot key's fingerprint to its shard count.

    ``hottest`` is small enough to broadcast, and ``others`` holds any remaining hot keys.
    """

    fingerprint: Column
    hottest: DataFrame | None = None
    others: DataFrame | None = None

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Keys,
        tile_rows: int | None = None,
        n_rows: int | None = None,
    ) -> "HotKeys":
        """Sample ``rows`` to detect keys above the hot-key threshold, or ``tile_rows`` if given.

        Sampling is skipped if the known row count ``n_rows`` is too small for any key to be hot.
        """
        threshold = tile_rows or HOT_KEY_ROWS.of(rows.sparkSession)
        typed_keys = [
            col(key).try_cast(rows.schema[key].dataType) for key in as_key_list(keys)
        ]
        fingerprint = xxhash64(*typed_keys)
        if n_rows is not None and n_rows <= threshold:
            return cls(fingerprint)
        fraction = sample_fraction(threshold)
        shard_factor = 1 if tile_rows else SHARDS_PER_OVERFLOW
        overflow_ratio = ceil(count("*") / (fraction * threshold))
        hot_keys_df, n_keys = stage_with_count(
            rows.select(fingerprint.alias(FINGERPRINT))
            .sample(fraction, seed=1)
            .groupBy(FINGERPRINT)
            .agg((shard_factor * overflow_ratio).cast("int").alias(N_SHARDS))
            .filter(col(N_SHARDS) > shard_factor)
        )
        if not n_keys:
            discard(hot_keys_df)
            return cls(fingerprint)
        if n_keys <= BROADCAST_KEYS:
            return cls(fingerprint, hot_keys_df)
        hottest_df = stage(
            hot_keys_df.orderBy(desc(N_SHARDS), FINGERPRINT).limit(BROADCAST_KEYS)
        )
        return cls(
            fingerprint,
            hottest_df,
            hot_keys_df.join(hottest_df, FINGERPRINT, "left_anti"),
        )

    def __bool__(self) -> bool:
        return self.hottest is not None

    @property
    def tables(self) -> list[DataFrame]:
        """The lookup tables that together contain all hot keys."""
        return [table for table in (self.hottest, self.others) if table is not None]

    def counted(self, rows: DataFrame) -> DataFrame:
        """Add an ``N_SHARDS`` column with the shard count of each row's key."""
        if not self:
            return rows.withColumn(N_SHARDS, lit(1))
        df = rows.withColumn(FINGERPRINT, self.fingerprint)
        df = df.join(broadcast(self.hottest), FINGERPRINT, "left")
        n_shards = col(N_SHARDS)
        if self.others is not None:
            # Salt rows already matched by the broadcast join so they do not skew this shuffle.
            join_key = when(n_shards.isNull(), col(FINGERPRINT)).otherwise(
                _deterministic_salt(rows)
            )
            others_df = self.others.toDF(FINGERPRINT, "_n_other")
            df = df.withColumn(FINGERPRINT, join_key).join(
                others_df, FINGERPRINT, "left"
            )
            n_shards = coalesce(n_shards, "_n_other")
        return df.withColumn(N_SHARDS, nvl(n_shards, lit(1))).drop(
            FINGERPRINT, "_n_other"
        )

    def part(self, rows: DataFrame, hot: bool) -> DataFrame:
        """Return the rows with hot keys if ``hot`` is true, otherwise the remaining rows."""
        return self.counted(rows).filter((col(N_SHARDS) > 1) == hot).drop(N_SHARDS)

    def split(
        self, rows: DataFrame, shard: str = SHARD, by: Column | None = None
    ) -> DataFrame:
        """Assign each row to one shard of its key, using ``by`` as the salt or else a row hash."""
        shard_id = pmod(_deterministic_salt(rows) if by is None else by, N_SHARDS).cast(
            "int"
        )
        return self.counted(rows).withColumn(shard, shard_id).drop(N_SHARDS)

    def replicate(self, rows: DataFrame, shard: str = SHARD) -> DataFrame:
        """Replicate each row to every shard of its key."""
        shard_ids = explode(sequence(lit(0), col(N_SHARDS) - 1))
        return self.counted(rows).withColumn(shard, shard_ids).drop(N_SHARDS)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup ``table`` with few rows per key, salting the hot keys.

    Salting is skipped if ``table`` is within the broadcast threshold. ``how`` must be inner, left,
    left_semi or left_anti. If ``rows`` is expensive to evaluate twice, pass a materialized table
    with the same key skew as ``like`` to sample it instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    keys = as_key_list(on)
    hot_keys = (
        None
        if fits_broadcast(table)
        else HotKeys.find(rows if like is None else like, keys)
    )
    if not hot_keys:
        return rows.join(table, keys, how)
    return (
        hot_keys.split(rows)
        .join(hot_keys.replicate(table), [*keys, SHARD], how)
        .drop(SHARD)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Keys, same_keys: bool = False
) -> DataFrame:
    """Run a skew-aware many-to-many inner join, for results that need every match.

    A key with a rows on the left and b on the right produces a * b matches. Hot keys are split
    into a grid of bounded tiles, and the partition count is based on output size, not input size.
    Set ``same_keys`` to skip one sampling pass when both sides derive from the same rows.
    """
    spark, keys = left.sparkSession, as_key_list(on)
    tile_rows = PAIR_TILE_ROWS.of(spark)
    left_hot_keys = HotKeys.find(left, keys, tile_rows)
    right_hot_keys = (
        left_hot_keys if same_keys else HotKeys.find(right, keys, tile_rows)
    )
    if not left_hot_keys and not right_hot_keys:
        return left.join(right.hint("merge"), keys)
    n_partitions = _num_tile_partitions(left_hot_keys, right_hot_keys, tile_rows**2)
    tile_keys = [*keys, "_tile_row", "_tile_column"]
    left = right_hot_keys.replicate(
        left_hot_keys.split(left, "_tile_row"), "_tile_column"
    )
    right = left_hot_keys.replicate(
        right_hot_keys.split(right, "_tile_column"), "_tile_row"
    )
    return (
        left.repartition(n_partitions, *tile_keys)
        .join(right.repartition(n_partitions, *tile_keys).hint("merge"), tile_keys)
        .drop("_tile_row", "_tile_column")
    )


def pairs_within_key(
    rows: DataFrame, key: str, member_col: str, crowded: bool = True
) -> DataFrame:
    """Return ``(key, src, dst)`` with ``src < dst`` for each pair of distinct members of a key.

    A hot key's members are hashed into shards, and each tile of the upper triangle pairs two
    shards. Pass ``crowded=False`` to skip hot-key detection if hot keys were already removed.
    """
    tile_rows = PAIR_TILE_ROWS.of(rows.sparkSession)
    hot_keys = HotKeys.find(rows, key, tile_rows) if crowded else None
    later_members = expr("slice(down, place + 2, size(down))")
    if hot_keys:
        own_shard = col("_own")
        other_shard = col("_other")
        tile_keys = [key, "_low", "_high"]
        tiles = (
            hot_keys.replicate(
                hot_keys.split(rows, "_own", by=xxhash64(member_col)), "_other"
            )
            .withColumns(
                {
                    "_low": least(own_shard, other_shard),
                    "_high": greatest(own_shard, other_shard),
                }
            )
            .repartition(
                _num_tile_partitions(hot_keys, hot_keys, tile_rows**2 // 2), *tile_keys
            )
            .groupBy(tile_keys)
            .agg(
                collect_set(when(own_shard <= other_shard, col(member_col))).alias(
                    "down"
                ),
                collect_set(when(own_shard > other_shard, col(member_col))).alias(
                    "across"
                ),
            )
        )
        candidates = when(col("_low") == col("_high"), later_members).otherwise(
            col("across")
        )
    else:
        tiles = (
            rows.groupBy(key)
            .agg(collect_set(member_col).alias("down"))
            .filter("size(down) > 1")
        )
        candidates = later_members
    return _explode_tile_pairs(tiles, key, candidates)


def pairs_across_groups(
    rows: DataFrame, key: str, member_col: str, group: Column
) -> DataFrame:
    """Like :func:`pairs_within_key` for non-hot keys, but skip pairs within the same ``group``.

    All rows for a member must have the same group.
    """
    tiles = (
        rows.groupBy(key, group)
        .agg(collect_set(member_col).alias("members"))
        .groupBy(key)
        .agg(collect_list("members").alias("groups"))
        .filter("size(groups) > 1")
        .select("*", posexplode("groups").alias("n_before", "down"))
        .selectExpr(
            key, "down", "flatten(slice(groups, n_before + 2, size(groups))) AS across"
        )
    )
    return _explode_tile_pairs(tiles, key, col("across"))


def _explode_tile_pairs(tiles: DataFrame, key: str, candidates: Column) -> DataFrame:
    """Pair each element of ``down`` with ``candidates``, which may use its index, ``place``."""
    return (
        tiles.select("*", posexplode("down").alias("place", "one"))
        .select(key, "one", explode(candidates).alias("two"))
        .select(
            key, least("one", "two").alias("src"), greatest("one", "two").alias("dst")
        )
    )


def _num_tile_partitions(down: HotKeys, across: HotKeys, pairs_per_tile: int) -> int:
    """Return a partition count that bounds the pairs generated per task for any number of tiles."""
    shard_count_dfs = [
        table.withColumn("is_down", lit(is_down))
        for hot_keys, is_down in ((down, True), (across, False))
        for table in hot_keys.tables
    ]
    grid_dims = [
        expr(f"max(IF({negation} is_down, {N_SHARDS}, 1D))") for negation in ("", "NOT")
    ]
    tile_counts = (
        reduce(DataFrame.union, shard_count_dfs)
        .groupBy(FINGERPRINT)
        .agg(mul(*grid_dims).alias("n_tiles"))
    )
    spark = tile_counts.sparkSession
    n_tiles = tile_counts.agg(F.sum("n_tiles")).first()[0]
    n_partitions = choose_num_partitions(spark, int(n_tiles) * pairs_per_tile)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_partitions)
