"""Row numbering, top-k and sorted arrays that avoid single-partition windows and hot-key skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from linkloom.plans.scratch import stage
from linkloom.plans.sizing import HOT_KEY_ROWS
from linkloom.plans.skew import HotKeys, Keys, as_key_list, lookup

# monotonically_increasing_id stores the position within a partition in its low 33 bits.
POSITION_BITS = 33

SortOrder = Sequence[Column | str]


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number in the given order.

    Rows are range-partitioned and numbered locally; only one count per partition is collected.
    """
    sorted_df = stage(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    offset = get(lit(list(offsets)).cast("array<long>"), partition_id)
    return sorted_df.withColumn(
        output_col, offset + col(output_col) % (1 << POSITION_BITS)
    )


def with_row_number_per_key(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number within each key.

    Hot keys, detected from ``like`` if given, are range-partitioned across many tasks.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("long") - 1
    )
    hot_keys = HotKeys.find(df if like is None else like, key)
    if not hot_keys:
        return df.withColumn(output_col, row_number)
    numbered_df = with_global_row_number(
        hot_keys.part(df, hot=True), [key, *order_by], output_col
    )
    offsets_df = numbered_df.groupBy(key).agg(F.min(output_col).alias("_start"))
    return (
        lookup(numbered_df, offsets_df, key)
        .withColumn(output_col, col(output_col) - col("_start"))
        .drop("_start")
        .unionByName(hot_keys.part(df, hot=False).withColumn(output_col, row_number))
    )


def top_k_per_group(
    df: DataFrame, group_by: Keys, order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based ``position`` column.

    Spark also applies the limit before the shuffle (up to the session's
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot group shuffles k rows per task.
    """
    window = Window.partitionBy(*as_key_list(group_by)).orderBy(*order_by)
    return df.withColumn("position", F.row_number().over(window)).filter(
        col("position") <= k
    )


def latest_per_key(
    df: DataFrame, keys: Keys, sequence_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``sequence_cols``; nulls count as oldest."""
    return top_k_per_group(
        df, keys, [desc(column) for column in sequence_cols], 1
    ).drop("position")


def filter_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Return all rows where ``column`` equals its maximum."""
    return df.filter(col(column) == df.agg(F.max(column)).scalar())


def collect_sorted_pages(
    df: DataFrame, key: str, value: str, output_col: str, page_size: int
) -> DataFrame:
    """Collect each key's sorted distinct values into zero-based pages: ``(key, page, output_col)``."""
    numbered_df = with_row_number_per_key(
        stage(df.select(key, value).distinct()), key, [value], "_index"
    )
    page = call_function("div", col("_index"), lit(page_size)).alias("page")
    return numbered_df.groupBy(key, page).agg(
        sort_array(collect_list(value)).alias(output_col)
    )


def collect_sorted_sets(
    df: DataFrame, key: str, value: str, output_col: str
) -> DataFrame:
    """Collect each key's distinct values into one ascending array: ``(key, output_col)``.

    Hot keys are deduplicated and sorted across many tasks, and their sorted pages are then
    concatenated. Use :func:`collect_sorted_pages` if an array could be too large for one row.
    """

    def collect_directly(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(key).agg(
            sort_array(collect_set(value)).alias(output_col)
        )

    hot_keys = HotKeys.find(df, key)
    if not hot_keys:
        return collect_directly(df)
    page_size = HOT_KEY_ROWS.of(df.sparkSession)
    pages_df = collect_sorted_pages(
        hot_keys.part(df, hot=True), key, value, output_col, page_size
    )
    ordered_pages = sort_array(collect_list(struct("page", output_col)))
    hot_sets_df = pages_df.groupBy(key).agg(
        flatten(ordered_pages[output_col]).alias(output_col)
    )
    return collect_directly(hot_keys.part(df, hot=False)).unionByName(hot_sets_df)
