"""Tests that bucketed commits and key lookups keep I/O and shuffle volume low."""

from linkloom.plans.sizing import BUCKET_BYTES, overridden
from linkloom.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.traffic import traffic_of

N_ROWS = 20_000


def create_table_and_rows(spark, table_dir):
    table = VersionedTable(
        spark, str(table_dir), "src long, dst long", ["src", "dst"], ["src"]
    )
    return table, spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id div 2 AS src", "id AS dst"
    )


def test_commit_with_known_size_is_written_once(spark, tmp_path):
    table, df = create_table_and_rows(spark, tmp_path)
    with overridden(spark, {BUCKET_BYTES.key: 20_000}), traffic_of(spark) as metrics:
        table.publish(df, expected_bytes=60_000)
    assert (metrics.written_rows, metrics.shuffled_rows) == (N_ROWS, 0)
    assert len(list(tmp_path.glob("*/bucket=*"))) == 4
    assert_same_rows(table.matching(spark.range(1).toDF("src")), [(0, 0), (0, 1)])


def test_lookup_compares_only_matching_rows_with_later_versions(spark, tmp_path):
    table, df = create_table_and_rows(spark, tmp_path)
    table.publish(df)
    table.merge(df.filter("dst > 1"), deletes=df.filter("dst <= 1"))
    table.merge(df.filter("dst = 1"), deletes=df.filter("dst = 2"))
    with traffic_of(spark) as metrics:
        assert_same_rows(table.matching(spark.range(2).toDF("src")), [(0, 1), (1, 3)])
    assert metrics.shuffled_rows < N_ROWS / 10


def test_changes_too_large_to_broadcast_are_read_once(spark, tmp_path, crowded):
    table, df = create_table_and_rows(spark, tmp_path)
    table.publish(df)
    table.merge(df.filter("dst > 1"), deletes=df.filter("dst <= 1"))
    table.merge(df.filter("dst IN (1, 3)"), deletes=df.filter("dst NOT IN (1, 3)"))
    with traffic_of(spark) as metrics:
        assert_same_rows(table.read(), [(0, 1), (1, 3)])
    assert metrics.read_rows == 3 * N_ROWS


def test_merges_of_any_size_preserve_null_and_duplicate_keys(spark, tmp_path, any_skew):
    table = VersionedTable(spark, str(tmp_path), "id long, n long", ["id"])
    initial_rows = [(None, 0), (1, 0), (1, 0), (2, 0), (2, 1)]
    table.publish(spark.createDataFrame(initial_rows, table.schema))
    for n in (2, 3):
        table.merge(spark.createDataFrame([(None, n), (2, n)], table.schema))
    assert_same_rows(table.read(), [(None, 0), (None, 3), (1, 0), (1, 0), (2, 3)])
