"""Salting, row numbering and staging match plain Spark results and keep tasks balanced."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from linkloom.plans import scratch, skew
from linkloom.plans.concurrent import meanwhile
from linkloom.plans.layout import laid_out, iterate_n_times
from linkloom.plans.ordering import (
    with_global_row_number,
    with_row_number_per_key,
    collect_sorted_sets,
    top_k_per_group,
)
from linkloom.plans.sizing import HOT_KEY_ROWS, fits_broadcast, overridden
from linkloom.plans.skew import N_SHARDS, HotKeys, lookup, pairs_within_key, tiled_join
from tests.compare import assert_same_rows

NO_AQE_OR_BROADCAST_CONF = {
    HOT_KEY_ROWS.key: 200,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, n_rows: int):
    """Build a DataFrame where half the rows have key 0 and every seventh other row a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    return spark.range(n_rows).selectExpr(key_expr, "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, crowded, how):
    df = make_skewed_df(spark, 200)
    lookup_df = spark.range(50).selectExpr("int(id) AS key", "-id AS extra")
    assert_same_rows(lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    df = make_skewed_df(spark, 40_000)
    lookup_df = spark.range(40_000).toDF("key")
    with overridden(spark, NO_AQE_OR_BROADCAST_CONF):
        assert max_partition_fraction(df.join(lookup_df, "key")) > 0.5
        assert max_partition_fraction(lookup(df, lookup_df, "key")) < 0.25


def test_salt_is_deterministic_when_shuffle_output_is_recomputed(spark):
    df = make_skewed_df(spark, 4_000).repartition("value")
    lookup_df = spark.range(4_000).toDF("key")
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    with overridden(spark, NO_AQE_OR_BROADCAST_CONF):
        row_iterator = lookup(df, lookup_df, "key").toLocalIterator()
        first_row = next(row_iterator)
        tracker.removeOutputsOnExecutor(
            spark.sparkContext.getConf().get("spark.executor.id")
        )
        assert_same_rows([first_row, *row_iterator], df.dropna())


def test_tiled_join_matches_plain_join_and_balances_partitions(spark, crowded):
    left = make_skewed_df(spark, 200)
    right = make_skewed_df(spark, 90).toDF("key", "other")
    joined_df = tiled_join(left, right, "key")
    assert_same_rows(joined_df, left.join(right, "key"))
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("broadcast_keys", [skew.BROADCAST_KEYS, 100])
def test_every_hot_key_is_sharded(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    hot_keys = HotKeys.find(
        spark.range(6_000_000).selectExpr("id % 3000 AS key"), "key", tile_rows=512
    )
    is_sharded_df = hot_keys.counted(spark.range(4_000).toDF("key")).select(
        "key", col(N_SHARDS) > 1
    )
    assert_same_rows(is_sharded_df, [(n, n < 3_000) for n in range(4_000)])


def test_hot_key_is_detected_in_highly_compressed_input(spark):
    df = scratch.stage(spark.range(0, 2_000_000, 1, 1).selectExpr("7L AS key"))
    assert Path(urlparse(df.inputFiles()[0]).path).stat().st_size < 100_000
    assert HotKeys.find(df, "key").counted(df).first()[N_SHARDS] > 100


def test_pairs_within_key_returns_each_pair_once(spark, any_skew):
    df = (
        make_skewed_df(spark, 120).dropna().union(spark.range(3).selectExpr("-1", "id"))
    )
    expected = df.join(df.toDF("key", "other"), "key").filter("value < other")
    assert_same_rows(pairs_within_key(df.union(df), "key", "value"), expected)


def test_layout_spreads_hot_source_across_partitions(spark):
    edges = make_skewed_df(spark, 40_000).dropna().toDF("src", "dst")
    with overridden(spark, NO_AQE_OR_BROADCAST_CONF), laid_out(edges) as layout:
        assert max_partition_fraction(layout.edges.filter("src = 0")) < 0.7


def test_each_iteration_adds_one_shuffle(spark, make_edges, capsys):
    with laid_out(make_edges([(1, 2), (2, 1)])) as layout:

        def step(state):
            return (
                layout.send(state)
                .groupBy(col("dst").alias("id"))
                .agg(F.sum("x").alias("x"))
            )

        def count_shuffles(n_iterations: int) -> int:
            iterate_n_times(
                step, layout.senders().withColumn("x", lit(1)), n_iterations
            ).explain()
            return capsys.readouterr().out.count("ENSURE_REQUIREMENTS")

        assert (count_shuffles(1), count_shuffles(4)) == (1, 4)


def test_fits_broadcast_handles_size_estimate_after_repeated_joins(spark):
    df = spark.range(1).selectExpr("id", "repeat('x', 10) AS text")
    for _ in range(13):
        df = scratch.checkpoint(df.join(df.select("id"), "id"))
    assert not fits_broadcast(df)


def test_global_row_number_has_no_gaps_across_partitions(spark):
    with overridden(spark, NO_AQE_OR_BROADCAST_CONF):
        numbered_df = with_global_row_number(spark.range(500), [desc("id")], "number")
    assert_same_rows(numbered_df, [(499 - number, number) for number in range(500)])


def test_row_number_per_key_and_collect_sorted_sets(spark, any_skew):
    df = make_skewed_df(spark, 100).dropna()
    groups = {}
    for key, value in sorted(df.collect()):
        groups.setdefault(key, []).append(value)
    expected = [
        (key, v, n) for key, values in groups.items() for n, v in enumerate(values)
    ]
    assert_same_rows(with_row_number_per_key(df, "key", ["value"], "number"), expected)
    assert_same_rows(
        collect_sorted_sets(df.union(df), "key", "value", "values"), groups.items()
    )


def test_top_k_per_group_applies_limit_before_shuffle(spark, capsys):
    top_k_per_group(make_skewed_df(spark, 100), "key", ["value"], 3).explain()
    assert "3, Partial" in capsys.readouterr().out


def test_cleanup_deletes_only_staged_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    retained_df = scratch.stage(input_df)
    discarded_df = scratch.stage(input_df)
    with scratch.scratch_scope():
        scoped_df = scratch.stage(input_df)
    scratch.discard(input_df, discarded_df)
    files = [
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (input_df, retained_df, discarded_df, scoped_df)
    ]
    assert [file.exists() for file in files] == [True, True, False, False]
    assert files[1].is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_conf_and_cache_are_restored_after_failure(spark, make_edges):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), laid_out(make_edges([(1, 2)])) as layout:
        raise KeyError
    assert spark.conf.getAll == original_conf
    assert not layout.edges.is_cached


def test_layout_does_not_modify_caller_session(spark, make_edges):
    original_conf = spark.conf.getAll
    with laid_out(make_edges([(1, 2)])) as layout:
        assert spark.conf.getAll == original_conf
        assert (
            layout.edges.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false"
        )
        results = scratch.stage(layout.senders()), scratch.checkpoint(layout.senders())
    assert all(result.sparkSession is spark for result in results)


def test_background_task_exception_is_propagated(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass


def test_executed_plans_include_staged_and_checkpointed_steps(spark, executed_plans):
    for materialize in (scratch.stage, scratch.checkpoint):
        n_joins_before = executed_plans().count("NestedLoopJoin")
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
        assert executed_plans().count("NestedLoopJoin") > n_joins_before
