"""Test that queries match their DuckDB reference SQL and JVM-only queries use no Python UDFs."""

import duckdb
import pytest
from pyspark.sql.functions import col, when

from linkloom.llm import queries
from tests.compare import assert_same_rows

JVM_ONLY_QUERIES = (queries.decontamination, queries.secret_scan, queries.url_filter)
FORBIDDEN_PLAN_NODES = ("EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop")
SQL_BY_QUERY = {
    queries.decontamination: queries.DECONTAMINATION_SQL,
    queries.line_dedup: queries.LINE_DEDUP_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
}


@pytest.fixture(scope="module")
def data_dir(spark, small_dir, tmp_path_factory) -> str:
    """Copy the documents and benchmark tables, setting some text values to null."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "benchmark"):
        df = queries.read_table(spark, small_dir, name)
        df_with_nulls = df.withColumn("text", when(df[0] % 23 != 0, col("text")))
        df_with_nulls.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet/*.parquet").create_view(
                name
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, tiny_dir, executed_plans, query
):
    query(spark, tiny_dir).collect()
    plans = executed_plans()
    assert plans.count("== Physical Plan ==") > 1
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plans]
