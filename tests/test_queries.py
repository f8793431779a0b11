"""Every query with DuckDB reference SQL returns exactly the same rows as that SQL."""

import pytest

from linkloom.plans.scratch import scratch_scope
from linkloom.queries.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, odd_dir, executed_plans, name):
    original_conf = spark.conf.getAll
    with scratch_scope():
        assert_matches_sql(
            WITH_SQL[name](spark, odd_dir), get_reference_sql(WITH_SQL[name]), odd_dir
        )
    plans = executed_plans()
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plans]
    assert spark.conf.getAll == original_conf
