"""Fixtures for testing the training-data operators on small corpora."""

import pytest

from linkloom.plans.scratch import scratch_scope


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def make_docs(spark):
    return lambda rows: spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).coalesce(3)
