"""Shared fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to seven rows so that groups span batch boundaries."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "7")
    yield
    spark.conf.unset(conf_key)
