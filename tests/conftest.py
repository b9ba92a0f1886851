"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

import os

import pytest
from pyspark.sql import Row

from hitflow.session import build_session
from hitflow.sources.tables import WEBLOG_RECORDS_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session("local[4]", app_name="hitflow-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": str(shared),
                                        "spark.sql.adaptive.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def small_dir(request, data_root):
    """The smallest tables, and their odd copy (nulls, repeated rows and
    repeated keys)."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def records_rows(spark, small_dir):
    """All rows of the smallest landed log table."""
    from hitflow.sources.tables import read_table
    return [tuple(r) for r in read_table(spark, small_dir, "weblog_records").collect()]


def make_records(spark, rows):
    """A landed-records DataFrame from (partition, offset, ts, key, value)."""
    return spark.createDataFrame([Row(*r) for r in rows], WEBLOG_RECORDS_SCHEMA)


@pytest.fixture
def records_df(spark):
    return lambda rows: make_records(spark, rows)
