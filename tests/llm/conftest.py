"""Spark session fixture for the corpus tests."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="module")
def spark(spark) -> SparkSession:
    """Return a session with auto-broadcast joins disabled, to mimic a production-sized corpus."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
