"""Spark session and tokenizer fixtures shared by the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from clickmill.llm.blocks import BLOCK_BYTES_SETTING
from clickmill.llm.stages import standard_tokenizer
from clickmill.operators.lookup import BROADCAST_BYTES_SETTING
from clickmill.operators.slices import HOT_KEY_ROWS_SETTING

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """A session with tiny blocks and no broadcasts, so small tables use large-scale code paths."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_SETTING, "24000")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set(HOT_KEY_ROWS_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def tokenizer(spark):
    return standard_tokenizer(spark)
