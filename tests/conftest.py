"""Shared fixtures for Spark sessions and test data."""

from contextlib import chdir

import pytest

from bidsift.operators.lookup import BROADCAST_BYTES, ROWS_PER_SALT
from bidsift.queries.common import build_model_tables
from bidsift.session import build_session
from tests.odd_data import generate_edge_case_tables
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xmn1g",
    }
    # Start Spark outside the repository so that workers cannot import the library, as on a real cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session that forces large-table plans by disabling broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES[0], "0")
    session.conf.set(ROWS_PER_SALT[0], "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_tables(spark, sample_dir, tmp_path_factory):
    return build_model_tables(
        spark, sample_dir, str(tmp_path_factory.mktemp("features"))
    )
