import os

import pytest
from pyspark.sql import SparkSession

from tastemill.session import FAST_PLANNING_SETTINGS
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        **FAST_PLANNING_SETTINGS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run many tiny queries, for which the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.build_input_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in odd_tables.build_input_tables()},
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for one test. Original values are restored on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
