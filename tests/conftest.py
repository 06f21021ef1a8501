import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sparseatoms import build_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.plans import to_spark_conf

SESSION_SETTINGS = {
    "spark.driver.memory": "4g",
    # Disable per-session class loaders so that test sessions share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("sparseatoms-tests", "local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def configure(spark):
    """Override Spark settings or limits for the duration of a test."""
    original_conf = {}

    def override_conf(settings: dict) -> None:
        for key, value in to_spark_conf(settings).items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
