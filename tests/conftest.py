import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from weightbook import settings
from weightbook.session import build_session, apply_defaults

# Thresholds low enough that a few rows trigger the large-scale query plans, plus a time zone that observes DST.
STRESS_CONF = {
    settings.BROADCAST_BYTES.key: "0",
    settings.HOT_GROUP_ROWS.key: "5",
    settings.JOIN_FAN_OUT.key: "1",
    settings.JOIN_BLOCK_ROWS.key: "3",
    settings.INDEX_BUCKETS.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session tuned for many short jobs, with task retries enabled as on a cluster."""
    conf = {
        "spark.master": "local[*, 2]",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        settings.INDEX_BUCKETS.key: "1",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with build_session(os.cpu_count(), conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that disables broadcast joins and treats groups of even a few rows as skewed."""
    session = apply_defaults(spark.newSession())
    for key, value in STRESS_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test to cover both the small-scale and large-scale query plans."""
    return request.getfixturevalue(request.param)


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of tables.")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(tmp_path: Path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def table_name() -> str:
    """Return a catalog table name unique to the test."""
    return f"refined_{uuid.uuid4().hex}"
