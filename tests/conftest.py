import os
import uuid
from pathlib import Path

import pytest
from beatbook.session import build_session
from beatbook.sources.scratch import cleanup_scratch
from tests import awkward
from tests.builders import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone with daylight saving to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session(conf) as session:
        session.sparkContext.setSystemProperty(
            "derby.stream.error.file", str(tmp_dir / "derby.log")
        )
        yield session
        cleanup_scratch(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests on sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_data(data_root) -> str:
    if not (data_root / "odd").exists():
        pytest.skip("the sample data has no copy with extra nulls and repeats")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward.build_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def override_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
