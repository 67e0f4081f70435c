import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from noontable.session import build_local_session
from noontable.sources.store import Store
from tests.building import write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        # Retry failed tasks once to mimic task retries on a cluster.
        "spark.master": "local[4, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
    }
    session = build_local_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder with the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to sample data covering twenty branches over eight weeks."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to sample data covering two branches over eight weeks."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return the path to small tables with many nulls, ties, duplicates and malformed strings."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_dir(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)
