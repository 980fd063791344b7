import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from civitally.session import build_session
from tests import awkward, small_city, town

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A local session in a daylight saving time zone. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings and restore them after the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_dir: Path) -> str:
    """Path to a realistic city dataset of 4,000 cases."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir: Path) -> str:
    """Path to a dataset of 40,000 cases, large enough to measure model accuracy."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to tables with many ties, nulls, boundary values and hot keys."""
    return awkward.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to empty input tables."""
    return awkward.write(tmp_path_factory.mktemp("empty"), cases=0)


@pytest.fixture(scope="session")
def city(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset small enough to compute the expected results by hand."""
    return small_city.write(tmp_path_factory.mktemp("city"))


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Write the given tables with ``write_test_tables`` and run a job on them."""
    return lambda job, **tables: job(spark, town.write_test_tables(tmp_path, **tables))
