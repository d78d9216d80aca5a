from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables
from tunetrail.session import build_session
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.warehouse import Warehouse

settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST and a large UTC offset, since results must not depend on the zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config for one test. The original values are restored on teardown."""
    original_conf: dict[str, str | None] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows as tables in a new directory."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"tables-{next(counter)}", **rows)


@pytest.fixture
def land(spark: SparkSession, tables: Callable[..., str]) -> Callable[..., LandingZone]:
    return lambda **rows: LandingZone(spark, tables(**rows))


@pytest.fixture
def store(spark: SparkSession, tables: Callable[..., str]) -> Callable[..., Warehouse]:
    return lambda **rows: Warehouse(spark, tables(**rows))
