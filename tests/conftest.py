"""Shared fixtures for Spark sessions and input datasets."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from casedesk import Desk, Settings
from casedesk.session import build_session
from casedesk.settings import DEFAULTS
from tests.building import write_tables
from tests.messy import MessyDeskGenerator
from tests.sessions import make_large_scale_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use a DST zone other than the desk's.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("casedesk-tests", "local[8]", options)
    sc = session.sparkContext
    sc.setLogLevel("OFF")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture
def large(spark: SparkSession) -> SparkSession:
    return make_large_scale_session(spark)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[dict]]:
    return MessyDeskGenerator(seed=2).tables()


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory, messy_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_desk(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Desk]:
    def _make_desk(settings: Settings = DEFAULTS, **tables) -> Desk:
        folder = write_tables(tmp_path_factory.mktemp("desk"), **tables)
        return Desk.from_folder(spark, folder, settings)

    return _make_desk
