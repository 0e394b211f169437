"""Shared fixtures: a local Spark session and the data directories under ``TEST_DATA_DIR``."""

import os

import pytest

from chatgauge.models.stored import StoredModels
from chatgauge.session import build_session
from tests.keyword_models import model_tables

JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "chatgauge-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            # A half-hour UTC offset and daylight saving time expose any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def keyword_models(spark):
    """Stored models that classify by keyword; see ``tests.keyword_models``."""
    return StoredModels(*model_tables(spark))


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
