"""Shared pytest fixtures for the Spark session and test data directories."""

import shutil

import pytest

from cohortwise.session import build_session
from cohortwise.sources.schemas import INPUTS
from tests import awkward_rows
from tests.support import get_data_dir, write_tables

SMALL_DATA_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.shuffle.compress": "false",
    "spark.shuffle.checksum.enabled": "false",
    "spark.broadcast.compress": "false",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        **SMALL_DATA_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory, small_dir):
    """Return a data directory that combines the small dataset with the handwritten edge cases."""
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), **awkward_rows.TABLES)
    for name in INPUTS:
        shutil.copyfile(
            f"{small_dir}/{name}.parquet", f"{data_dir}/{name}.parquet/part-1.parquet"
        )
    return data_dir
