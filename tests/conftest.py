"""Shared fixtures for the Spark session and test datasets."""

import pytest

from oddsledger.session import ROWS_PER_TASK_SETTING, get_spark
from tests.odd_tables import generate_edge_case_tables
from tests.support import data_folder, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # On small tables, JIT compilation time matters more than peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = get_spark("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test."""
    overridden_keys = set()

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
            overridden_keys.add(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_tasks(settings):
    """Lower the rows-per-task threshold so that small groups exercise the skew handling code."""
    settings({ROWS_PER_TASK_SETTING: 40})


@pytest.fixture(scope="session")
def typical_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def all_folders(typical_folder, odd_folder, empty_folder):
    return typical_folder, odd_folder, empty_folder
