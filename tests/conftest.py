import os
from pathlib import Path

import pytest

from basketlake.operators.hot_groups import HOT_GROUP_SETTING
from basketlake.plans.workspace import Workspace
from basketlake.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "basketlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone; this one has a DST gap on 2025-03-09.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # These settings only reduce startup overhead for the many small test queries.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all(data_dir)
    return str(data_dir)


@pytest.fixture
def lake(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in reversed(original_settings):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def every_large_group_is_hot(configure):
    configure(
        {HOT_GROUP_SETTING: 2, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
