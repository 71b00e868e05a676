import os
from pathlib import Path

import pytest

from lagoa.plans.lake import Lake
from lagoa.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "lagoa-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run many short jobs, which the JVM's optimising compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample data: about 70,000 report lines, with their feed, files and archives."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
