from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from monthfold import Warehouse
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession tuned for many small jobs, in a time zone with DST to expose time zone bugs."""
    builder = SparkSession.builder.master("local[*]").appName("monthfold tests")
    session = builder.config(
        map={
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.hive.gatherFastStats": "false",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
