from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sitesync.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Thousands of tiny plans run once each, so the JVM's optimising compiler would not pay off.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "sitesync-tests",
        master="local[*]",
        settings={
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.default.parallelism": "2",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_dir}",
            "spark.driver.memory": "6g",
            # The sample week spans this zone's DST transition, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")
