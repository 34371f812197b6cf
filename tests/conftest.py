import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from milepost.session import build_session
from tests import awkward_tables, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xmn500m -Dderby.system.home={spark_dir}",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        # These two settings avoid a shell command per checkpoint file on the local file system.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        # A half-hour offset with daylight saving exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("milepost-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))
