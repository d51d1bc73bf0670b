import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from saltveil import Deployment, Zone, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def zone(spark, tmp_path) -> Zone:
    return Zone(spark, str(tmp_path / "zone"))


@pytest.fixture
def deployment(spark, tmp_path) -> Deployment:
    return Deployment(spark, str(tmp_path / "private"), str(tmp_path / "curated"))
