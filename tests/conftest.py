import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from veedor.session import build_session
from veedor.sources.store import Store

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to a snapshot of a few thousand contracts and tenders with typical data quality issues."""
    return _snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    """Path to a snapshot of a few hundred contracts and tenders."""
    return _snapshot_path("sf0.001")


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
