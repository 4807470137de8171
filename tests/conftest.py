import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sectorpulse.operators import ordered
from sectorpulse.session import REPEATED_PLAN_SETTINGS
from sectorpulse.storage.scratch import materialize
from sectorpulse.storage.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import settings, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=REPEATED_PLAN_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # This zone has a DST transition within the test data, to verify that results are time zone independent.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def larger_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the minimum slice size so that small test datasets exercise window slicing."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 5)


@pytest.fixture
def watch_splits(spark, tmp_path, monkeypatch):
    """Yield a helper that writes a DataFrame to six files and records their input split count at each module step.

    Each file has a 16 MB open cost. A step is a call to `materialize`, keyed by the name of its last column.
    """

    def track_splits(module, df):
        path = str(tmp_path / "six files")
        split_counts = {}
        df.repartition(6).write.parquet(path)

        def materialize_spy(step_df):
            split_counts[step_df.columns[-1]] = spark.read.parquet(
                path
            ).rdd.getNumPartitions()
            return materialize(step_df)

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return spark.read.parquet(path), split_counts

    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        yield track_splits


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that reopens the warehouse with new database names, simulating a restart with an empty catalog."""
    return lambda: Warehouse(
        spark, str(tmp_path / "ware house"), catalog_prefix=f"t{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def warehouse(open_warehouse) -> Warehouse:
    return open_warehouse()
