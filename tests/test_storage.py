import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, rand, spark_partition_id

from sectorpulse import schemas
from sectorpulse.storage.files import Folder
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.scratch import materialize, scratch_scope, staged
from sectorpulse.storage.warehouse import Warehouse
from tests.support import InjectedFailure, collect_sorted_rows, settings, stop

KEY_VALUE_SCHEMA = "key string, value bigint"
MONDAY = datetime(2024, 5, 6)
TUESDAY = datetime(2024, 5, 7)


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), KEY_VALUE_SCHEMA
    )


@pytest.fixture
def open_partitioned(spark, tmp_path):
    """Return a factory that opens a table partitioned by the first letter of the key."""
    folder = Folder(spark, tmp_path / "it's")
    return lambda **options: PartitionedTable(
        folder, KEY_VALUE_SCHEMA, left("key", lit(1)), **options
    )


def test_upsert_updates_and_inserts(open_partitioned, pairs):
    table = open_partitioned()
    assert table.read().isEmpty()
    table.upsert(pairs(a=1, an=1, c=1), 0, ["key"])
    untouched_files = table.read(["c"]).inputFiles()
    table.upsert(pairs(a=2, d=2), 1, ["key"])
    table.upsert(pairs(), 2, ["key"])
    assert collect_sorted_rows(table.read()) == [
        ("a", 2),
        ("an", 1),
        ("c", 1),
        ("d", 2),
    ]
    assert table.read(["c"]).inputFiles() == untouched_files


def test_upsert_rejects_unpartitioned_table(open_partitioned, pairs):
    with open_partitioned().versions.writing(0) as folder:
        pairs(a=1).write.parquet(folder.path, "append")
    with pytest.raises(ValueError, match="no partitions"):
        open_partitioned().upsert(pairs(b=1), 1, ["key"])


def test_replace_overwrites_or_clears_only_affected_partitions(
    spark, open_partitioned, pairs
):
    table = open_partitioned()
    assert table.read().isEmpty() and spark.sql(table.as_sql()).dtypes == pairs().dtypes
    table.replace(pairs(a=1, an=1, b=1, c=1), 0)
    table.replace(pairs(a=2, d=2), 1, labels=["a", "b"])
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.as_sql()))
        == [("a", 2), ("c", 1), ("d", 2)]
    )
    assert collect_sorted_rows(table.read(["a", "b", "z"], before=1)) == [
        ("a", 1),
        ("an", 1),
        ("b", 1),
    ]
    assert len(table.read(["c"]).inputFiles()) == 1


def test_batch_replay_is_idempotent(open_partitioned, pairs):
    for batch_id in (0, 1, 1):
        table = open_partitioned()
        combined_df = table.read(before=batch_id).union(pairs(a=5))
        table.replace(
            combined_df.groupBy("key").agg(F.sum("value").alias("value")), batch_id
        )
    assert collect_sorted_rows(open_partitioned().read()) == [("a", 10)]


def test_uncommitted_version_is_not_visible(open_partitioned, pairs, monkeypatch):
    open_partitioned().replace(pairs(a=1))
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Folder, "mark", stop)
        open_partitioned().replace(pairs(a=2, b=2))
    assert collect_sorted_rows(open_partitioned().read()) == [("a", 1)]


def test_upsert_merges_changes_and_expires_only_versions_from_current_run(
    open_partitioned, pairs
):
    open_partitioned().upsert(pairs(a=0, an=1), 0, ["key"])
    table = open_partitioned(grace=timedelta(0))
    previous_run_path = table.versions.latest().folder.path
    for batch_id in (1, 2, 3, 3, 4, 5, 5, 6):
        table.upsert(pairs(a=batch_id), batch_id, ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 6), ("an", 1)]
    assert [version.number for version in table.versions.newest_first()] == [6, 5, 0]
    assert table.superseded() == [previous_run_path]


def test_replace_expires_only_unreferenced_versions_from_current_run(
    open_partitioned, pairs
):
    open_partitioned().replace(pairs(a=0), 0)
    table = open_partitioned(grace=timedelta(0))
    previous_run_path = table.versions.latest().folder.path
    for batch_id in range(1, 6):
        table.replace(
            pairs(a=batch_id, b=batch_id) if batch_id == 2 else pairs(a=batch_id),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 2)]
    assert [version.number for version in table.versions.newest_first()] == [5, 4, 2, 0]
    assert table.superseded() == [previous_run_path]


def test_reader_keeps_its_snapshot_after_later_writes(open_partitioned, pairs):
    table = open_partitioned()
    table.replace(pairs(a=0))
    snapshot_df = table.read()
    for value in (1, 2, 3):
        table.replace(pairs(a=value))
    assert collect_sorted_rows(snapshot_df) == [("a", 0)]


def test_upsert_rejects_batch_id_reset(open_partitioned, pairs):
    for batch_id in (0, 1):
        open_partitioned().upsert(pairs(a=1), batch_id, ["key"])
    with pytest.raises(ValueError, match="checkpoint"):
        open_partitioned().upsert(pairs(a=1), 0, ["key"])


@pytest.mark.parametrize("name", ["raw_orders", "customers", "orders"])
def test_append_does_not_commit_orphaned_task_output(spark, warehouse, name):
    table = getattr(warehouse, name)
    df = spark.createDataFrame([("o", "c")], "order_id string, customer_id string")
    orphaned_task_dir = table.folder / "_temporary/0/task_202405060000_0001_m_000099"
    df.write.parquet(
        (
            orphaned_task_dir / "order_day=none" if table.by_day else orphaned_task_dir
        ).path
    )
    table.add_missing(df)
    assert table.read().count() == 1


@pytest.mark.parametrize("write", ["append", "rewrite"])
def test_day_partitioned_writes_use_small_input_splits(
    spark, warehouse, tmp_path, write
):
    folder = str(tmp_path / "six files")
    spark.range(6, numPartitions=6).write.parquet(folder)
    df = spark.read.parquet(folder).select(
        col("id").alias("order_id"), spark_partition_id().alias("amount")
    )
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        getattr(warehouse.orders, write)(df)
    assert collect_sorted_rows(warehouse.orders.read(), "amount") == [
        (split,) for split in range(6)
    ]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_upsert_can_move_last_order_out_of_partition(spark, open_warehouse):
    for day in (MONDAY, TUESDAY):
        open_warehouse().orders.upsert(
            spark.createDataFrame([("o", "c", [], 1.0, day, day)], schemas.LIVE_ORDER)
        )
        assert collect_sorted_rows(open_warehouse().orders.read(), "order_day") == [
            (str(day.date()),)
        ]


def test_append_picks_up_rewrite_from_another_catalog(spark, open_warehouse):
    table = open_warehouse().products
    other_table = open_warehouse().products
    other_table.merge(spark.createDataFrame([("p", "Salt", 1.0)], schemas.PRODUCT))
    table.append(spark.createDataFrame([("q", "Wax", 2.0)], schemas.PRODUCT))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(other_table.read())
        == [("p", "Salt", 1.0), ("q", "Wax", 2.0)]
    )


def test_superseded_paths_are_safe_to_delete(spark, open_warehouse, tmp_path, pairs):
    warehouse = open_warehouse()
    totals_path = tmp_path / "totals"
    rows = [(str(day), "c", [], 1.0, day, day) for day in (MONDAY, TUESDAY)]
    orders = spark.createDataFrame(rows, schemas.LIVE_ORDER)
    products = spark.createDataFrame([("p", "Salt", 0.0)], schemas.PRODUCT)
    warehouse.orders.append(orders)
    warehouse.products.append(products)
    for batch_id in range(3):
        warehouse.orders.rewrite(orders.limit(1))
        warehouse.products.merge(products.withColumn("price", lit(batch_id + 1.0)))
        table = PartitionedTable(Folder(spark, totals_path), KEY_VALUE_SCHEMA)
        table.replace(pairs(a=batch_id), batch_id)

    superseded_paths = [
        t.superseded() for t in (warehouse.orders, warehouse.products, table)
    ]
    assert (
        len(superseded_paths[0]) == 3
        and len(superseded_paths[1]) >= 3
        and len(superseded_paths[2]) == 1
    )
    for path in map(Path, sum(superseded_paths, [])):
        assert path.is_relative_to(tmp_path)
        remove = shutil.rmtree if path.is_dir() else Path.unlink
        remove(path)
    assert collect_sorted_rows(
        open_warehouse().orders.read(), *orders.columns
    ) == collect_sorted_rows(orders)
    assert collect_sorted_rows(open_warehouse().products.read()) == [("p", "Salt", 3.0)]
    assert collect_sorted_rows(table.read().union(table.read(before=2))) == [
        ("a", 1),
        ("a", 2),
    ]


def test_tables_use_expected_catalog_names_and_locations(spark, tmp_path):
    warehouse = Warehouse(
        spark, tmp_path / "root", cleansed=tmp_path / "it's elsewhere"
    )
    warehouse.customers.append(
        spark.createDataFrame([("c", "C", ["Glass"])], schemas.CUSTOMER)
    )
    assert warehouse.orders.name == "curated.live_orders"
    assert spark.sql("SELECT customer_id FROM cleansed.customer").first()[0] == "c"
    assert list((tmp_path / "it's elsewhere" / "customer").glob("*.parquet"))
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, tmp_path / "another root").customers.read()


def test_scratch_data_is_stored_in_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).withColumn("noise", rand()))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    with staged(materialized_df) as staged_df:
        assert collect_sorted_rows(staged_df) == collect_sorted_rows(materialized_df)
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (outer_df, materialize(outer_df))
        ]
    assert [file.exists() for file in files] == [True, False]
