"""Test the loading jobs' idempotency, failure recovery, rejected-row handling and file layout.

The malformed records in this module are synthetic test data.
"""

import bz2
import gzip
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    hour,
    isnull,
    lit,
    month,
    raise_error,
    spark_partition_id,
    struct,
    to_json,
    udf,
)

from sectorpulse import flow, schemas
from sectorpulse.analytics.change import top_industries
from sectorpulse.functions.times import day_partition
from sectorpulse.loading.customers import load_new_customers
from sectorpulse.loading.export import Outbox, SendError, export_orders, read_export
from sectorpulse.loading.ledger import (
    land_and_audit_customer_files,
    land_and_audit_order_history,
)
from sectorpulse.loading.orders import (
    archive_orders,
    compact_orders,
    compute_partition_stats,
)
from sectorpulse.loading.repairs import RepairLoader
from sectorpulse.loading.summary import IndustryDailySummary
from sectorpulse.operators.dedup import deduplicate_orders_low_shuffle
from sectorpulse.plans import loading
from sectorpulse.sources.broker import Topic
from sectorpulse.sources.landing import read_csv_files, read_history_lines
from sectorpulse.sources.order_json import decode_orders
from sectorpulse.sources.snapshot import Snapshot
from sectorpulse.storage.files import Folder
from sectorpulse.storage.scratch import materialize
from sectorpulse.storage.tables import CatalogTable
from sectorpulse.streaming.ingest import LiveOrders
from tests.awkward_data import NOW, generate_edge_case_tables
from tests.bulk_data import generate_bulk_tables
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    make_order_json,
    collect_sorted_rows,
    settings,
    get_shuffle_bytes,
    stop,
    write_snapshot,
    write_table,
)

RERUN_PLANS = [
    "set_up_tables",
    "land_customer_files",
    "land_product_files",
    "land_order_history",
    "load_cleansed_customers",
    "upsert_customers",
    "upsert_product_catalog",
    "customer_industry_history",
    "backfill_orders_from_history",
    "refresh_industry_daily",
    "account_for_landed_files",
    "replay_repaired_messages",
    "archive_old_orders",
]


@pytest.fixture
def orders(spark, awkward):
    return Snapshot(spark, awkward)["live_orders"]


def read_rejected_rows(spark, warehouse):
    table_paths = sorted(Path(warehouse.rejected.path).glob("*"))
    return [collect_sorted_rows(spark.read.parquet(str(path))) for path in table_paths]


def collect_orders_as_json(df):
    return collect_sorted_rows(
        df.select(to_json(struct(*schemas.ORDER_FIELDS, "enqueued_at")).alias("text"))
    )


@pytest.mark.parametrize("name", RERUN_PLANS)
def test_plan_is_idempotent(spark, awkward, open_warehouse, name):
    plan = getattr(loading, name)
    plan(spark, awkward, open_warehouse())
    rejected_rows = read_rejected_rows(spark, open_warehouse())
    assert_matches_sql(plan(spark, awkward, open_warehouse()), name, awkward)
    assert read_rejected_rows(spark, open_warehouse()) == rejected_rows


def test_flow_resumes_after_failure_at_each_stage(
    spark, awkward, open_warehouse, monkeypatch
):
    for stage in (
        "land_customer_files",
        "load_new_customers",
        "LiveOrders",
        "top_industries",
    ):
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            patch.setattr(flow, stage, stop)
            loading.industry_ranking_end_to_end(spark, awkward, open_warehouse())
    result_df = loading.industry_ranking_end_to_end(spark, awkward, open_warehouse())
    assert assert_matches_sql(result_df, "industry_ranking_end_to_end", awkward) == 3


def test_rejected_rows_are_quarantined_with_source_and_reason(
    spark, tmp_path, warehouse
):
    folder = write_snapshot(
        tmp_path / "snapshot",
        product_files=[
            ("a", NOW, "product_id,product_name,price\n1,Salt,2\n2,Wax\n3,Oil,1.5d"),
            ("b", NOW, "id\n1"),
        ],
        order_file_lines=[
            ("h", 1, " "),
            ("h", 2, "{cut"),
            ("h", 3, make_order_json("o", NOW.isoformat())),
        ],
        raw_customers=[
            (1, " \t", "Nameless", "", "f", NOW),
            (2, "c", None, None, "f", NOW),
        ],
        raw_products=[(1, "", "Salt", "1", "f", NOW), (2, "p", "Salt", None, "f", NOW)],
    )
    for name in (
        "land_product_files",
        "land_order_history",
        "upsert_customers",
        "upsert_product_catalog",
    ):
        getattr(loading, name)(spark, folder, warehouse)
    assert collect_sorted_rows(warehouse.rejected_product_files.read()) == [
        ("a", 2, "2,Wax", "short_record"),
        ("a", 3, "3,Oil,1.5d", "bad_price"),
        ("b", 0, "id", "bad_header"),
    ]
    assert collect_sorted_rows(warehouse.rejected_lines.read()) == [
        ("h", 2, "{cut", "not_one_json_object")
    ]
    assert collect_sorted_rows(
        warehouse.rejected_customers.read(), "customer_id", "reason"
    ) == [(" \t", "no_customer_id")]
    assert collect_sorted_rows(
        warehouse.rejected_products.read(), "record_id", "reason"
    ) == [
        (1, "no_product_id"),
        (2, "bad_price"),
    ]


def test_incremental_customer_loads_match_full_load(spark, awkward, warehouse):
    snapshot = Snapshot(spark, awkward)
    warehouse.customers.take_over(snapshot["customer_master"])
    is_early = month("landed_at") < 3
    for batch_filter in (is_early, ~is_early):
        load_new_customers(warehouse, snapshot["raw_customers"].filter(batch_filter))
    customer_count = warehouse.customers.read().count()
    result_df = loading.load_cleansed_customers(spark, awkward, warehouse)
    assert (
        assert_matches_sql(result_df, "load_cleansed_customers", awkward)
        == customer_count
    )


def test_failed_upsert_leaves_table_unchanged(spark, awkward, warehouse, monkeypatch):
    master_df = Snapshot(spark, awkward)["customer_master"]
    warehouse.customers.take_over(master_df)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Folder, "mark", stop)
        loading.upsert_customers(spark, awkward, warehouse)
    assert collect_sorted_rows(
        warehouse.customers.read(), *master_df.columns
    ) == collect_sorted_rows(master_df)
    assert_matches_sql(
        loading.upsert_customers(spark, awkward, warehouse), "upsert_customers", awkward
    )


def test_compaction_recovers_from_failures_and_deduplicates_orders(
    orders, open_warehouse, monkeypatch
):
    orders = orders.filter(isnull("ordered_at") | (month("ordered_at") == 4))
    warehouse = open_warehouse()
    distinct_orders = sorted(set(collect_orders_as_json(orders)))
    for _ in range(2):
        warehouse.orders.append(orders)
    assert compact_orders(warehouse, days=["none"]) == ["none"]
    for target_class, method_name in ((Folder, "mark"), (CatalogTable, "_point_at")):
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            patch.setattr(target_class, method_name, stop)
            compact_orders(warehouse)
        assert (
            sorted(set(collect_orders_as_json(warehouse.orders.read())))
            == distinct_orders
        )

    # The second attempt failed after writing all its data, so reading the table completed the commit.
    assert compact_orders(warehouse) == []
    assert collect_orders_as_json(warehouse.orders.read()) == distinct_orders
    assert {row.file_count for row in compute_partition_stats(warehouse).collect()} == {
        1
    }

    warehouse.orders.append(orders.limit(1).withColumn("order_id", lit("appended")))
    assert open_warehouse().orders.read().count() == len(distinct_orders) + 1


def test_partition_stats_after_compaction(spark, warehouse):
    line, day = ("p", 1, 1.0), datetime(2024, 5, 6)
    rows = [("a", "c", [line] * 2, 2.0, day, day), ("b", "c", None, math.nan, day, day)]
    rows.append(("u", "c", [line], 4.0, None, day))
    for batch in (rows[:1], rows, rows[1:]):
        warehouse.orders.append(spark.createDataFrame(batch, schemas.LIVE_ORDER))
    compact_orders(warehouse)
    assert collect_sorted_rows(compute_partition_stats(warehouse)) == [
        ("2024-05-06", 2, 2, 2.0, 1),
        ("none", 1, 1, 4.0, 1),
    ]


def test_ledger_records_every_landed_file(spark, tmp_path, warehouse):
    header = b"customer_id,company_name,specialized_industries\n"
    line = make_order_json("o", NOW.isoformat()).encode()
    files = {
        "csv/a.csv": (header + b"1,A,\n1,A,\nshort", ("read", 3, 1, 1, 1)),
        "csv/B.CSV": (header + b"2,B,", ("read", 1, 1, 0, 0)),
        "csv/deep/c.csv.gz": (gzip.compress(header + b"3,C,"), ("read", 1, 1, 0, 0)),
        "csv/no extension": (bz2.compress(header + b"4,D,"), ("read", 1, 1, 0, 0)),
        "csv/cut.gz": (gzip.compress(header, mtime=0)[:9], ("not_utf8", 0, 0, 0, 0)),
        "csv/zero.csv": (b"", ("empty", 0, 0, 0, 0)),
        "csv/notes.txt": (b"hello\nworld", ("bad_header", 1, 0, 0, 1)),
        "csv/_upload.csv": (header + b"5,E,", ("hidden_name", 0, 0, 0, 0)),
        "json/a.json.gz": (
            gzip.compress(b"\n".join([line, b"", line, b"{cut"])),
            ("read", 3, 1, 1, 1),
        ),
        "json/zero": (b"", ("empty", 0, 0, 0, 0)),
        "json/.upload": (line, ("hidden_name", 0, 0, 0, 0)),
    }
    for name, (content, _) in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    land_and_audit_customer_files(
        warehouse, read_csv_files(spark, [f"{tmp_path}/in/csv"])
    )
    land_and_audit_order_history(
        warehouse, read_history_lines(spark, [f"{tmp_path}/in/json"])
    )
    entries = {
        row.file_path.rpartition("/in/")[2]: row[2:]
        for row in warehouse.ledger.read().collect()
    }
    assert entries == {name: entry for name, (_, entry) in files.items()}
    assert collect_sorted_rows(warehouse.raw_customers.read(), "customer_id") == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]
    assert (
        warehouse.rejected_customer_files.read().count() == 5
        and warehouse.rejected_lines.read().count() == 2
    )


@pytest.mark.parametrize(
    "name, step",
    [("account_for_landed_files", "merge"), ("archive_old_orders", "rewrite")],
)
def test_rerun_recovers_from_failure_between_table_writes(
    spark, awkward, open_warehouse, monkeypatch, name, step
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(CatalogTable, step, stop)
        getattr(loading, name)(spark, awkward, open_warehouse())
    assert_matches_sql(
        getattr(loading, name)(spark, awkward, open_warehouse()), name, awkward
    )


def test_archiving_preserves_orders_and_ranking(spark, awkward, orders, warehouse):
    warehouse.orders.take_over(orders.dropDuplicates(["order_id"]))
    assert archive_orders(warehouse, as_of=NOW - timedelta(days=100)) == []
    assert "none" in archive_orders(warehouse, as_of=NOW)
    assert sorted(
        collect_orders_as_json(warehouse.orders.read())
        + collect_orders_as_json(warehouse.orders.archive.read())
    ) == sorted(set(collect_orders_as_json(orders)))
    ranking_df = top_industries(
        warehouse.orders.read(), Snapshot(spark, awkward)["customer_master"], NOW
    )
    assert_matches_sql(ranking_df, "top_3_industries", awkward)


def test_load_archive_and_replay_shuffle_orders_about_once(spark, tmp_path):
    folder = write_snapshot(tmp_path, **generate_bulk_tables())
    initial_bytes = get_shuffle_bytes(spark)
    Snapshot(spark, folder)["live_orders"].repartition("order_id").write.format(
        "noop"
    ).mode("append").save()
    bytes_before_load = get_shuffle_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            loading.archive_old_orders(spark, folder), "archive_old_orders", folder
        )
    assert get_shuffle_bytes(spark) - bytes_before_load < 1.5 * (
        bytes_before_load - initial_bytes
    )


@pytest.mark.parametrize("name", ["archive_old_orders", "backfill_orders_from_history"])
def test_orders_clustered_by_day_load_without_full_shuffle(spark, tmp_path, name):
    rows = generate_bulk_tables(days=3)["live_orders"] + [
        ("new", "c", [], 1.0, NOW, NOW)
    ]
    folder = write_snapshot(tmp_path, live_orders=rows)
    initial_bytes = get_shuffle_bytes(spark)
    Snapshot(spark, folder)["live_orders"].repartition("order_id").write.format(
        "noop"
    ).mode("append").save()
    bytes_before_load = get_shuffle_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(getattr(loading, name)(spark, folder), name, folder)
    assert get_shuffle_bytes(spark) - bytes_before_load < 0.5 * (
        bytes_before_load - initial_bytes
    )


@pytest.mark.parametrize(
    "days, max_keys, most_files", [(2, 1000, 2), (2, 0, 1), (12, 1000, 1)]
)
def test_unsorted_orders_are_deduplicated_into_few_files(
    spark, tmp_path, warehouse, days, max_keys, most_files
):
    rows = generate_bulk_tables(days=days)["live_orders"] + [
        ("undated", None, None, None, None, NOW)
    ]
    random.Random(1).shuffle(rows)
    for file_index, file_rows in enumerate(
        [rows[:5000], rows[5000:5400], rows[5400:5800], rows[5800:]]
    ):
        write_table(
            tmp_path / "live_orders.parquet" / f"{file_index}.parquet",
            "live_orders",
            file_rows,
        )
    input_df = Snapshot(spark, tmp_path)["live_orders"]
    warehouse.orders.take_over(
        deduplicate_orders_low_shuffle(
            input_df, max_keys, by=day_partition("ordered_at")
        ),
        shuffle=False,
    )
    assert sorted(collect_orders_as_json(warehouse.orders.read())) == sorted(
        set(collect_orders_as_json(input_df))
    )
    assert (
        compute_partition_stats(warehouse).agg(F.max("file_count")).first()[0]
        == most_files
    )


@pytest.mark.parametrize("days, tasks", [(15, 1), (16, 2), (40, 3)])
def test_large_row_group_keeps_days_per_task_within_unsorted_write_limit(
    spark, tmp_path, warehouse, days, tasks
):
    rows = [
        (str(n), "c", [], 1.0, NOW + timedelta(days=n // 2000), NOW)
        for n in range(2000 * days)
    ]
    input_df = Snapshot(spark, write_snapshot(tmp_path, live_orders=rows))[
        "live_orders"
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        deduplicated_df = deduplicate_orders_low_shuffle(
            input_df, by=day_partition("ordered_at")
        )
        warehouse.orders.take_over(
            deduplicated_df.withColumn("partition_id", spark_partition_id()),
            shuffle=False,
        )
    days_per_task_df = (
        warehouse.orders.read()
        .groupBy("partition_id")
        .agg(count_distinct("order_day").alias("days"))
    )
    assert [task.days < 16 for task in days_per_task_df.collect()] == [True] * tasks
    assert collect_orders_as_json(warehouse.orders.read()) == collect_orders_as_json(
        input_df
    )
    assert {row.file_count for row in compute_partition_stats(warehouse).collect()} == {
        1
    }


@pytest.mark.parametrize("together", [0, 2000])
def test_unclustered_orders_in_large_row_group_are_shuffled_by_multiple_tasks(
    spark, tmp_path, together
):
    rows = [
        (
            str(n),
            "c",
            [],
            1.0,
            None if n < together else NOW + timedelta(days=n % 40),
            NOW,
        )
        for n in range(30_000)
    ]
    input_df = Snapshot(spark, write_snapshot(tmp_path, live_orders=rows + rows[:100]))[
        "live_orders"
    ]
    partition_id_udf = udf(lambda _: TaskContext.get().partitionId(), "int")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        deduplicated_df = materialize(
            deduplicate_orders_low_shuffle(
                input_df.withColumn("task", partition_id_udf("amount")),
                by=day_partition("ordered_at"),
            )
        )
    assert (
        deduplicated_df.groupBy("task").count().agg(F.max("count")).first()[0]
        < len(rows) / 2
    )
    assert sorted(collect_orders_as_json(deduplicated_df)) == sorted(
        set(collect_orders_as_json(input_df))
    )


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_removes_duplicates_above_and_below_max_keys(orders, max_keys):
    assert (
        sorted(collect_orders_as_json(deduplicate_orders_low_shuffle(orders, max_keys)))
        == sorted(set(collect_orders_as_json(orders)))
        != sorted(collect_orders_as_json(orders))
    )


def test_incremental_repairs_with_failure_match_full_replay(
    spark, awkward, warehouse, monkeypatch
):
    snapshot = Snapshot(spark, awkward)
    loader = RepairLoader(warehouse)
    LiveOrders(warehouse).catch_up(snapshot.stream("order_messages"))
    quarantined_rows = collect_sorted_rows(warehouse.quarantine.read())
    is_early = hour("repaired_at") < 19
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(CatalogTable, "append", stop)
        loader.replay(snapshot["message_repairs"].filter(is_early))
    loader.replay(snapshot["message_repairs"].filter(~is_early))
    assert_matches_sql(loader.outcomes(), "replay_repaired_messages", awkward)
    assert (
        collect_sorted_rows(loader.quarantine(), *warehouse.quarantine.read().columns)
        == quarantined_rows
    )
    assert {row.status for row in loader.outcomes().collect()} == {
        "loaded",
        "duplicate",
        "still_invalid",
        "waiting",
    }
    assert {"no_quarantined_message", "not_utf8"} < {
        row.reason for row in loader.rejected.read().collect()
    }


def test_summary_merge_writes_only_affected_dates_and_enforces_load_order(
    spark, awkward, orders, warehouse
):
    customers_df = Snapshot(spark, awkward)["customer_master"]
    summary = IndustryDailySummary(warehouse)
    is_late = col("ordered_at").cast("date") == "2024-03-10"
    summary.merge(1, orders.filter(~is_late), customers_df)
    with pytest.raises(ValueError, match="Load 2"):
        summary.merge(3, orders, customers_df)
    summary.merge(2, orders.filter(is_late), customers_df)
    written_df = spark.read.parquet(summary.table.versions.latest().folder.path)
    assert {str(row.order_date) for row in written_df.collect()} == {"2024-03-10"}


def test_free_text_timestamp_recovery_is_idempotent(spark, tmp_path, open_warehouse):
    order_timestamps = [
        ("a", "Aug 5 2023"),
        ("b", "Aug 6 2023"),
        ("b", NOW.isoformat()),
        ("c", "soon"),
    ]
    folder = write_snapshot(
        tmp_path / "snapshot",
        order_messages=[
            (0, n, NOW, make_order_json(*fields).encode())
            for n, fields in enumerate(order_timestamps)
        ],
        order_file_lines=[
            ("h", 1, make_order_json("a", "Aug 7 2023")),
            ("h", 2, make_order_json("d", "08/09/2023 10:00")),
        ],
    )
    for _ in range(2):
        report_df = loading.recover_free_text_timestamps(
            spark, folder, open_warehouse()
        )
        assert collect_sorted_rows(report_df, "order_id", "source", "outcome") == [
            ("a", "history", "duplicate"),
            ("a", "message", "recovered"),
            ("b", "message", "duplicate"),
            ("c", "message", "unreadable"),
            ("d", "history", "recovered"),
        ]
        stored_rows = collect_sorted_rows(
            open_warehouse().orders.read(), "order_id", "ordered_at"
        )
        assert stored_rows == [
            ("a", datetime(2023, 8, 5)),
            ("b", NOW),
            ("d", datetime(2023, 8, 9, 10)),
        ]


def test_export_preserves_values_and_declared_key_order(orders, tmp_path):
    def finite_or_none(number):
        return number if number is not None and math.isfinite(number) else None

    export_path = Path(export_orders(orders, str(tmp_path / "export")))
    records = [
        json.loads(line)
        for file in export_path.glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    expected = {
        order_id: {
            "order_id": order_id,
            "customer_id": customer_id,
            "order_lines": order_lines
            and [
                item and {**item, "price": finite_or_none(item["price"])}
                for item in order_lines
            ],
            "amount": finite_or_none(amount),
            "timestamp": ordered_at and ordered_at.isoformat() + "+00:00",
        }
        for order_id, customer_id, order_lines, amount, ordered_at, _ in generate_edge_case_tables()[
            "live_orders"
        ]
    }
    assert len(records) == len(expected)
    assert all(
        list(record.items()) == list(expected[record["order_id"]].items())
        for record in records
    )


def test_export_overwrites_previous_export(spark, orders, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path))
    export_orders(orders, str(tmp_path))
    export_orders(orders.filter("order_id = 'o1'"), str(tmp_path))
    with pytest.raises(Exception, match="on purpose"):
        export_orders(
            orders.withColumn("customer_id", raise_error("on purpose").cast("string")),
            str(tmp_path),
        )
    for recursive in (False, True):
        assert collect_sorted_rows(
            spark.read.json(str(tmp_path), recursiveFileLookup=recursive), "order_id"
        ) == [("o1",)]
    (tmp_path / "notes.txt").write_text("not part of any export")
    assert collect_sorted_rows(read_export(spark, str(tmp_path)), "order_id") == [
        ("o1",)
    ]
    export_orders(orders.limit(0), str(tmp_path))
    assert (
        read_export(spark, str(tmp_path)).isEmpty()
        and (tmp_path / "notes.txt").exists()
    )


def test_outbox_events_round_trip_and_incomplete_orders_are_quarantined(
    spark, orders, tmp_path
):
    outbox = Outbox(spark, str(tmp_path))
    for _ in range(2):
        outbox.add(orders)
    decoded_df = decode_orders(outbox.events.read(), col("value").cast("string"))
    complete_df = orders.join(
        outbox.incomplete.read(), "order_id", "left_anti"
    ).dropDuplicates(["order_id"])
    assert decoded_df.dropna(subset="reason").isEmpty()
    assert collect_sorted_rows(
        decoded_df, *schemas.ORDER_FIELDS
    ) == collect_sorted_rows(complete_df, *schemas.ORDER_FIELDS)


def test_failed_sends_are_reported_and_retried(spark, orders, tmp_path, monkeypatch):
    outbox = Outbox(spark, str(tmp_path))
    topic = Topic("broker.invalid:9092")
    sent_counts = []
    outbox.add(orders)
    pending_count = outbox.pending().count()

    monkeypatch.setattr(
        Topic,
        "send",
        lambda self, events: events.select(raise_error("refused")).collect(),
    )
    with pytest.raises(SendError, match=f"{pending_count} events"):
        outbox.send(topic)
    assert (
        outbox.failed.read().filter(col("error").contains("refused")).count()
        == outbox.pending().count()
        == pending_count
    )

    monkeypatch.setattr(
        Topic, "send", lambda self, events: sent_counts.append(events.count())
    )
    for _ in range(2):
        outbox.send(topic)
    assert sent_counts == [pending_count, 0]
