"""Test that streaming jobs match the batch result despite out-of-order input, failures and restarts.

The malformed payloads in this module are synthetic.
"""

import random
import time
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException

from sectorpulse import schemas
from sectorpulse.analytics.change import top_industries
from sectorpulse.loading.orders import archive_orders, compute_partition_stats
from sectorpulse.plans import streams
from sectorpulse.sources.snapshot import Snapshot
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.tables import CatalogTable
from sectorpulse.streaming.customers import (
    AmountAlerts,
    CustomerSessions,
    CustomerTotals,
)
from sectorpulse.streaming.industries import (
    IndustryHourly,
    IndustryRanking,
    IndustrySlidingDay,
)
from sectorpulse.streaming.ingest import LiveOrders, NewCustomerLoader, order_stream
from sectorpulse.streaming.live_tables import LiveTables
from sectorpulse.streaming.orders import (
    DistinctOrders,
    EnrichedOrders,
    PendingOrders,
    union_orders_and_customer_records,
)
from sectorpulse.streaming.topic import FeedGaps, TopicLog, TopicThroughput
from tests.awkward_data import generate_edge_case_tables
from tests.bulk_data import generate_bulk_tables
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    assert_same_rows,
    make_order_json,
    recorded_executions,
    collect_sorted_rows,
    count_scanned_rows,
    get_shuffle_bytes,
    stop,
    write_table,
)

STREAMED_TABLES = ("live_orders", "order_messages", "customer_files", "raw_customers")
STREAMING_PLANS = [
    name
    for name in vars(streams)
    if name.startswith(("stream_", "consume_", "quarantine_", "publish_"))
]
NOON = datetime(2024, 5, 1, 12)


class StreamingSnapshot:
    """A snapshot that simulates streaming input by appending one file at a time to its tables."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.tables = Snapshot(spark, folder)
        self.files = 0

    def add(self, table, rows):
        self.files += 1
        write_table(
            self.folder / f"{table}.parquet" / f"{self.files}.parquet", table, rows
        )

    def add_orders(self, *orders):
        """Append orders and return the order stream.

        Each order is (order ID, amount, order time, enqueue time), with times in minutes after noon.
        """
        timestamps = [
            NOON + timedelta(minutes=minutes)
            for order in orders
            for minutes in order[2:]
        ]
        self.add(
            "live_orders",
            [
                (o[0], "c", [], o[1], *timestamps[2 * n : 2 * n + 2])
                for n, o in enumerate(orders)
            ],
        )
        return self.tables.stream("live_orders")


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingSnapshot(spark, tmp_path / "feed")


@pytest.fixture
def glass_customer(spark):
    schema = (
        "customer_id string, company_name string, specialized_industries array<string>"
    )
    return spark.createDataFrame([("c", "C", ["Glass"])], schema)


@contextmanager
def running(job, stream):
    """Run the job within the context, yielding a function that blocks until all available input is processed."""
    query = job.start(stream, every=timedelta(milliseconds=50))
    try:
        query.processAllAvailable()
        yield query.processAllAvailable
    finally:
        query.stop()


def make_message(offset_no, order_id, ordered_at=NOON, amount=1):
    return (
        0,
        offset_no,
        NOON,
        make_order_json(order_id, ordered_at.isoformat(), amount).encode(),
    )


def delete_checkpoint_commit(warehouse, batch_id):
    """Delete a batch's commit log entries to simulate a crash between its writes and its commit."""
    commits = list(Path(warehouse.checkpoints.path).glob(f"*/commits/*{batch_id}*"))
    assert commits
    for commit in commits:
        commit.unlink()


@pytest.mark.parametrize("name", STREAMING_PLANS)
def test_result_is_independent_of_batching_arrival_order_and_restarts(
    spark, awkward, feed, open_warehouse, name
):
    tables = generate_edge_case_tables()
    plan = getattr(streams, name)
    feed.add("customer_master", tables["customer_master"])
    for table in STREAMED_TABLES:
        random.Random(5).shuffle(tables[table])
    for batch_index in range(3):
        for table in STREAMED_TABLES:
            feed.add(table, tables[table][batch_index::3])
        warehouse = open_warehouse()
        result = plan(spark, str(feed.folder), warehouse)
        if batch_index == 1:
            delete_checkpoint_commit(warehouse, batch_id=1)
    assert assert_matches_sql(result, name, awkward) > 0


@pytest.mark.parametrize(
    "name, table_class, step",
    [
        ("stream_live_orders", CatalogTable, "rewrite"),
        ("stream_new_customer_files", CatalogTable, "rewrite"),
        ("stream_top_3_industries", PartitionedTable, "replace"),
        ("stream_industry_hourly", IndustryHourly, "sum_by_hour"),
        ("stream_ranking_follows_customers", IndustryRanking, "sum_by_hour"),
        ("stream_amount_alerts", PartitionedTable, "replace"),
    ],
)
def test_partially_written_batch_completes_on_restart(
    spark, awkward, feed, warehouse, monkeypatch, name, table_class, step
):
    tables = generate_edge_case_tables()
    plan = getattr(streams, name)
    feed.add("customer_master", tables["customer_master"])
    for table in STREAMED_TABLES:
        feed.add(table, tables[table][1::2])
    plan(spark, str(feed.folder), warehouse)
    for table in STREAMED_TABLES:
        feed.add(table, tables[table][0::2])
    with monkeypatch.context() as patch, pytest.raises(
        (InjectedFailure, StreamingQueryException), match="stopped by the test"
    ):
        patch.setattr(table_class, step, stop)
        plan(spark, str(feed.folder), warehouse)
    assert_matches_sql(plan(spark, str(feed.folder), warehouse), name, awkward)


@pytest.mark.parametrize(
    "name, job_class",
    [
        ("stream_orders_with_customers", EnrichedOrders),
        ("stream_top_3_industries", IndustryRanking),
    ],
)
def test_processes_multiple_micro_batches_in_one_run(
    spark, awkward, feed, warehouse, name, job_class
):
    orders = sorted(generate_edge_case_tables()["live_orders"], key=lambda row: row[-1])
    for start in range(0, len(orders), 500):
        feed.add("live_orders", orders[start : start + 500])
    job = job_class(
        warehouse, customers=lambda: Snapshot(spark, awkward)["customer_master"]
    )
    query = job.start(feed.tables.stream("live_orders", maxFilesPerTrigger="1"))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_matches_sql(job.read(), name, awkward)


def test_late_order_merges_two_sessions(feed, warehouse):
    job = CustomerSessions(warehouse)
    assert (
        job.catch_up(feed.add_orders(("a", 1.0, 0, 0), ("b", 2.0, 60, 60))).count() == 2
    )
    sessions = job.catch_up(
        feed.add_orders(("late", 4.0, 30, 99_999), ("a", 1.0, 0, 0))
    )
    assert collect_sorted_rows(sessions) == [
        ("c", NOON, NOON + timedelta(hours=1), 3, 7.0)
    ]


def test_alert_is_retracted_when_late_order_raises_baseline(feed, warehouse):
    job = AmountAlerts(warehouse)
    baseline_orders = [(f"o{n}", 10.0, n, n) for n in range(5)]
    assert collect_sorted_rows(
        job.catch_up(feed.add_orders(*baseline_orders, ("big", 51.0, 9, 9))), "order_id"
    ) == [("big",)]
    assert job.catch_up(feed.add_orders(("missing", 20.0, 6, 6))).isEmpty()


def test_hourly_window_closes_after_deadline_and_counts_late_orders_separately(
    feed, warehouse, glass_customer
):
    job = IndustryHourly(warehouse, customers=lambda: glass_customer)
    deadline = 25 * 60
    assert job.catch_up(
        feed.add_orders(("a", 1.0, 0, 0), ("just", 2.0, 59, deadline))
    ).isEmpty()
    closed_df = job.catch_up(feed.add_orders(("no amount", None, 0, deadline + 1)))
    assert collect_sorted_rows(closed_df) == [("Glass", NOON, 2, 3.0, 0, 0.0)]
    restated_df = job.catch_up(feed.add_orders(("late", 4.0, 5, deadline + 2)))
    assert collect_sorted_rows(restated_df) == [("Glass", NOON, 2, 3.0, 1, 4.0)]


def test_running_job_picks_up_new_customers_and_output_stays_readable(
    feed, warehouse, glass_customer
):
    job = EnrichedOrders(warehouse)
    query = job.start(
        feed.add_orders(("early", 1.0, 0, 0)), every=timedelta(milliseconds=100)
    )
    try:
        query.processAllAvailable()
        assert job.read().isEmpty()
        warehouse.customers.append(glass_customer)
        feed.add_orders(("later", 1.0, 1, 1))
        query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "order_id", "industries") == [
            ("later", "Glass")
        ]
    finally:
        query.stop()


def test_state_ttl_expires_ids_without_dropping_late_orders(feed, warehouse):
    job = DistinctOrders(warehouse, remember=timedelta(milliseconds=1))
    job.catch_up(feed.add_orders(("a", 1.0, 0, 0), ("a", 1.0, 0, 0)))
    time.sleep(0.01)
    job.catch_up(feed.add_orders(("years late", 1.0, -(10**6), -(10**6))))
    orders = job.catch_up(feed.add_orders(("a", 1.0, 0, 0)))
    assert collect_sorted_rows(orders, "order_id") == [("a",), ("a",), ("years late",)]


def test_deduplicates_regardless_of_lateness_or_order_date(feed, warehouse):
    feed.add("order_messages", [make_message(0, "o")])
    with running(
        job := LiveOrders(warehouse), feed.tables.stream("order_messages")
    ) as process_available:
        for offset_no, days in ((1, 0), (2, 90)):
            payload = make_order_json(
                "o", (NOON + timedelta(days=days)).isoformat()
            ).encode()
            feed.add(
                "order_messages", [(0, offset_no, NOON + timedelta(days=90), payload)]
            )
            process_available()
            assert collect_sorted_rows(job.read(), "offset_no") == [(0,)]


def test_late_earlier_offset_replaces_order_immediately_and_partitions_are_compacted(
    feed, warehouse
):
    job = LiveOrders(warehouse)
    job.compact_every = 4
    deliveries = [
        (4, "o", "2023-04-02"),
        (6, "p", "2023-05-01"),
        (7, "q", "2023-05-01"),
    ]
    feed.add("order_messages", [make_message(5, "o", datetime(2023, 4, 1), amount=99)])
    with running(job, feed.tables.stream("order_messages")) as process_available:
        for count, (offset_no, order_id, day) in enumerate(deliveries, 1):
            feed.add(
                "order_messages",
                [make_message(offset_no, order_id, datetime.fromisoformat(day))],
            )
            process_available()
            assert (
                collect_sorted_rows(job.read(), "offset_no", "order_id", "order_day")
                == deliveries[:count]
            )
    assert collect_sorted_rows(
        compute_partition_stats(warehouse), "row_count", "total_amount", "file_count"
    ) == [(1, 1.0, 1), (2, 2.0, 1)]


def test_late_arriving_first_record_replaces_customer_immediately(feed, warehouse):
    header = ",".join(schemas.CUSTOMER_FIELDS)
    feed.add("customer_files", [("b.csv", NOON, f"{header}\nc,Second,")])
    with running(
        job := NewCustomerLoader(warehouse), feed.tables.stream("customer_files")
    ) as process_available:
        feed.add("customer_files", [("a.csv", NOON, f"{header}\nc,First,")])
        process_available()
        assert collect_sorted_rows(job.read(), "company_name") == [("First",)]


def test_deduplicates_against_orders_loaded_or_archived_by_other_jobs(
    spark, feed, warehouse
):
    def load_order(order_id, ordered_at):
        warehouse.orders.add_missing(
            spark.createDataFrame(
                [(order_id, "c", [], 7.0, ordered_at, NOON)], schemas.LIVE_ORDER
            )
        )

    def stream_orders(*order_ids):
        feed.add(
            "order_messages",
            [
                make_message(n, order_id)
                for n, order_id in enumerate(order_ids, 10 * feed.files)
            ],
        )
        return collect_sorted_rows(
            LiveOrders(warehouse).catch_up(feed.tables.stream("order_messages")),
            "order_id",
            "amount",
        )

    load_order("archived", datetime(2020, 1, 1))
    load_order("undated", None)
    assert archive_orders(warehouse) == ["2020-01-01"]
    assert stream_orders("new") == [("new", 1.0), ("undated", 7.0)]
    load_order("since", datetime(2024, 4, 1))
    assert stream_orders("archived", "undated", "since") == [
        ("new", 1.0),
        ("since", 7.0),
        ("undated", 7.0),
    ]


@pytest.mark.parametrize(
    "name, job_class",
    [
        ("stream_top_3_industries", IndustryRanking),
        ("stream_industry_hourly", IndustryHourly),
        ("stream_industry_sliding_day", IndustrySlidingDay),
    ],
)
def test_industry_aggregates_reflect_customer_upserts(
    spark, awkward, feed, warehouse, name, job_class
):
    orders = generate_edge_case_tables()["live_orders"]
    tables = Snapshot(spark, awkward)
    warehouse.customers.append(
        spark.createDataFrame([("c00", "", ["Gone", "Glass"])], schemas.CUSTOMER)
    )
    feed.add("live_orders", orders[1::2])
    with running(
        job := job_class(warehouse), feed.tables.stream("live_orders")
    ) as process_available:
        feed.add("live_orders", orders[::2])
        process_available()
        warehouse.customers.merge(tables["customer_master"])
        feed.add("live_orders", orders[:1])
        process_available()
    assert_matches_sql(job.read(), name, awkward)
    if job_class is IndustryRanking:
        expected = top_industries(tables["live_orders"], warehouse.customers.read())
        assert_same_rows(
            collect_sorted_rows(job.read().drop("as_of")), collect_sorted_rows(expected)
        )


@pytest.mark.parametrize(
    "job_class, most_days",
    [
        (LiveOrders, 0),
        (FeedGaps, 2),
        (CustomerSessions, 2),
        (PendingOrders, 2),
        (IndustryHourly, 1),
        (IndustrySlidingDay, 3),
        (IndustryRanking, 35),
        (AmountAlerts, 12),
    ],
)
def test_single_row_batch_scans_only_required_partitions(
    spark, feed, warehouse, glass_customer, job_class, most_days
):
    def publish_orders(timestamps):
        customer_id = "stranger" if job_class is PendingOrders else "c"
        feed.add(
            "live_orders",
            [(str(ts), customer_id, [], 1.0, ts, ts) for ts in timestamps],
        )
        feed.add(
            "order_messages",
            [
                (0, int(ts.timestamp()), ts, make_message(0, str(ts), ts)[3])
                for ts in timestamps
            ],
        )

    rows_per_day, days = 20, 80
    publish_orders(
        [NOON - timedelta(days=n / rows_per_day) for n in range(rows_per_day * days)]
    )
    stream = feed.tables.stream(
        "order_messages" if job_class in (LiveOrders, FeedGaps) else "live_orders"
    )
    if job_class is PendingOrders:
        feed.add("raw_customers", [(1, "stranger", "", "", "f", NOON)])
        stream = union_orders_and_customer_records(
            stream, feed.tables.stream("raw_customers")
        )
    with running(
        job_class(warehouse, customers=lambda: glass_customer), stream
    ) as process_available:
        with recorded_executions(spark) as executions:
            publish_orders([NOON + timedelta(hours=1)])
            process_available()
    assert 0 < count_scanned_rows(spark, executions) <= (most_days + 1) * rows_per_day


def test_live_tables_are_queryable_in_sql_while_running_and_after_reopening(
    spark, feed, open_warehouse, glass_customer
):
    def query_ranking(warehouse):
        name = warehouse.curated_name("industry_ranking")
        return collect_sorted_rows(
            spark.sql(f"SELECT industry, change_in_24_hours FROM {name}")
        )

    feed.add("raw_customers", [])
    live_tables = LiveTables(open_warehouse(), customers=lambda: glass_customer)
    orders = feed.add_orders(("old", 2.0, -3000, 0))
    customer_records = feed.tables.stream("raw_customers")
    with live_tables.running(
        orders, customer_records, every=timedelta(milliseconds=50)
    ) as queries:
        assert query_ranking(live_tables.warehouse) == []
        feed.add_orders(("new", 3.0, 0, 0))
        for query in queries:
            query.processAllAvailable()
        assert query_ranking(live_tables.warehouse) == [("Glass", 0.5)]
    reopened_tables = LiveTables(open_warehouse())
    reopened_tables.publish()
    assert query_ranking(reopened_tables.warehouse) == [("Glass", 0.5)]
    assert collect_sorted_rows(reopened_tables.control_totals()) == collect_sorted_rows(
        live_tables.control_totals()
    )


def test_live_tables_share_deduplication_state(
    feed, warehouse, glass_customer, monkeypatch
):
    feed.add("raw_customers", [])
    orders = feed.add_orders(("o", 2.0, 0, 0), ("o", 2.0, 0, 0))
    customer_records = feed.tables.stream("raw_customers")
    live_tables = LiveTables(warehouse, customers=lambda: glass_customer)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(AmountAlerts, "update", stop)
        live_tables.run(orders, customer_records)
    live_tables.run(orders, customer_records)
    assert collect_sorted_rows(CustomerSessions(warehouse).read()) == [
        ("c", NOON, NOON, 1, 2.0)
    ]
    assert len(list(Path(warehouse.checkpoints.path).glob("*/state"))) == 1
    with pytest.raises(ValueError, match="Resume them together"):
        CustomerSessions(warehouse).start(orders)


def test_standalone_job_resumes_as_part_of_live_tables(feed, warehouse, glass_customer):
    feed.add("raw_customers", [])
    for i in range(2):
        CustomerSessions(warehouse).catch_up(feed.add_orders((f"o{i}", 2.0, 0, 0)))
    orders = feed.add_orders(("o1", 2.0, 0, 0), ("o2", 2.0, 0, 0))
    LiveTables(warehouse, customers=lambda: glass_customer).run(
        orders, feed.tables.stream("raw_customers")
    )
    assert collect_sorted_rows(CustomerSessions(warehouse).read()) == [
        ("c", NOON, NOON, 3, 6.0)
    ]
    assert collect_sorted_rows(
        IndustryHourly(warehouse).hours.read(), "order_count", "total_amount"
    ) == [(3, 6.0)]


def test_large_journal_append_is_idempotent_and_avoids_shuffle(spark, feed, warehouse):
    feed.add(
        "live_orders",
        generate_bulk_tables(order_count=4000, days=2)["live_orders"][:4000],
    )
    batch_df = feed.tables["live_orders"]
    days = {"2024-03-01", "2024-03-02"}
    journal = AmountAlerts(warehouse).journal
    shuffle_bytes_before = get_shuffle_bytes(spark)
    journal.append_batch(batch_df, 0, days)
    assert get_shuffle_bytes(spark) - shuffle_bytes_before < 1000
    journal.append_batch(batch_df, 0, days)
    assert collect_sorted_rows(
        journal.read_days(days), "order_id"
    ) == collect_sorted_rows(batch_df, "order_id")


def test_running_totals_can_consume_message_stream(feed, warehouse):
    payloads = [make_order_json("o", NOON.isoformat(), 5).encode()] * 2 + [b"{cut"]
    feed.add(
        "order_messages",
        [(0, offset_no, NOON, payload) for offset_no, payload in enumerate(payloads)],
    )
    totals = CustomerTotals(warehouse).catch_up(
        order_stream(feed.tables.stream("order_messages"))
    )
    assert collect_sorted_rows(totals) == [("c", 1, 5.0, NOON, "o", NOON, 5.0)]


def test_running_aggregates_are_stored_as_plain_parquet_with_one_row_per_key(
    spark, feed, warehouse
):
    for i in range(2):
        totals = CustomerTotals(warehouse).catch_up(
            feed.add_orders((f"o{i}", 5.0, 0, 0))
        )
        feed.add("order_messages", [(0, i, NOON, b"text")])
        throughput = TopicThroughput(warehouse).catch_up(
            feed.tables.stream("order_messages")
        )
    totals, throughput = (
        spark.read.parquet(*map(unquote, df.inputFiles()))
        for df in (totals, throughput)
    )
    assert collect_sorted_rows(totals, "customer_id", "total_amount") == [("c", 10.0)]
    assert collect_sorted_rows(throughput, "minute_start", "message_count") == [
        (NOON, 2)
    ]


def test_topic_log_reports_decoding_errors(feed, warehouse):
    feed.add(
        "order_messages",
        [(0, 1, NOON, b"\xff"), (0, 2, NOON, b"text"), (0, 3, NOON, None)],
    )
    query = TopicLog(warehouse).start(feed.tables.stream("order_messages"))
    query.awaitTermination()
    assert query.lastProgress.observedMetrics["messages"].errors == 1
