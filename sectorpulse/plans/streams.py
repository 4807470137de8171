"""Streaming jobs. Each streams all available data from a snapshot table and returns the persisted result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sectorpulse.functions.numbers import finite_or_null
from sectorpulse.functions.orders import line_count, order_summary_columns
from sectorpulse.functions.text import concat_industries
from sectorpulse.sources.order_json import payload_size
from sectorpulse.sources.snapshot import Snapshot
from sectorpulse.storage.warehouse import Warehouse
from sectorpulse.streaming.customers import (
    AmountAlerts,
    CustomerSessions,
    CustomerTotals,
)
from sectorpulse.streaming.industries import (
    IndustryHourly,
    IndustryRanking,
    IndustrySlidingDay,
    RankingWithCustomers,
    union_orders_and_customer_changes,
)
from sectorpulse.streaming.ingest import LiveOrders, NewCustomerLoader, Quarantine
from sectorpulse.streaming.job import StreamJob
from sectorpulse.streaming.live_tables import LiveTables
from sectorpulse.streaming.orders import (
    DistinctOrders,
    EnrichedOrders,
    PendingOrders,
    union_orders_and_customer_records,
)
from sectorpulse.streaming.topic import FeedGaps, TopicLog, TopicThroughput


def stream_live_orders(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    **source_options: str
) -> DataFrame:
    """Load deduplicated orders from the messages into the curated table and return a summary of each."""
    orders = _run_catch_up(
        LiveOrders, "order_messages", spark, folder, warehouse, **source_options
    )
    return orders.select(*order_summary_columns(), "enqueued_at")


def quarantine_order_messages(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine messages that cannot be decoded and return them with their rejection reasons."""
    messages = _run_catch_up(Quarantine, "order_messages", spark, folder, warehouse)
    return messages.select(
        "partition_id",
        "offset_no",
        "enqueued_at",
        payload_size().alias("byte_count"),
        "reason",
    )


def stream_new_customer_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert new customers from landing files into the customer table and return the inserted rows."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.customers.take_over(Snapshot(spark, folder)["customer_master"])
    inserted = _run_catch_up(
        NewCustomerLoader, "customer_files", spark, folder, warehouse
    ).dropna(subset="file_path")
    industries = concat_industries("specialized_industries").alias("industries")
    return inserted.select(
        "customer_id", "company_name", industries, col("file_path").alias("source_file")
    )


def stream_dedup_orders(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate replayed orders in the stream."""
    orders = _run_catch_up(DistinctOrders, "live_orders", spark, folder, warehouse)
    amount = finite_or_null("amount").alias("amount")
    num_lines = line_count().alias("line_count")
    return orders.select(
        "order_id", "customer_id", "ordered_at", "enqueued_at", amount, num_lines
    )


def stream_orders_await_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return orders whose customer is not yet loaded, each with the raw customer record that resolved it, if any."""
    tables = Snapshot(spark, folder)
    stream = union_orders_and_customer_records(
        tables.stream("live_orders"), tables.stream("raw_customers")
    )
    return (
        _create_job(PendingOrders, tables, warehouse)
        .catch_up(stream)
        .drop("enqueued_at")
    )


def consume_order_topic(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Log each topic message as text, or mark it as empty or unreadable."""
    return _run_catch_up(TopicLog, "order_messages", spark, folder, warehouse)


def stream_topic_throughput(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the topic's messages and bytes per minute with its target and capacity."""
    return _run_catch_up(TopicThroughput, "order_messages", spark, folder, warehouse)


def stream_feed_silences(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect gaps of more than 15 minutes in which a partition received no messages."""
    return _run_catch_up(FeedGaps, "order_messages", spark, folder, warehouse)


def stream_orders_with_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return orders from known customers, enriched with the customer's name and industries."""
    return _run_catch_up(EnrichedOrders, "live_orders", spark, folder, warehouse)


def stream_industry_hourly(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return finalized hourly windows per industry, with late orders counted separately."""
    return _run_catch_up(IndustryHourly, "live_orders", spark, folder, warehouse)


def stream_industry_sliding_day(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute totals per industry over a 24-hour window that slides hourly."""
    return _run_catch_up(IndustrySlidingDay, "live_orders", spark, folder, warehouse)


def stream_top_3_industries(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the three industries with the largest change, refreshed after each micro-batch."""
    return _run_catch_up(IndustryRanking, "live_orders", spark, folder, warehouse)


def stream_ranking_follows_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank all industries by change, recomputing whenever a raw record adds a customer or updates its industries."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.customers.take_over(tables["customer_master"])
    stream = union_orders_and_customer_changes(
        tables.stream("live_orders"), tables.stream("raw_customers")
    )
    return RankingWithCustomers(warehouse).catch_up(stream)


def stream_customer_totals(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track each customer's running totals and latest order."""
    return _run_catch_up(CustomerTotals, "live_orders", spark, folder, warehouse)


def stream_customer_sessions(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize each customer's orders with a maximum gap of 30 minutes."""
    return _run_catch_up(CustomerSessions, "live_orders", spark, folder, warehouse)


def stream_amount_alerts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return orders whose amount exceeds five times the customer's 30-day mean."""
    return _run_catch_up(AmountAlerts, "live_orders", spark, folder, warehouse)


def publish_live_tables(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the five live tables to the catalog and return row counts and control totals per table and date."""
    tables = Snapshot(spark, folder)
    live_tables = LiveTables(
        warehouse or Warehouse.temporary(spark),
        customers=lambda: tables["customer_master"],
    )
    live_tables.run(tables.stream("live_orders"), tables.stream("raw_customers"))
    return live_tables.control_totals()


def _run_catch_up(
    job: type[StreamJob],
    source: str,
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None,
    **options: str
) -> DataFrame:
    tables = Snapshot(spark, folder)
    return _create_job(job, tables, warehouse).catch_up(
        tables.stream(source, **options)
    )


def _create_job(
    job: type[StreamJob], tables: Snapshot, warehouse: Warehouse | None
) -> StreamJob:
    return job(
        warehouse or Warehouse.temporary(tables.spark),
        customers=lambda: tables["customer_master"],
    )
