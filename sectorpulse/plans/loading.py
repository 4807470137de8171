"""Batch load plans. Each seeds the warehouse from the snapshot, runs its job, and reports on the output tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from sectorpulse.analytics.periods import get_latest_arrival_time
from sectorpulse.flow import run_pipeline
from sectorpulse.functions.numbers import finite_or_null, parse_decimal
from sectorpulse.functions.orders import line_count, order_summary_columns
from sectorpulse.functions.times import DAY, day_partition, moment
from sectorpulse.loading import (
    customers,
    export,
    landing,
    ledger,
    orders,
    products,
    recovery,
    setup,
)
from sectorpulse.loading.repairs import RepairLoader
from sectorpulse.loading.summary import IndustryDailySummary
from sectorpulse.operators.dedup import deduplicate_orders_low_shuffle
from sectorpulse.schemas import CUSTOMER_FIELDS
from sectorpulse.sources.broker import Topic
from sectorpulse.sources.snapshot import Snapshot
from sectorpulse.storage.scratch import create_scratch_folder
from sectorpulse.storage.warehouse import Warehouse
from sectorpulse.streaming.ingest import LiveOrders


def set_up_tables(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create and populate the customer and order tables, and return their row and null counts.

    Setup runs twice so the counts also show that it is idempotent.
    """
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    for _ in range(2):
        setup.set_up_tables(warehouse, tables["customer_master"], tables["live_orders"])
    return setup.table_inventory(warehouse)


def land_customer_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the customer CSV files and return the records added to the raw zone."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.raw_customers.take_over(tables["raw_customers"])
    landing.land_customer_files(warehouse, tables["customer_files"])
    new_records = warehouse.raw_customers.read().join(
        tables["raw_customers"], "record_id", "left_anti"
    )
    return new_records.select(*CUSTOMER_FIELDS, "source_file")


def land_product_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the price list CSV files and return the records added to the raw zone."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.raw_products.take_over(tables["raw_products"])
    landing.land_product_files(warehouse, tables["product_files"])
    new_records = warehouse.raw_products.read().join(
        tables["raw_products"], "record_id", "left_anti"
    )
    price_text = col("price").alias("price_text")
    price = parse_decimal("price").alias("price")
    return new_records.select(
        "product_id", "product_name", price_text, price, "source_file"
    )


def land_order_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the history files as typed orders and return a summary of each order in the raw zone."""
    warehouse = warehouse or Warehouse.temporary(spark)
    landing.land_order_history(warehouse, Snapshot(spark, folder)["order_file_lines"])
    return warehouse.raw_orders.read().select(*order_summary_columns(), "file_path")


def account_for_landed_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land all customer, product and history files, and return each file's outcome from the audit ledger."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.raw_customers.take_over(tables["raw_customers"])
    warehouse.raw_products.take_over(tables["raw_products"])
    ledger.land_and_audit_customer_files(warehouse, tables["customer_files"])
    ledger.land_and_audit_product_files(warehouse, tables["product_files"])
    ledger.land_and_audit_order_history(warehouse, tables["order_file_lines"])
    return warehouse.ledger.read()


def load_cleansed_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert new customers from the raw zone and return the customer table with an `is_new` flag."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.customers.take_over(tables["customer_master"])
    customers.load_new_customers(warehouse, tables["raw_customers"])
    changes = customers.detect_customer_changes(
        tables["customer_master"], warehouse.customers.read()
    )
    return changes.withColumn("is_new", col("outcome") == "inserted").drop("outcome")


def upsert_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest raw records into the customer table and return the outcome for each customer."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.customers.take_over(tables["customer_master"])
    customers.upsert_customers(warehouse, tables["raw_customers"])
    return customers.detect_customer_changes(
        tables["customer_master"], warehouse.customers.read()
    )


def upsert_product_catalog(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest valid price list records into the catalog and return the outcome for each product."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.products.take_over(tables["product_catalog"])
    products.upsert_products(warehouse, tables["raw_products"])
    return products.detect_product_changes(
        tables["product_catalog"], warehouse.products.read()
    )


def customer_industry_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and return the SCD Type 2 history of each customer's industries."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return customers.rebuild_industry_history(
        warehouse, Snapshot(spark, folder)["raw_customers"]
    )


def product_price_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and return the SCD Type 2 history of each product's list price."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return products.rebuild_price_history(
        warehouse, Snapshot(spark, folder)["raw_products"]
    )


def backfill_orders_from_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the curated order table from the history files and return all orders with their origin."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.orders.take_over(
        deduplicate_orders_low_shuffle(
            tables["live_orders"], by=day_partition("ordered_at")
        ),
        shuffle=False,
    )
    orders.backfill_orders(warehouse, tables["order_file_lines"])
    return warehouse.orders.read().select(
        "order_id",
        when(isnull("enqueued_at"), "history").otherwise("live").alias("origin"),
        "customer_id",
        "ordered_at",
        finite_or_null("amount").alias("amount"),
        line_count().alias("line_count"),
    )


def recover_free_text_timestamps(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load messages and history, recover orders rejected for invalid timestamps, and return each order's outcome."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    LiveOrders(warehouse).catch_up(tables.stream("order_messages"))
    orders.backfill_orders(warehouse, tables["order_file_lines"])
    return recovery.recover_orders(warehouse)


def replay_repaired_messages(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load messages, replay the quarantined ones with operator-supplied repairs, and return their outcomes."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    LiveOrders(warehouse).catch_up(tables.stream("order_messages"))
    repair_loader = RepairLoader(warehouse)
    repair_loader.replay(tables["message_repairs"])
    return repair_loader.outcomes()


def archive_old_orders(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Archive orders no longer needed for the ranking and return each order's storage location.

    All orders are replayed after archiving, so the result also shows that archived orders are not reinserted.
    """
    live_orders = Snapshot(spark, folder)["live_orders"]
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.orders.take_over(
        deduplicate_orders_low_shuffle(live_orders, by=day_partition("ordered_at")),
        shuffle=False,
    )
    orders.archive_orders(warehouse, as_of)
    warehouse.orders.add_missing(deduplicate_orders_low_shuffle(live_orders))
    return orders.read_stored_orders(warehouse).select(
        "order_id",
        "stored_in",
        coalesce("ordered_at", "enqueued_at").cast("date").alias("order_date"),
        "customer_id",
        finite_or_null("amount").alias("amount"),
        line_count().alias("line_count"),
    )


def refresh_industry_daily(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the daily industry summary in three incremental loads: up to a week ago, up to a day ago, and the last day."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    live_orders = tables["live_orders"]
    summary = IndustryDailySummary(warehouse)
    as_of = moment(get_latest_arrival_time(live_orders))
    arrival = col("enqueued_at")
    load_filters = (
        arrival <= as_of - 7 * DAY,
        (arrival > as_of - 7 * DAY) & (arrival <= as_of - DAY),
        arrival > as_of - DAY,
    )
    for load_no, load_filter in enumerate(load_filters, start=1):
        summary.merge(
            load_no, live_orders.filter(load_filter), tables["customer_master"]
        )
    return summary.read()


def export_order_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export orders to `target` as JSON Lines and read the files back."""
    target = target or create_scratch_folder(spark).path
    export.export_orders(Snapshot(spark, folder)["live_orders"], target)
    return _select_export_columns(export.read_export(spark, target), "json_line")


def publish_order_events(
    spark: SparkSession,
    folder: str,
    outbox_folder: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Write complete orders to an outbox as events, publish them to `topic` if given, and return the decoded events."""
    outbox = export.Outbox(spark, outbox_folder or create_scratch_folder(spark).path)
    outbox.add(Snapshot(spark, folder)["live_orders"])
    if topic is not None:
        outbox.send(topic)
    return _select_export_columns(outbox.decoded(), "message_text")


def industry_ranking_end_to_end(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the full pipeline on the snapshot's customer files and messages, and return the top three industries."""
    tables = Snapshot(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    return run_pipeline(
        warehouse,
        tables["customer_files"],
        tables.stream("order_messages"),
        tables["customer_master"],
    )


def _select_export_columns(decoded: DataFrame, text: str) -> DataFrame:
    return decoded.select(
        "order_id",
        "customer_id",
        "amount",
        line_count().alias("line_count"),
        "timestamp_text",
        text,
    )
