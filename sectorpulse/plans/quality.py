"""Data quality reports for files, customers, orders and the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sectorpulse.quality import customers, drift, feed, files, orders, prices
from sectorpulse.schemas import CUSTOMER_FIELDS, PRODUCT_FIELDS
from sectorpulse.sources.snapshot import Snapshot


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each customer and product file's status, record counts and the file it duplicates, if any."""
    tables = Snapshot(spark, folder)
    customer_audit = files.audit_csv_files(tables["customer_files"], CUSTOMER_FIELDS)
    product_audit = files.audit_csv_files(tables["product_files"], PRODUCT_FIELDS)
    labelled_customer_audit = customer_audit.select(
        lit("customers").alias("dataset"), "*"
    )
    return labelled_customer_audit.union(product_audit.select(lit("products"), "*"))


def history_order_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Report how evenly orders are spaced per history file and day."""
    return files.history_cadence(Snapshot(spark, folder)["order_file_lines"])


def reconcile_history_with_live(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the history files against the live orders table, per day."""
    tables = Snapshot(spark, folder)
    return files.reconcile_history(tables["live_orders"], tables["order_file_lines"])


def customer_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report customers with multiple raw records, whether exact duplicates or conflicting."""
    return customers.duplicate_report(Snapshot(spark, folder)["raw_customers"])


def industry_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """List the spelling variants of each industry label in the raw data."""
    return customers.label_variants(Snapshot(spark, folder)["raw_customers"])


def unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders excluded from analysis due to a missing customer, and flag customers found in the raw zone."""
    tables = Snapshot(spark, folder)
    return customers.unknown_customers(
        tables["live_orders"], tables["customer_master"], tables["raw_customers"]
    )


def similar_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer pairs whose names are within an edit distance of two."""
    return customers.find_similar_names(Snapshot(spark, folder)["customer_master"])


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids that resolve to the same company by name."""
    return customers.identity_groups(Snapshot(spark, folder)["raw_customers"])


def order_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose amount differs from their line total or cannot be checked."""
    return orders.amount_mismatches(Snapshot(spark, folder)["live_orders"])


def order_bounds_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with a line count outside 1 to 100 or a volume outside 0 to 100."""
    return orders.bounds_violations(Snapshot(spark, folder)["live_orders"])


def order_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily scorecard of all order validation rules."""
    tables = Snapshot(spark, folder)
    return orders.daily_scorecard(
        tables["live_orders"], tables["customer_master"], tables["product_catalog"]
    )


def double_submitted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that a customer resubmitted under a new id within a minute."""
    return orders.find_duplicate_submissions(Snapshot(spark, folder)["live_orders"])


def line_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare charged prices with the catalog price, per product."""
    tables = Snapshot(spark, folder)
    return prices.catalog_price_deviations(
        tables["live_orders"], tables["product_catalog"]
    )


def line_price_as_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compare charged prices with the list price in effect at order time, per product."""
    tables = Snapshot(spark, folder)
    return prices.historic_price_deviations(
        tables["live_orders"], tables["raw_products"]
    )


def unknown_and_unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that appear only in orders or only in the catalog."""
    tables = Snapshot(spark, folder)
    return prices.unmatched_products(tables["live_orders"], tables["product_catalog"])


def orders_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Compare orders per minute with the feed's target rate."""
    return feed.orders_per_minute(Snapshot(spark, folder)["live_orders"])


def daily_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily order counts with the expected range."""
    return feed.daily_volume(Snapshot(spark, folder)["live_orders"])


def order_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delay between order time and arrival at the broker, per day."""
    return feed.arrival_delays(Snapshot(spark, folder)["live_orders"])


def message_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset gaps in each partition, which may indicate lost messages."""
    return feed.offset_gaps(Snapshot(spark, folder)["order_messages"])


def order_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders that the broker delivered more than once."""
    return feed.redeliveries(Snapshot(spark, folder)["order_messages"])


def message_outcomes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's messages by outcome: new order, duplicate or invalid."""
    return feed.message_outcomes(Snapshot(spark, folder)["order_messages"])


def order_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and types in each day's order messages, flagging new and undeclared ones."""
    return drift.schema_drift(Snapshot(spark, folder)["order_messages"])
