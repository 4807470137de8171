"""Sales reports on order lines, products and individual customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.analytics import baskets, customers, products
from sectorpulse.sources.snapshot import Snapshot


def order_lines_priced(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order line with its product name and list price."""
    tables = Snapshot(spark, folder)
    return products.get_priced_lines(tables["live_orders"], tables["product_catalog"])


def reprice_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculate each order's amount at catalog prices."""
    tables = Snapshot(spark, folder)
    return products.repriced_orders(tables["live_orders"], tables["product_catalog"])


def industry_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most purchased products for each industry."""
    tables = Snapshot(spark, folder)
    return products.get_top_products_by_industry(
        tables["live_orders"], tables["customer_master"], tables["product_catalog"]
    )


def top_product_movers(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the 20 products whose volume in the last 24 hours deviates most from their daily average."""
    tables = Snapshot(spark, folder)
    return products.get_top_product_movers(
        tables["live_orders"], tables["product_catalog"], as_of
    )


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, with their lift."""
    return baskets.find_frequent_pairs(Snapshot(spark, folder)["live_orders"])


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together."""
    return baskets.find_frequent_itemsets(Snapshot(spark, folder)["live_orders"])


def customer_order_profile(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each customer's totals, favourite product and change in order activity."""
    tables = Snapshot(spark, folder)
    return customers.build_customer_profiles(
        tables["live_orders"], tables["customer_master"], as_of
    )


def approx_heavy_customer_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer-product pairs that account for at least 0.1% of all order lines."""
    return customers.find_heavy_hitter_pairs(Snapshot(spark, folder)["live_orders"])


def approx_similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of customers that buy nearly the same products."""
    return customers.find_similar_customers(Snapshot(spark, folder)["live_orders"])
