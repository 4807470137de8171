"""Customer-level purchase analytics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sectorpulse.analytics.periods import Periods
from sectorpulse.functions.numbers import sum_or_zero
from sectorpulse.functions.orders import is_measurable
from sectorpulse.operators.dedup import explode_distinct_orders, deduplicate_orders
from sectorpulse.operators.joins import KeyFilter
from sectorpulse.operators.set_similarity import find_similar_sets
from sectorpulse.storage.scratch import materialize


def explode_purchases(orders: DataFrame, *columns: str) -> DataFrame:
    """Return customer_id, product_id and `columns` for each line with both ids. Orders are not deduplicated."""
    lines = orders.select(
        "customer_id", explode("order_lines.product_id").alias("product_id"), *columns
    )
    return lines.filter(col("customer_id").isNotNull() & col("product_id").isNotNull())


def build_customer_profiles(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build a profile for each customer: totals, top product by line count, and mean order amount per period."""
    baseline_start, recent_start, recent_end = Periods.of(orders, as_of).bounds
    ordered_at = col("ordered_at")
    valid_orders = orders.filter(is_measurable())
    totals = (
        deduplicate_orders(valid_orders, "customer_id", "ordered_at", "amount")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("amount").alias("total_amount"),
            F.max(ordered_at).alias("last_ordered_at"),
            avg(
                when(
                    (ordered_at > baseline_start) & (ordered_at <= recent_start),
                    col("amount"),
                )
            ).alias("past_30_days_avg_price"),
            avg(
                when(
                    (ordered_at > recent_start) & (ordered_at <= recent_end),
                    col("amount"),
                )
            ).alias("last_24_hours_avg_price"),
        )
    )
    product_stats = (
        _count_lines_by_customer_product(valid_orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("product_count"),
            min_by("product_id", struct(-col("count"), "product_id")).alias(
                "top_product_id"
            ),
        )
    )
    return (
        customers.join(totals, "customer_id", "left")
        .join(product_stats, "customer_id", "left")
        .select(
            "customer_id",
            zeroifnull("order_count").alias("order_count"),
            zeroifnull("total_amount").alias("total_amount"),
            "last_ordered_at",
            zeroifnull("product_count").alias("product_count"),
            "top_product_id",
            "past_30_days_avg_price",
            "last_24_hours_avg_price",
        )
    )


def find_heavy_hitter_pairs(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find (customer, product) pairs that make up at least `min_share` of all order lines, with their line counts.

    A pair can only be a heavy hitter if its customer is, and at most 1 / min_share customers qualify. Only their
    lines are counted by product, which gives exact counts without shuffling more data than a sketch would.
    """
    line_count = array_size(array_compact("order_lines.product_id")).alias("lines")
    per_customer = materialize(
        deduplicate_orders(
            orders.dropna(subset="customer_id"), "customer_id", line_count
        )
        .groupBy("customer_id")
        .agg(sum_or_zero("lines").alias("lines"))
    )
    total_lines = lit(per_customer.agg(sum_or_zero("lines")).first()[0]).cast("bigint")
    heavy_hitter_filter = KeyFilter(
        per_customer.filter(try_divide("lines", total_lines) >= min_share),
        ["customer_id"],
    )
    return (
        _count_lines_by_customer_product(heavy_hitter_filter(orders))
        .filter(try_divide("count", total_lines) >= min_share)
        .select(
            "customer_id",
            "product_id",
            col("count").alias("estimated_lines"),
            total_lines.alias("total_lines"),
        )
    )


def find_similar_customers(
    orders: DataFrame, min_ratio: float = 0.6, min_products: int = 8
) -> DataFrame:
    """Find customer pairs whose purchased product sets have a Jaccard similarity of at least `min_ratio`.

    Reported values are exact, but about 1% of qualifying pairs may be missed.
    """
    pairs = find_similar_sets(
        explode_purchases(orders).toDF("owner", "item"),
        threshold=min_ratio,
        min_size=min_products,
    )
    return pairs.toDF("customer_a", "customer_b", "shared_products", "shared_ratio")


def _count_lines_by_customer_product(orders: DataFrame) -> DataFrame:
    lines = explode_distinct_orders(orders, ["product_id"], "customer_id").dropna(
        subset="product_id"
    )
    return lines.groupBy("customer_id", "product_id").count()
