"""Market basket analysis. A basket is the set of distinct products in an order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    explode,
    lit,
    size,
    try_divide,
)

from sectorpulse.functions.orders import distinct_product_ids
from sectorpulse.operators.itemsets import frequent_itemsets, frequent_pairs


def find_frequent_pairs(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Find product pairs in at least `min_orders` baskets, with their `lift` (observed / expected co-occurrence)."""
    marginal_product = col("orders_a").cast("double") * col("orders_b")
    return (
        frequent_pairs(_explode_basket_items(orders), min_orders)
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn(
            "lift",
            col("pair_orders") * float(_count_baskets(orders)) / marginal_product,
        )
    )


def find_frequent_itemsets(
    orders: DataFrame, min_orders: int = 10, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find itemsets of two or more products that meet both the `min_orders` and `min_support` thresholds."""
    basket_count = _count_baskets(orders)
    return frequent_itemsets(
        _explode_basket_items(orders),
        max(min_orders, math.ceil(basket_count * min_support)),
    ).select(
        array_join("items", ";").alias("product_set"),
        size("items").alias("set_size"),
        col("count").alias("order_count"),
        try_divide("count", lit(basket_count)).alias("support"),
    )


def _explode_basket_items(orders: DataFrame) -> DataFrame:
    return orders.select(
        col("order_id").alias("basket_id"),
        explode(distinct_product_ids()).alias("item"),
    )


def _count_baskets(orders: DataFrame) -> int:
    return (
        orders.filter(array_min("order_lines.product_id").isNotNull())
        .select("order_id")
        .distinct()
        .count()
    )
