"""Validation of order lines against the product catalog and price lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    when,
)

from sectorpulse.analytics.products import get_list_prices
from sectorpulse.functions.numbers import MONEY_TOLERANCE, is_finite, sum_or_zero
from sectorpulse.loading.products import get_valid_prices
from sectorpulse.operators.as_of import as_of_join
from sectorpulse.operators.dedup import explode_distinct_orders
from sectorpulse.operators.joins import skew_safe_join


def catalog_price_deviations(orders: DataFrame, products: DataFrame) -> DataFrame:
    """For each product with a list price, count checked lines, lines charged below or above it, and affected orders."""
    return (
        skew_safe_join(
            _charged_lines(orders),
            get_list_prices(products).dropna(subset="list_price"),
            ["product_id"],
        )
        .groupBy("product_id", "list_price")
        .agg(
            count("*").alias("checked_lines"),
            count_if(_is_below_list_price()).alias("below_lines"),
            count_if(_is_above_list_price()).alias("above_lines"),
            count_distinct(
                when(_is_below_list_price() | _is_above_list_price(), col("order_id"))
            ).alias("affected_orders"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def historic_price_deviations(orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Count each product's lines by how the charged price compares with the list price in effect at order time."""
    lines = as_of_join(
        _charged_lines(orders.dropna(subset="ordered_at"), "ordered_at").drop(
            "order_id"
        ),
        get_valid_prices(raw_products).withColumnRenamed("price", "list_price"),
        "list_price",
        key="product_id",
        at="ordered_at",
        since="landed_at",
        tie_break="record_id",
    )
    return lines.groupBy("product_id").agg(
        count_if(isnull("list_price")).alias("no_price_lines"),
        count_if(_is_below_list_price()).alias("below_lines"),
        count_if(_is_above_list_price()).alias("above_lines"),
        count_if(~_is_below_list_price() & ~_is_above_list_price()).alias(
            "matching_lines"
        ),
    )


def unmatched_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Find ordered products missing from the catalog (`unknown`) and catalog products with no orders (`unsold`)."""
    lines = (
        orders.select("order_id", "order_lines.product_id", "order_lines.volume")
        .select(
            "order_id",
            posexplode(arrays_zip("product_id", "volume")).alias("line_no", "line"),
        )
        .select("order_id", "line_no", "line.*")
        .dropna(subset="product_id")
    )
    # Deduplicate replays after the anti join, when only the few lines with unknown products remain.
    unmatched_lines = skew_safe_join(lines, products, ["product_id"], "left_anti")
    unknown = unmatched_lines.distinct().withColumn("status", lit("unknown"))
    sold_ids = orders.select(
        explode("order_lines.product_id").alias("product_id")
    ).distinct()
    unsold = products.join(sold_ids, "product_id", "left_anti").select(
        "product_id", lit("unsold").alias("status")
    )
    return (
        unknown.unionByName(unsold, allowMissingColumns=True)
        .groupBy("product_id", "status")
        .agg(
            count("line_no").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            sum_or_zero("volume").alias("total_volume"),
        )
    )


def _charged_lines(orders: DataFrame, *columns: str) -> DataFrame:
    lines = explode_distinct_orders(orders, ["product_id", "price"], *columns)
    return lines.filter(col("product_id").isNotNull() & is_finite("price"))


def _is_below_list_price() -> Column:
    return col("list_price") - col("price") > MONEY_TOLERANCE


def _is_above_list_price() -> Column:
    return col("price") - col("list_price") > MONEY_TOLERANCE
