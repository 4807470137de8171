"""Anomaly scores for orders that deviate from customer or industry purchasing patterns."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    asinh,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from sectorpulse.analytics.membership import get_customer_industries
from sectorpulse.analytics.products import get_list_prices
from sectorpulse.functions.numbers import finite_or_null, sum_or_zero
from sectorpulse.functions.orders import line_count
from sectorpulse.operators.joins import broadcast_if_small, skew_safe_join
from sectorpulse.operators.numbering import with_row_index
from sectorpulse.operators.partitioning import get_shuffle_parallelism
from sectorpulse.session import SMALL_SPLIT_SETTINGS, default_settings
from sectorpulse.storage.scratch import materialize

SCORE_COMPONENTS = ("mix", "volume", "price")

# Smoothing weight: at this many purchased items, a customer's own history and the prior are weighted equally.
PRIOR_ITEMS = 20

LINES_PER_TASK = 250_000
LINES_PER_TILE = 100_000

_TILE_KEYS = ["customer_id", "tile_no"]


def score_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return component scores, a combined anomaly score and the top component for each order with a product.

    - mix: how unlikely the products are, given the customer's other orders and purchases in its industries.
    - volume: the largest deviation from the customer's typical volume.
    - price: the largest deviation from the product's list price or most common charged price, whichever is closer.

    Each component score is a z-score across all orders, floored at 0.
    """
    product_ids = (
        orders.select(explode("order_lines.product_id").alias("product_id"))
        .dropna()
        .distinct()
    )
    product_index = with_row_index(product_ids, "product_no")
    items = _build_order_items(orders, customers, product_index)
    item_count, volume_mean, volume_variance = items.agg(
        count("*"), avg("volume"), var_pop("volume")
    ).first()
    price_distance = least(
        F.abs(col("log_price") - col("usual")), F.abs(col("log_price") - col("listed"))
    )
    expected_share = (coalesce(_mean_industry_share(), "share") + col("share")) / 2
    other_purchase_count = zeroifnull(col("times_bought") - 1)
    items_with_counts, customer_products = _compute_purchase_counts(items)
    list_prices = get_list_prices(products).join(product_index, "product_id")
    order_stats = (
        items_with_counts.join(
            broadcast_if_small(_compute_product_stats(items, item_count, list_prices)),
            "product_no",
        )
        .join(_industry_shares(customer_products), "product_no", "left")
        .withColumn(
            "log_familiarity", log(other_purchase_count + PRIOR_ITEMS * expected_share)
        )
        .groupBy("order_id", "customer_id")
        .agg(
            count("*").alias("size"),
            avg("log_familiarity").alias("log_familiarity"),
            F.min("volume").alias("least_volume"),
            F.max("volume").alias("greatest_volume"),
            F.max(price_distance).alias("price"),
        )
    )
    other_item_count = zeroifnull(col("items_bought") - col("size"))
    expected_volume = _shrink_to_overall("volume_mean", volume_mean)
    volume_distance = greatest(
        col("greatest_volume") - expected_volume, expected_volume - col("least_volume")
    )
    raw_scores = skew_safe_join(
        order_stats,
        broadcast_if_small(_compute_customer_stats(items)),
        ["customer_id"],
        "left",
    ).select(
        "order_id",
        "customer_id",
        (log(other_item_count + PRIOR_ITEMS) - col("log_familiarity")).alias("mix"),
        try_divide(
            volume_distance,
            sqrt(_shrink_to_overall("volume_variance", volume_variance)),
        ).alias("volume"),
        "price",
    )
    return _combine_scores(materialize(raw_scores))


def _build_order_items(
    orders: DataFrame, customers: DataFrame, product_index: DataFrame
) -> DataFrame:
    """Return one row per distinct order and product, with mean `volume`, mean `log_price` and customer `industries`.

    Order lines are shuffled once, by customer and tile, with product IDs encoded as integers. `times_bought` counts
    the tile's orders that contain the product, and `is_first` flags one of them. Orders with a hot or null customer
    ID are salted across multiple tiles and flagged with `is_spread`.
    """
    line_counts = materialize(
        orders.groupBy("customer_id").agg(sum_or_zero(line_count()).alias("lines"))
    )
    num_partitions = max(
        get_shuffle_parallelism(orders.sparkSession),
        math.ceil(line_counts.agg(sum_or_zero("lines")).first()[0] / LINES_PER_TASK),
    )
    tile_counts = line_counts.select(
        "customer_id", ceil(col("lines") / LINES_PER_TILE).cast("int").alias("tiles")
    )
    hot_customers = broadcast_if_small(tile_counts.filter(col("tiles") > 1))
    is_anonymous = col("customer_id").isNull()
    num_tiles = when(is_anonymous, num_partitions).otherwise(coalesce("tiles", lit(1)))
    industries = (
        get_customer_industries(customers)
        .groupBy("customer_id")
        .agg(flatten(collect_list("industries")).alias("industries"))
        .join(hot_customers, "customer_id", "left")
        .select(
            "customer_id",
            explode(sequence(lit(0), num_tiles - 1)).alias("tile_no"),
            "industries",
        )
    )
    product_window = Window.partitionBy(*_TILE_KEYS, "product_no")
    items = (
        orders.select("order_id", "customer_id", "order_lines")
        .join(hot_customers, "customer_id", "left")
        .withColumns(
            {
                "tile_no": pmod(F.hash("order_id"), num_tiles),
                "is_spread": is_anonymous | (num_tiles > 1),
            }
        )
        .select(
            *_TILE_KEYS,
            "is_spread",
            "order_id",
            posexplode("order_lines").alias("line_no", "line"),
        )
        .join(
            broadcast_if_small(product_index),
            col("line.product_id") == col("product_id"),
        )
        .select(
            *_TILE_KEYS,
            "is_spread",
            "order_id",
            "line_no",
            "product_no",
            "line.volume",
            "line.price",
        )
        .repartition(num_partitions, *_TILE_KEYS)
        .distinct()
        .groupBy(*_TILE_KEYS, "is_spread", "order_id", "product_no")
        .agg(
            avg("volume").alias("volume"),
            avg(asinh(finite_or_null("price"))).alias("log_price"),
        )
        .join(
            industries.repartition(num_partitions, *_TILE_KEYS).hint("shuffle_hash"),
            _TILE_KEYS,
            "left",
        )
        .select(
            "*",
            count("*").over(product_window).alias("times_bought"),
            col("order_id")
            .eqNullSafe(F.min("order_id").over(product_window))
            .alias("is_first"),
        )
        .sortWithinPartitions(*_TILE_KEYS, "order_id")
    )
    with default_settings(orders.sparkSession, SMALL_SPLIT_SETTINGS):
        return materialize(items)


def _compute_product_stats(
    items: DataFrame, item_count: int, list_prices: DataFrame
) -> DataFrame:
    """Return each product's `share` of all items and its log-scale modal (`usual`) and list (`listed`) prices."""
    return materialize(
        items.groupBy("product_no", "log_price")
        .count()
        .groupBy("product_no")
        .agg(
            try_divide(F.sum("count"), lit(item_count)).alias("share"),
            F.max(struct("count", "log_price"))["log_price"].alias("usual"),
        )
        .join(
            list_prices.select("product_no", asinh("list_price").alias("listed")),
            "product_no",
            "left",
        )
    )


def _compute_customer_stats(items: DataFrame) -> DataFrame:
    return materialize(
        items.groupBy("customer_id").agg(
            count("*").alias("items_bought"),
            count("volume").alias("volumes"),
            avg("volume").alias("volume_mean"),
            var_pop("volume").alias("volume_variance"),
        )
    )


def _compute_purchase_counts(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the items with `times_bought` counted across tiles, and the distinct customer-product pairs."""
    unsalted = items.filter(~col("is_spread"))
    salted = items.filter("is_spread").drop("times_bought")
    keys = ["customer_id", "product_no"]
    counts = materialize(
        salted.groupBy(*keys, "industries").agg(count("*").alias("times_bought"))
    )
    salted_with_counts = skew_safe_join(
        salted, broadcast_if_small(counts.drop("industries")), keys, "left"
    )
    return unsalted.unionByName(salted_with_counts), unsalted.filter("is_first").select(
        *counts.columns
    ).union(counts)


def _industry_shares(customer_products: DataFrame) -> DataFrame:
    """Return `industry_shares` per product, mapping each buying industry to the product's share of its purchases."""
    industry_products = customer_products.select(
        explode("industries").alias("industry"), "product_no"
    )
    buyer_counts = materialize(
        industry_products.groupBy("industry", "product_no").agg(
            count("*").alias("buyers")
        )
    )
    industry_totals = buyer_counts.groupBy("industry").agg(
        F.sum("buyers").alias("purchases")
    )
    # Leave one buyer out so that a customer's purchase does not count as evidence for its own order.
    share_entries = collect_list(
        struct("industry", (col("buyers") - 1) / col("purchases"))
    )
    shares = (
        buyer_counts.join(industry_totals, "industry")
        .groupBy("product_no")
        .agg(map_from_entries(share_entries))
    )
    return broadcast_if_small(
        materialize(shares.toDF("product_no", "industry_shares")), buyer_counts.count()
    )


def _mean_industry_share() -> Column:
    """Return the product's mean share across the customer's industries, or null if the customer has none."""
    total_share = aggregate(
        "industries",
        lit(0.0),
        lambda acc, industry: acc + col("industry_shares")[industry],
    )
    return try_divide(total_share, array_size("industries"))


def _shrink_to_overall(stat_col: str, global_stat: float | None) -> Column:
    """Shrink a customer's volume statistic towards the global value, more strongly for smaller samples."""
    sample_size = zeroifnull("volumes")
    return (sample_size * zeroifnull(stat_col) + PRIOR_ITEMS * (global_stat or 0.0)) / (
        sample_size + PRIOR_ITEMS
    )


def _combine_scores(raw_scores: DataFrame) -> DataFrame:
    moments = raw_scores.agg(
        *(
            struct(avg(component), stddev_pop(component))
            for component in SCORE_COMPONENTS
        )
    ).first()
    scores = {
        f"{component}_score": (
            greatest((col(component) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        )
        for component, (mean, stddev) in zip(SCORE_COMPONENTS, moments)
    }
    top_component = element_at(
        lit(list(SCORE_COMPONENTS)),
        array_position(array(*scores), greatest(*scores)).cast("int"),
    )
    return raw_scores.withColumns(scores).select(
        "order_id",
        "customer_id",
        *scores,
        sqrt(sum(col(name) ** 2 for name in scores)).alias("unusual_score"),
        when(greatest(*scores) > 0, top_component).alias("main_reason"),
    )
