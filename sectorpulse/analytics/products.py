"""Product and order line analytics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    inline_outer,
    posexplode,
    when,
    zeroifnull,
)

from sectorpulse.analytics.membership import join_industries
from sectorpulse.analytics.periods import BASELINE_DAYS, Periods
from sectorpulse.functions.numbers import finite_or_null, is_finite, sum_or_zero
from sectorpulse.functions.orders import line_count
from sectorpulse.operators.dedup import explode_distinct_orders, deduplicate_orders
from sectorpulse.operators.ranking import top_k


def get_list_prices(products: DataFrame) -> DataFrame:
    """Return product_id, product_name and `list_price`, with non-finite prices set to null."""
    return products.select(
        "product_id", "product_name", finite_or_null("price").alias("list_price")
    )


def get_priced_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order line, with its 1-based line number, line value, product name and list price."""
    return (
        deduplicate_orders(orders)
        .select(
            "order_id",
            "customer_id",
            "ordered_at",
            posexplode("order_lines").alias("at", "line"),
        )
        .select("*", "line.*")
        .join(get_list_prices(products), "product_id", "left")
        .select(
            "order_id",
            (col("at") + 1).alias("line_no"),
            "customer_id",
            "ordered_at",
            "product_id",
            "product_name",
            "volume",
            finite_or_null("price").alias("price"),
            "list_price",
            (col("volume") * finite_or_null("price")).alias("line_value"),
        )
    )


def repriced_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order's declared amount and its amount at list prices (null if any line cannot be priced)."""
    projected = orders.select(
        "order_id",
        finite_or_null("amount").alias("declared_amount"),
        line_count().alias("line_count"),
        "order_lines.product_id",
        "order_lines.volume",
    )
    lines = deduplicate_orders(projected).select(
        "order_id",
        "declared_amount",
        "line_count",
        inline_outer(arrays_zip("product_id", "volume")),
    )
    line_value = col("volume") * col("list_price")
    return (
        lines.join(get_list_prices(products), "product_id", "left")
        .groupBy("order_id", "declared_amount", "line_count")
        .agg(
            count(line_value).cast("int").alias("priced_lines"),
            sum_or_zero(line_value).alias("priced_value"),
        )
        .select(
            "order_id",
            "priced_lines",
            (zeroifnull("line_count") - col("priced_lines")).alias("unpriced_lines"),
            when(col("priced_lines") == col("line_count"), col("priced_value")).alias(
                "list_amount"
            ),
            "declared_amount",
        )
    )


def get_top_products_by_industry(
    orders: DataFrame, customers: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return each industry's top `k` products by volume, with their revenue and customer count."""
    purchases = (
        explode_distinct_orders(
            orders, ["product_id", "volume", "price"], "customer_id"
        )
        .filter(
            col("product_id").isNotNull()
            & col("volume").isNotNull()
            & is_finite("price")
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.sum("volume").alias("volume"),
            F.sum(col("volume") * col("price")).alias("revenue"),
        )
    )
    totals = (
        join_industries(purchases, customers)
        .groupBy("industry", "product_id")
        .agg(
            F.sum("volume").alias("total_volume"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("customer_count"),
        )
    )
    return (
        top_k(totals, k, [desc("total_volume"), "product_id"], per=["industry"])
        .join(products, "product_id", "left")
        .select(
            "industry",
            "rank_no",
            "product_id",
            "product_name",
            "total_volume",
            "revenue",
            "customer_count",
        )
    )


def get_top_product_movers(
    orders: DataFrame, products: DataFrame, as_of: datetime | None = None, k: int = 20
) -> DataFrame:
    """Return the `k` products whose volume in the last 24 hours deviates most from their baseline daily average."""
    periods = Periods.of(orders, as_of)
    volumes = (
        explode_distinct_orders(
            periods.restrict(orders), ["product_id", "volume"], "ordered_at"
        )
        .dropna(subset=["product_id", "volume"])
        .groupBy("product_id")
        .agg(
            *(
                F.sum(measure).alias(name)
                for name, measure in periods.split(volume="volume").items()
            )
        )
    )
    scaled_change = col("recent_volume") * BASELINE_DAYS - col("baseline_volume")
    return (
        top_k(volumes, k, [F.abs(scaled_change).desc(), "product_id"])
        .join(products, "product_id", "left")
        .withColumn("volume_change", scaled_change / BASELINE_DAYS)
        .select(
            "rank_no",
            "product_id",
            "product_name",
            "recent_volume",
            "baseline_volume",
            "volume_change",
        )
    )
