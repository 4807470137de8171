"""Alternatives to attributing an order's full revenue to each of its customer's current industries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    grouping,
    grouping_id,
    lit,
    posexplode,
    size,
    substring_index,
    to_date,
    when,
)

from sectorpulse.analytics.membership import (
    get_customer_industries,
    fill_missing_industry,
)
from sectorpulse.functions.numbers import sum_or_zero
from sectorpulse.functions.orders import is_measurable
from sectorpulse.functions.text import is_non_empty, split_industries, trimmed
from sectorpulse.functions.times import day_partition
from sectorpulse.operators.as_of import as_of_join
from sectorpulse.operators.dedup import deduplicate_orders

ROLLUP_LABEL = "*"


def allocate_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Allocate revenue by month and industry, with subtotals that reconcile to the grand total at every grain.

    Each order is split equally among its customer's industries, or assigned to '' if there are none.
    """
    month = substring_index(day_partition("ordered_at"), "-", 2).alias("order_month")
    industries = fill_missing_industry("industries")
    allocations = (
        deduplicate_orders(
            orders.filter(is_measurable()), "customer_id", "amount", month
        )
        .groupBy("customer_id", "order_month")
        .agg(count("*").alias("orders"), F.sum("amount").alias("amount"))
        .join(get_customer_industries(customers), "customer_id", "left")
        .withColumn("share", col("amount") / size(industries))
        .select(
            "order_month",
            "orders",
            "share",
            posexplode(industries).alias("industry_no", "industry"),
        )
    )
    grains = array(*map(lit, ("month_industry", "month", "industry", "total")))
    # When rolling up across industries, count each order only under its first industry to avoid double counting.
    order_count = when(
        grouping("industry") == 1, sum_or_zero("orders", col("industry_no") == 0)
    )
    return (
        allocations.cube("order_month", "industry")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("share").alias("revenue"),
            order_count.otherwise(F.sum("orders")).alias("order_count"),
        )
        .fillna(ROLLUP_LABEL, ["order_month", "industry"])
        .select("grain", "order_month", "industry", "revenue", "order_count")
    )


def compute_point_in_time_revenue(
    orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Compute daily totals by industry, using the latest raw customer record as of each order.

    Orders with no matching record or no industry are assigned to ''.
    """
    customer_history = raw_customers.withColumn(
        "customer_id", trimmed("customer_id")
    ).filter(is_non_empty("customer_id"))
    attributed_orders = as_of_join(
        deduplicate_orders(
            orders.filter(is_measurable()), "customer_id", "ordered_at", "amount"
        ).drop("order_id"),
        customer_history,
        "specialized_industries",
        key="customer_id",
        at="ordered_at",
        since="landed_at",
        tie_break="record_id",
    )
    return (
        attributed_orders.groupBy(
            "specialized_industries", to_date("ordered_at").alias("order_date")
        )
        .agg(count("*").alias("order_count"), F.sum("amount").alias("total_amount"))
        .withColumn("industries", split_industries("specialized_industries"))
        .withColumn("industry", explode(fill_missing_industry("industries")))
        .groupBy("industry", "order_date")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
