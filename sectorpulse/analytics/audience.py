"""Customer metrics by industry: coverage, activity, retention and overlap."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    sort_array,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from sectorpulse.analytics.membership import (
    get_customer_industries,
    fill_missing_industry,
    join_industries,
)
from sectorpulse.analytics.periods import get_latest_arrival_time
from sectorpulse.functions.numbers import is_finite, sum_or_zero
from sectorpulse.functions.times import DAY, WEEK, moment, period_index, period_start
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.operators.itemsets import count_pairs


def compute_customer_coverage(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count total, single-industry and ordering customers (all time, last 30 days, last 24 hours) per industry.

    Customers without an industry are grouped under ''.
    """
    as_of_ts = moment(as_of or get_latest_arrival_time(orders))
    activity = orders.groupBy("customer_id").agg(
        lit(True).alias("has_ordered"),
        F.max(when(col("ordered_at") <= as_of_ts, col("ordered_at"))).alias(
            "last_ordered_at"
        ),
    )
    return (
        get_customer_industries(customers)
        .join(activity, "customer_id", "left")
        .withColumn("is_sole", size("industries") <= 1)
        .withColumn("industry", explode(fill_missing_industry("industries")))
        .groupBy("industry")
        .agg(
            count("*").alias("customer_count"),
            count_if("is_sole").alias("sole_customers"),
            count("has_ordered").alias("ordering_customers"),
            count_if(col("last_ordered_at") > as_of_ts - 30 * DAY).alias(
                "active_30_days"
            ),
            count_if(col("last_ordered_at") > as_of_ts - DAY).alias("active_24_hours"),
        )
    )


def compute_industry_overlap(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute shared customers, Jaccard similarity and double-counted revenue for each overlapping industry pair.

    Customers are pre-aggregated by industry set, so each distinct set is expanded into pairs only once.
    """
    amounts = deduplicate_orders(
        orders.filter(is_finite("amount")), "customer_id", "amount"
    )
    customer_industries = get_customer_industries(customers)
    industry_sets = (
        customer_industries.filter(size("industries") > 1)
        .join(
            amounts.groupBy("customer_id").agg(F.sum("amount").alias("amount")),
            "customer_id",
            "left",
        )
        .groupBy(sort_array("industries").alias("items"))
        .agg(
            count("*").alias("shared_customers"),
            sum_or_zero("amount").alias("shared_amount"),
        )
    )
    industry_sizes = (
        customer_industries.select(explode("industries").alias("industry"))
        .groupBy("industry")
        .count()
    )
    union_size = col("size_a") + col("size_b") - col("shared_customers")
    return (
        count_pairs(industry_sets, ["shared_customers", "shared_amount"])
        .withColumnsRenamed({"item_a": "industry_a", "item_b": "industry_b"})
        .join(industry_sizes.toDF("industry_a", "size_a"), "industry_a")
        .join(industry_sizes.toDF("industry_b", "size_b"), "industry_b")
        .withColumn("overlap_ratio", col("shared_customers") / union_size)
        .select(
            "industry_a",
            "industry_b",
            "shared_customers",
            "overlap_ratio",
            "shared_amount",
        )
    )


def compute_retention_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute weekly customer retention per industry, with cohorts defined by the week of the first order."""
    active_weeks = (
        orders.filter(col("ordered_at").isNotNull())
        .select("customer_id", period_index("ordered_at", WEEK).alias("week"))
        .distinct()
        .withColumn("first_week", F.min("week").over(Window.partitionBy("customer_id")))
    )
    return (
        join_industries(active_weeks, customers)
        .groupBy(
            "industry",
            to_date(period_start("first_week", WEEK)).alias("cohort_week"),
            (col("week") - col("first_week")).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(
                Window.partitionBy("industry", "cohort_week")
            ),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def estimate_active_customers(
    orders: DataFrame, customers: DataFrame, days: int = 30, precision: int = 14
) -> DataFrame:
    """Estimate distinct customers per industry, both daily and over a trailing window of `days` days.

    Builds one HyperLogLog sketch per day with 2 ** precision buckets (0.8% standard error at precision 14). The
    trailing estimate merges these sketches, which avoids reprocessing each customer for every day of the window.
    """
    active_days = (
        orders.filter(col("ordered_at").isNotNull())
        .select("customer_id", to_date("ordered_at").alias("order_date"))
        .distinct()
    )
    trailing_window = (
        Window.partitionBy("industry")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    # Hash the id because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), precision)
    return (
        join_industries(active_days, customers)
        .groupBy("industry", "order_date")
        .agg(sketch.alias("sketch"))
        .select(
            "industry",
            "order_date",
            hll_sketch_estimate("sketch").alias("day_customers"),
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
                "trailing_customers"
            ),
        )
    )
