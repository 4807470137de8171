"""Forecast daily order counts per industry.

Daily counts for a single industry are too noisy to estimate weekly seasonality, so the model is top-down. Each
weekday's total is the recency-weighted median of its historical totals, which is robust to spikes and outages. The total
is allocated by each industry's recent share, blended with its weekday-specific share according to sample size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    lit,
    sequence,
    to_date,
    try_divide,
    weekday,
    zeroifnull,
)

from sectorpulse.analytics.membership import sum_by_industry
from sectorpulse.analytics.periods import get_latest_arrival_time
from sectorpulse.functions.numbers import sum_or_zero
from sectorpulse.functions.times import DAY
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.storage.scratch import materialize

BASELINE_DAYS = 28
SHARE_HALF_LIFE_DAYS = 14
TOTAL_HALF_LIFE_DAYS = 56
# Prior strength: an industry's weekday-specific share gets half the weight at this many orders on that weekday.
WEEKDAY_PRIOR_ORDERS = 300


def daily_order_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count deduplicated orders per `industry` and `order_date`, in a column named `orders`."""
    dated_orders = deduplicate_orders(
        orders.dropna(subset="ordered_at"),
        "customer_id",
        to_date("ordered_at").alias("order_date"),
    )
    return sum_by_industry(dated_orders, customers, {"orders": lit(1)}, "order_date")


def forecast(
    daily_counts: DataFrame, start_date: date | None, horizon_days: int = 7
) -> DataFrame:
    """Forecast `predicted_orders` for `horizon_days` days from `start_date`, using only earlier `daily_counts`.

    `flat_orders` is the simple average of the last four weeks, included as a baseline.
    """
    start = lit(start_date).cast("date")
    history = daily_counts.filter(col("order_date") < start).withColumn(
        "age", datediff(start, "order_date")
    )
    weight = col("orders") * F.pow(0.5, col("age") / SHARE_HALF_LIFE_DAYS)

    industry_stats = history.groupBy("industry").agg(
        (sum_or_zero("orders", col("age") <= BASELINE_DAYS) / BASELINE_DAYS).alias(
            "flat_orders"
        ),
        F.sum(weight).alias("weight"),
    )
    weekday_stats = history.groupBy("industry", _weekday()).agg(
        F.sum(weight).alias("weekday_weight"), F.sum("orders").alias("weekday_orders")
    )
    date_window = Window.partitionBy("order_date")
    share, weekday_share = (
        zeroifnull(try_divide(name, F.sum(name).over(date_window)))
        for name in ("weight", "weekday_weight")
    )
    blend_weight = zeroifnull(
        col("weekday_orders") / (col("weekday_orders") + WEEKDAY_PRIOR_ORDERS)
    )
    predicted = zeroifnull("weekday_total") * (
        blend_weight * weekday_share + (1 - blend_weight) * share
    )
    return (
        industry_stats.withColumn(
            "order_date", explode(sequence(start, start + (horizon_days - 1)))
        )
        .select("*", _weekday())
        .join(weekday_stats, ["industry", "weekday"], "left")
        .join(_median_totals_by_weekday(history, start), "weekday", "left")
        .select(
            "industry", "order_date", "flat_orders", predicted.alias("predicted_orders")
        )
    )


def backtest_last_week(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Hold out the last seven full days and return their forecasts alongside the actual order counts."""
    as_of = get_latest_arrival_time(orders)
    daily_counts = materialize(daily_order_counts(orders, customers))
    return (
        forecast(daily_counts, as_of and as_of.date() - 7 * DAY)
        .join(daily_counts, ["industry", "order_date"], "left")
        .withColumn("actual_orders", zeroifnull("orders"))
        .select(
            "industry", "order_date", "actual_orders", "flat_orders", "predicted_orders"
        )
    )


def _median_totals_by_weekday(history: DataFrame, start: Column) -> DataFrame:
    """Return the weighted median daily total per weekday. Missing dates after the first order are zero-filled."""
    dates = sequence(F.min("order_date"), start - 1)
    weight_sum = F.sum(F.pow(0.5, datediff(start, "order_date") / TOTAL_HALF_LIFE_DAYS))
    weekday_window = Window.partitionBy("weekday")
    return (
        history.agg(dates.alias("dates"))
        .select(explode("dates").alias("order_date"))
        .join(
            history.groupBy("order_date").agg(F.sum("orders").alias("orders")),
            "order_date",
            "left",
        )
        .select("order_date", _weekday(), zeroifnull("orders").alias("orders"))
        .withColumn(
            "is_upper_half",
            2 * weight_sum.over(weekday_window.orderBy("orders"))
            >= weight_sum.over(weekday_window),
        )
        .filter("is_upper_half")
        .groupBy("weekday")
        .agg(F.min("orders").alias("weekday_total"))
    )


def _weekday() -> Column:
    return weekday("order_date").alias("weekday")
