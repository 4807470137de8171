"""Order feed health checks: throughput, latency, message loss and redelivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    isnull,
    max_by,
    min_by,
    sequence,
    sha2,
    to_date,
    unhex,
    when,
    zeroifnull,
)

from sectorpulse.functions.numbers import sum_or_zero
from sectorpulse.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_to_period,
    micros_between,
    period_index,
)
from sectorpulse.loading.rejects import filter_accepted
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.operators.ordered import with_lag
from sectorpulse.operators.quantiles import exact_quantiles
from sectorpulse.operators.trailing import with_overlap
from sectorpulse.sources.order_json import decode_messages
from sectorpulse.storage.scratch import materialize

# Producer targets: a steady rate, and a daily volume between 50% and 100% of the maximum.
TARGET_PER_MINUTE = 10
MAX_PER_DAY = 200


def orders_per_minute(orders: DataFrame, target: int = TARGET_PER_MINUTE) -> DataFrame:
    """Count orders per minute, classify the count as below, on or above `target`, and add a trailing-hour total."""
    order_minutes = deduplicate_orders(
        orders.dropna(subset="ordered_at"),
        floor_to_period("ordered_at", MINUTE).alias("minute_start"),
    )
    minute_counts = order_minutes.groupBy("minute_start").agg(
        F.count("*").alias("order_count")
    )
    hour_window = (
        Window.partitionBy("slice_no")
        .orderBy(period_index("minute_start", MINUTE))
        .rangeBetween(-59, 0)
    )
    pace = (
        when(col("order_count") < target, "below")
        .when(col("order_count") > target, "above")
        .otherwise("on")
    )
    return (
        with_overlap(minute_counts, "minute_start", reach=HOUR, slice_length=DAY)
        .withColumn("trailing_hour_orders", F.sum("order_count").over(hour_window))
        .filter("is_own")
        .select(
            "minute_start", "order_count", pace.alias("pace"), "trailing_hour_orders"
        )
    )


def daily_volume(orders: DataFrame, max_orders: int = MAX_PER_DAY) -> DataFrame:
    """Count orders for every date in the feed's date range and compare with `max_orders` and the peak daily count."""
    arrival_date = to_date("enqueued_at")
    calendar = orders.agg(
        sequence(F.min(arrival_date), F.max(arrival_date)).alias("dates")
    )
    counts = (
        deduplicate_orders(orders, to_date("ordered_at").alias("order_date"))
        .groupBy("order_date")
        .count()
    )
    daily_counts = materialize(
        calendar.select(explode("dates").alias("order_date")).join(
            counts, "order_date", "left"
        )
    )
    count = zeroifnull("count")
    return daily_counts.select(
        "order_date",
        count.alias("order_count"),
        when(count < max_orders // 2, "low")
        .when(count > max_orders, "high")
        .otherwise("ok")
        .alias("volume_status"),
        (count < floor(daily_counts.agg(F.max(count)).scalar() / 2)).alias(
            "below_half_peak"
        ),
    )


def arrival_delays(orders: DataFrame) -> DataFrame:
    """Count future-dated and late orders per arrival date, and compute the exact median, p99 and maximum delay."""
    timestamped = orders.dropna(subset=["ordered_at", "enqueued_at"])
    arrival_date = to_date("enqueued_at").alias("arrival_date")
    delays = materialize(
        deduplicate_orders(
            timestamped,
            arrival_date,
            micros_between("ordered_at", "enqueued_at").alias("delay"),
        ).drop("order_id")
    )
    counts = delays.groupBy("arrival_date").agg(
        F.count("*").alias("order_count"),
        count_if(col("delay") < 0).alias("future_count"),
        count_if(col("delay") > HOUR // MICROSECOND).alias("over_hour_count"),
        count_if(col("delay") > DAY // MICROSECOND).alias("over_day_count"),
        F.max("delay").alias("longest"),
    )
    quantiles = (
        exact_quantiles(delays, "delay", keys=["arrival_date"], percents=[50, 99])
        .groupBy("arrival_date")
        .agg(
            min_by("lower", "percent").alias("median_delay_micros"),
            max_by("lower", "percent").alias("p99_delay_micros"),
        )
    )
    return (
        counts.join(quantiles, "arrival_date")
        .withColumn("max_delay_micros", col("longest"))
        .drop("longest")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset gaps in each partition, with the arrival times of the messages before and after each gap."""
    offsets = messages.select("partition_id", "offset_no", "enqueued_at")
    lagged_offsets = with_lag(
        offsets, keys=["partition_id"], order=["offset_no"], carry=["enqueued_at"]
    )
    first_missing = col("previous.offset_no") + 1
    return lagged_offsets.filter(first_missing < col("offset_no")).select(
        "partition_id",
        first_missing.alias("first_missing"),
        (col("offset_no") - 1).alias("last_missing"),
        (col("offset_no") - first_missing).alias("missing_count"),
        col("previous.enqueued_at").alias("before_at"),
        col("enqueued_at").alias("after_at"),
    )


def redeliveries(messages: DataFrame) -> DataFrame:
    """Report the delivery count, arrival time range and payload differences of orders with multiple valid messages."""
    return (
        filter_accepted(decode_messages(messages))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("delivery_count"),
            count_distinct(unhex(sha2("payload", 256))).alias("payload_count"),
            count_distinct("partition_id").alias("partition_count"),
            F.min("enqueued_at").alias("first_enqueued_at"),
            F.max("enqueued_at").alias("last_enqueued_at"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(col("delivery_count") > 1)
    )


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages per arrival date by outcome: new order, duplicate or invalid."""
    is_valid = isnull("reason")
    deliveries = materialize(
        decode_messages(messages)
        .groupBy(
            to_date("enqueued_at").alias("arrival_date"),
            when(is_valid, col("order_id")).alias("order_id"),
        )
        .count()
    )
    first_arrivals = (
        deliveries.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.min("arrival_date").alias("first"))
    )
    new_order_counts = first_arrivals.groupBy(col("first").alias("arrival_date")).agg(
        F.count("*").alias("new")
    )
    return (
        deliveries.groupBy("arrival_date")
        .agg(
            F.sum("count").alias("message_count"),
            sum_or_zero("count", isnull("order_id")).alias("invalid_count"),
        )
        .join(new_order_counts, "arrival_date", "left")
        .select(
            "arrival_date",
            "message_count",
            zeroifnull("new").alias("new_order_count"),
            (col("message_count") - zeroifnull("new") - col("invalid_count")).alias(
                "repeat_count"
            ),
            "invalid_count",
        )
    )
