"""Historical daily and hourly industry rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from sectorpulse.analytics.change import get_top_changes, with_period_means
from sectorpulse.analytics.membership import (
    count_and_amount_measures,
    compute_daily_totals,
    sum_by_industry,
)
from sectorpulse.analytics.periods import BASELINE_DAYS
from sectorpulse.functions.columns import ColumnOrName, to_column
from sectorpulse.functions.numbers import (
    magnitude_sort_key,
    relative_change,
    sum_or_zero,
)
from sectorpulse.functions.orders import is_measurable
from sectorpulse.functions.times import (
    HOUR,
    MICROSECOND,
    moment,
    period_index,
    period_start,
)
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.operators.spans import sum_over_ranges


def compute_rolling_change(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare each industry's daily mean amount with the preceding 30 calendar days and rank the changes per date.

    The windows run over daily totals, so their size does not grow with the number of orders.
    """
    baseline_window = (
        Window.partitionBy("industry")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    change = col("change_in_24_hours")
    rank_window = Window.partitionBy("order_date").orderBy(
        magnitude_sort_key(change).desc_nulls_last(), "industry"
    )
    return (
        compute_daily_totals(orders, customers)
        .select(
            "industry",
            "order_date",
            col("order_count").alias("day_orders"),
            (col("total_amount") / col("order_count")).alias("day_avg_price"),
            (
                F.sum("total_amount").over(baseline_window)
                / F.sum("order_count").over(baseline_window)
            ).alias("past_30_days_avg_price"),
        )
        .withColumn(
            "change_in_24_hours",
            relative_change("day_avg_price", "past_30_days_avg_price"),
        )
        .withColumn("rank_no", when(change.isNotNull(), row_number().over(rank_window)))
    )


def replay_hourly_ranking(
    orders: DataFrame, customers: DataFrame, k: int = 3
) -> DataFrame:
    """Reconstruct the top `k` industries as of each hour boundary, using only orders that had arrived by then.

    An order falls in the recent period for one range of hours and in the baseline for the next. Neither range
    starts before the order arrives. Pre-aggregating by these ranges avoids rescanning the table for every hour.
    """
    earliest_arrival, latest_arrival = map(
        moment, orders.agg(F.min("enqueued_at"), F.max("enqueued_at")).first()
    )
    orders_with_hours = deduplicate_orders(
        orders.filter(is_measurable()),
        "customer_id",
        "amount",
        _ceil_hour_index("ordered_at").alias("ordered"),
        _ceil_hour_index(greatest("ordered_at", "enqueued_at", earliest_arrival)).alias(
            "known"
        ),
    )

    def build_hour_range(
        is_recent: bool, min_age_hours: int, max_age_hours: int
    ) -> Column:
        first_hour = greatest(col("ordered") + min_age_hours, "known")
        last_hour = least(
            col("ordered") + max_age_hours, period_index(latest_arrival, HOUR)
        )
        return struct(
            lit(is_recent).alias("is_recent"),
            first_hour.alias("first"),
            last_hour.alias("last"),
        )

    ranges = sum_by_industry(
        orders_with_hours, customers, count_and_amount_measures(), "ordered", "known"
    ).select(
        "*",
        inline(
            array(
                build_hour_range(True, 0, 23),
                build_hour_range(False, 24, 24 * (BASELINE_DAYS + 1) - 1),
            )
        ),
    )
    in_recent_period = col("is_recent")
    totals = (
        sum_over_ranges(
            ranges,
            "hour",
            keys=["industry", "is_recent"],
            first="first",
            last="last",
            sums=list(count_and_amount_measures()),
        )
        .groupBy("hour", "industry")
        .agg(
            sum_or_zero("order_count", in_recent_period).alias("recent_count"),
            sum_or_zero("total_amount", in_recent_period).alias("recent_total"),
            sum_or_zero("order_count", ~in_recent_period).alias("baseline_count"),
            sum_or_zero("total_amount", ~in_recent_period).alias("baseline_total"),
        )
    )
    return get_top_changes(with_period_means(totals), k, per=("hour",)).select(
        period_start("hour", HOUR).alias("as_of_hour"),
        "rank_no",
        "industry",
        "change_in_24_hours",
    )


def _ceil_hour_index(timestamp: ColumnOrName) -> Column:
    """Return the index of the first hour boundary at or after `timestamp`."""
    return period_index(to_column(timestamp) - MICROSECOND, HOUR) + 1
