"""Compare each industry's last 24 hours with its 30-day baseline.

The report functions take the orders and customers tables, plus `as_of`, which defaults to the latest arrival time.
Orders are deduplicated, and orders dated after `as_of` are ignored.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    floor,
    lit,
    row_number,
    try_divide,
)

from sectorpulse.analytics.membership import sum_by_industry, join_industries
from sectorpulse.analytics.periods import BASELINE_DAYS, Periods
from sectorpulse.functions.numbers import is_finite, magnitude_sort_key, relative_change
from sectorpulse.functions.times import DAY, MICROSECOND, micros_between, moment
from sectorpulse.operators.dedup import explode_distinct_orders, deduplicate_orders
from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.operators.ranking import top_k
from sectorpulse.storage.scratch import materialize

MEAN_CHANGE_COLUMNS = (
    "past_30_days_avg_price",
    "last_24_hours_avg_price",
    "change_in_24_hours",
)


def get_order_amounts(orders: DataFrame, periods: Periods) -> DataFrame:
    """Return deduplicated orders in either period that have a finite amount, without their order lines."""
    return deduplicate_orders(
        periods.restrict(orders).filter(is_finite("amount")),
        "customer_id",
        "ordered_at",
        "amount",
    )


def with_period_means(totals: DataFrame) -> DataFrame:
    """Add `MEAN_CHANGE_COLUMNS`, computed from per-period counts and totals.

    The change is null if either period is empty or the baseline is 0.
    """
    baseline_mean = try_divide("baseline_total", "baseline_count")
    recent_mean = try_divide("recent_total", "recent_count")
    return totals.withColumns(
        dict(
            zip(
                MEAN_CHANGE_COLUMNS,
                (
                    baseline_mean,
                    recent_mean,
                    relative_change(recent_mean, baseline_mean),
                ),
            )
        )
    )


def get_top_changes(
    changes: DataFrame, k: int = 3, per: tuple[str, ...] = ()
) -> DataFrame:
    """Return the top `k` industries by magnitude of change, breaking ties by name."""
    non_null_changes = changes.filter(col("change_in_24_hours").isNotNull())
    return top_k(
        non_null_changes,
        k,
        [magnitude_sort_key("change_in_24_hours").desc(), "industry"],
        per,
    )


def compute_industry_change(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute each industry's order count and mean order amount per period, and the relative change in the mean."""
    return with_period_means(
        _aggregate_amounts(orders, customers, Periods.of(orders, as_of))
    ).select(
        "industry",
        col("baseline_count").alias("baseline_orders"),
        col("recent_count").alias("recent_orders"),
        *MEAN_CHANGE_COLUMNS,
    )


def top_industries(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None, k: int = 3
) -> DataFrame:
    """Return the `k` industries whose mean order amount changed most."""
    return get_top_changes(compute_industry_change(orders, customers, as_of), k).select(
        "rank_no", "industry", *MEAN_CHANGE_COLUMNS
    )


def compute_inclusive_change(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Rank active industries by absolute change in mean amount. The 30-day baseline includes the last 24 hours."""
    totals = _aggregate_amounts(
        orders, customers, Periods.of(orders, as_of, BASELINE_DAYS - 1)
    )
    recent_mean = col("recent_total") / col("recent_count")
    inclusive_mean = (col("baseline_total") + col("recent_total")) / (
        col("baseline_count") + col("recent_count")
    )
    # The unpartitioned window is safe because it only ranks the aggregated result (one row per industry).
    return totals.filter(col("recent_count") > 0).select(
        "industry",
        inclusive_mean.alias("past_30_days_avg_price"),
        recent_mean.alias("last_24_hours_avg_price"),
        (recent_mean - inclusive_mean).alias("change_amount"),
        row_number()
        .over(
            Window.orderBy(
                magnitude_sort_key(recent_mean - inclusive_mean).desc(), "industry"
            )
        )
        .alias("rank_no"),
    )


def compute_revenue_change(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compare revenue and order count in the last 24 hours with their baseline daily averages.

    An industry with no recent orders has a change of -1.
    """
    return _compare_to_daily_average(
        _aggregate_amounts(orders, customers, Periods.of(orders, as_of)), BASELINE_DAYS
    )


def compute_same_weekday_change(
    orders: DataFrame,
    customers: DataFrame,
    as_of: datetime | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Like `compute_revenue_change`, but compare with the same 24 hours in each of the previous `weeks` weeks.

    Orders have weekly seasonality: against a plain daily average, Sundays always look low and Tuesdays high.
    """
    periods = Periods.of(orders, as_of, baseline_days=7 * weeks)
    age_days = floor(
        micros_between("ordered_at", moment(periods.as_of)) / (DAY // MICROSECOND)
    )
    totals = _aggregate_amounts(
        orders.filter(age_days.isin([7 * week for week in range(weeks + 1)])),
        customers,
        periods,
    )
    return _compare_to_daily_average(totals, weeks)


def compute_line_price_change(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Like `compute_industry_change`, but use the unweighted mean of the finite unit prices on the order lines."""
    periods = Periods.of(orders, as_of)
    prices = F.filter("order_lines.price", is_finite)
    # Reduce each order's lines to a count and a sum map-side to avoid shuffling them.
    per_order = deduplicate_orders(
        periods.restrict(orders),
        "customer_id",
        "ordered_at",
        array_size(prices).alias("line_count"),
        aggregate(prices, lit(0.0), lambda acc, price: acc + price).alias("price_sum"),
    )
    measures = periods.split(count="line_count", total="price_sum")
    return with_period_means(
        sum_by_industry(per_order.filter(col("line_count") > 0), customers, measures)
    ).select(
        "industry",
        col("baseline_count").alias("baseline_lines"),
        col("recent_count").alias("recent_lines"),
        *MEAN_CHANGE_COLUMNS,
    )


def get_top_change_contributors(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None, k: int = 5
) -> DataFrame:
    """Return the `k` customers per industry that contribute most to the change in its mean order amount.

    The contributions of all of an industry's customers sum to the difference between its recent and baseline means.
    """
    periods = Periods.of(orders, as_of)
    measures = periods.split(count=lit(1), amount="amount")
    agg_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    customer_totals = materialize(
        join_industries(
            get_order_amounts(orders, periods).groupBy("customer_id").agg(*agg_exprs),
            customers,
        )
    )
    industry_counts = materialize(
        customer_totals.groupBy("industry")
        .agg(
            F.sum("recent_count").alias("recent_orders"),
            F.sum("baseline_count").alias("baseline_orders"),
        )
        .filter((col("recent_orders") > 0) & (col("baseline_orders") > 0))
    )
    contribution = col("recent_amount") / col("recent_orders") - col(
        "baseline_amount"
    ) / col("baseline_orders")
    contributions = skew_safe_join(
        customer_totals, industry_counts, ["industry"]
    ).withColumn("contribution", contribution)
    return top_k(
        contributions,
        k,
        [magnitude_sort_key("contribution").desc(), "customer_id"],
        per=["industry"],
    ).select(
        "industry",
        "rank_no",
        "customer_id",
        "recent_amount",
        "baseline_amount",
        "contribution",
    )


def compute_price_volume_effects(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Decompose the revenue change into a price index times a volume index, for products bought in both periods."""
    periods = Periods.of(orders, as_of)
    lines = explode_distinct_orders(
        periods.restrict(orders),
        ["product_id", "volume", "price"],
        "customer_id",
        "ordered_at",
    ).filter(
        col("product_id").isNotNull()
        & (col("volume") > 0)
        & (col("price") > 0)
        & is_finite("price")
    )
    measures = periods.split(volume="volume", revenue=col("volume") * col("price"))
    baseline_price = col("baseline_revenue") / col("baseline_volume")
    return (
        sum_by_industry(lines, customers, measures, "product_id")
        .filter((col("recent_volume") > 0) & (col("baseline_volume") > 0))
        .groupBy("industry")
        .agg(
            count("*").alias("common_products"),
            F.sum("recent_revenue").alias("recent_revenue"),
            (F.sum("baseline_revenue") / BASELINE_DAYS).alias("daily_revenue"),
            F.sum(col("recent_volume") * baseline_price).alias("recent_at_old_prices"),
        )
        .withColumn("price_index", try_divide("recent_revenue", "recent_at_old_prices"))
        .withColumn("volume_index", try_divide("recent_at_old_prices", "daily_revenue"))
    )


def _compare_to_daily_average(totals: DataFrame, baseline_days: int) -> DataFrame:
    daily_revenue = col("baseline_total") / baseline_days
    daily_orders = col("baseline_count") / baseline_days
    return totals.select(
        "industry",
        col("recent_total").alias("recent_revenue"),
        daily_revenue.alias("daily_revenue"),
        relative_change("recent_total", daily_revenue).alias("revenue_change"),
        col("recent_count").alias("recent_orders"),
        daily_orders.alias("daily_orders"),
        relative_change("recent_count", daily_orders).alias("orders_change"),
    )


def _aggregate_amounts(
    orders: DataFrame, customers: DataFrame, periods: Periods
) -> DataFrame:
    return sum_by_industry(
        get_order_amounts(orders, periods),
        customers,
        periods.split(count=lit(1), total="amount"),
    )
