"""Outlier-robust statistics of order amounts by industry."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from sectorpulse.analytics.change import get_order_amounts
from sectorpulse.analytics.membership import sum_by_industry, join_industries
from sectorpulse.analytics.periods import Periods
from sectorpulse.functions.numbers import relative_change
from sectorpulse.functions.orders import is_measurable
from sectorpulse.operators.clipping import sigma_clip
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.operators.quantiles import exact_quantiles
from sectorpulse.operators.ranking import top_k
from sectorpulse.storage.scratch import materialize


def compute_median_change(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute the exact median amount per period and its relative change, for industries with orders in both."""
    amounts = materialize(_get_industry_amounts(orders, customers, as_of))
    median_bounds = exact_quantiles(
        amounts, "amount", keys=["industry", "is_recent"], percents=[50]
    )
    median = col("lower") / 2 + col("upper") / 2
    return (
        median_bounds.groupBy("industry")
        .agg(
            F.max(_when_baseline(median)).alias("baseline_median"),
            F.max(_when_recent(median)).alias("recent_median"),
        )
        .dropna()
        .withColumn(
            "median_change", relative_change("recent_median", "baseline_median")
        )
    )


def compute_change_significance(
    orders: DataFrame,
    customers: DataFrame,
    as_of: datetime | None = None,
    critical_value: float = 1.96,
) -> DataFrame:
    """Run Welch's t-test on the change in mean amount, for industries with at least two orders in each period."""
    baseline = _when_baseline(col("amount"))
    recent = _when_recent(col("amount"))
    standard_error = sqrt(
        sum(
            try_divide(var_samp(amount), count(amount)) for amount in (baseline, recent)
        )
    )
    t_value = try_divide(avg(recent) - avg(baseline), standard_error)
    return (
        _get_industry_amounts(orders, customers, as_of)
        .groupBy("industry")
        .agg(
            count(baseline).alias("baseline_orders"),
            count(recent).alias("recent_orders"),
            stddev_samp(baseline).alias("baseline_stddev"),
            stddev_samp(recent).alias("recent_stddev"),
            standard_error.alias("standard_error"),
            t_value.alias("t_value"),
            coalesce(F.abs(t_value) > critical_value, lit(False)).alias(
                "is_significant"
            ),
        )
        .filter(least("baseline_orders", "recent_orders") >= 2)
    )


def estimate_amount_quantiles(
    orders: DataFrame,
    customers: DataFrame,
    as_of: datetime | None = None,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per industry and period, with relative rank error at most 1 / accuracy."""
    quantiles = percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        _get_industry_amounts(orders, customers, as_of)
        .groupBy(
            "industry",
            when(col("is_recent"), "recent").otherwise("baseline").alias("window_name"),
        )
        .agg(
            count("*").alias("order_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def compute_sigma_clipped_baseline(
    orders: DataFrame,
    customers: DataFrame,
    as_of: datetime | None = None,
    deviations: float = 4.0,
) -> DataFrame:
    """Compute each industry's baseline mean after iteratively sigma-clipping outliers until convergence."""
    amounts = _get_industry_amounts(orders, customers, as_of).filter(~col("is_recent"))
    return sigma_clip(amounts, "amount", key="industry", deviations=deviations).select(
        "industry",
        col("kept").alias("kept_orders"),
        col("removed").alias("removed_orders"),
        col("mean").alias("clipped_avg"),
        col("greatest").alias("max_kept"),
        col("passes").alias("round_count"),
    )


def sample_orders(
    orders: DataFrame, customers: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to `size` orders per industry, weighted by inverse sampling probability.

    Selects the orders with the lowest hashes, so the sample is deterministic for a given `seed`.
    """
    amounts = deduplicate_orders(
        orders.filter(is_measurable()), "customer_id", "amount"
    )
    populations = sum_by_industry(amounts, customers, {"population": lit(1)})
    sample_hash = xxhash64(lit(seed), "industry", "order_id")
    sampled = top_k(
        join_industries(amounts, customers),
        size,
        [sample_hash, "order_id"],
        per=["industry"],
    )
    weight = col("population") / least("population", lit(size))
    return sampled.join(populations, "industry").select(
        "industry", "order_id", "amount", weight.alias("sample_weight")
    )


def _get_industry_amounts(
    orders: DataFrame, customers: DataFrame, as_of: datetime | None
) -> DataFrame:
    periods = Periods.of(orders, as_of)
    amounts = join_industries(get_order_amounts(orders, periods), customers)
    return amounts.select("industry", periods.is_recent().alias("is_recent"), "amount")


def _when_baseline(value: Column) -> Column:
    return when(~col("is_recent"), value)


def _when_recent(value: Column) -> Column:
    return when(col("is_recent"), value)
