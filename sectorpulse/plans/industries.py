"""Industry reports. Where accepted, `as_of` defaults to the latest arrival time in the snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.analytics import audience, change, distribution, history, revenue
from sectorpulse.sources.snapshot import Snapshot


def top_3_industries(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the three industries whose mean order amount changed most in the last 24 hours vs. the prior 30 days."""
    tables = Snapshot(spark, folder)
    return change.top_industries(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_change(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each industry's recent and baseline mean order amounts, order counts and relative change."""
    tables = Snapshot(spark, folder)
    return change.compute_industry_change(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_change_inclusive(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Rank industries by monetary change from a 30-day mean that includes the last 24 hours."""
    tables = Snapshot(spark, folder)
    return change.compute_inclusive_change(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_revenue_change(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare each industry's revenue and order count in the last 24 hours with its daily average."""
    tables = Snapshot(spark, folder)
    return change.compute_revenue_change(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_weekday_change(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare each industry's last 24 hours of revenue and orders with the same hours in the previous four weeks."""
    tables = Snapshot(spark, folder)
    return change.compute_same_weekday_change(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_line_price_change(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the change in the mean unit price of each industry's order lines."""
    tables = Snapshot(spark, folder)
    return change.compute_line_price_change(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_change_drivers(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the five customers that contribute most to the change in each industry's mean order amount."""
    tables = Snapshot(spark, folder)
    return change.get_top_change_contributors(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_price_volume_effects(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Decompose each industry's revenue change into price and volume effects."""
    tables = Snapshot(spark, folder)
    return change.compute_price_volume_effects(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_median_change(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the change in each industry's exact median order amount."""
    tables = Snapshot(spark, folder)
    return distribution.compute_median_change(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_change_significance(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Test whether each industry's change is statistically significant given its variance and order counts."""
    tables = Snapshot(spark, folder)
    return distribution.compute_change_significance(
        tables["live_orders"], tables["customer_master"], as_of
    )


def approx_industry_amount_quantiles(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate order amount quantiles per industry and period."""
    tables = Snapshot(spark, folder)
    return distribution.estimate_amount_quantiles(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_clipped_baseline(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each industry's 30-day mean, removing outliers by sigma clipping."""
    tables = Snapshot(spark, folder)
    return distribution.compute_sigma_clipped_baseline(
        tables["live_orders"], tables["customer_master"], as_of
    )


def sample_orders_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic weighted sample of up to 200 orders per industry."""
    tables = Snapshot(spark, folder)
    return distribution.sample_orders(tables["live_orders"], tables["customer_master"])


def rolling_industry_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each industry's change and rank for every calendar day."""
    tables = Snapshot(spark, folder)
    return history.compute_rolling_change(
        tables["live_orders"], tables["customer_master"]
    )


def replay_hourly_top_3(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the top three industries as they would have been reported at each past hour."""
    tables = Snapshot(spark, folder)
    return history.replay_hourly_ranking(
        tables["live_orders"], tables["customer_master"]
    )


def industry_revenue_allocated(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate revenue by month and industry, with additive subtotals."""
    tables = Snapshot(spark, folder)
    return revenue.allocate_revenue(tables["live_orders"], tables["customer_master"])


def industry_revenue_as_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue by industry, using each customer's industries as of the order time."""
    tables = Snapshot(spark, folder)
    return revenue.compute_point_in_time_revenue(
        tables["live_orders"], tables["raw_customers"]
    )


def industry_customer_coverage(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Count each industry's exclusive, total and active customers."""
    tables = Snapshot(spark, folder)
    return audience.compute_customer_coverage(
        tables["live_orders"], tables["customer_master"], as_of
    )


def industry_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the customer and revenue overlap between pairs of industries."""
    tables = Snapshot(spark, folder)
    return audience.compute_industry_overlap(
        tables["live_orders"], tables["customer_master"]
    )


def industry_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each industry's weekly cohorts of new customers."""
    tables = Snapshot(spark, folder)
    return audience.compute_retention_cohorts(
        tables["live_orders"], tables["customer_master"]
    )


def approx_industry_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing 30-day active customers per industry."""
    tables = Snapshot(spark, folder)
    return audience.estimate_active_customers(
        tables["live_orders"], tables["customer_master"]
    )
