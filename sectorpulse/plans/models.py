"""Machine learning reports. Plans that predict future activity hold out the end of the snapshot for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sectorpulse.analytics.periods import get_latest_arrival_time
from sectorpulse.functions.times import DAY, moment
from sectorpulse.models import affinity, forecast, lapse, recommend, segments, unusual
from sectorpulse.sources.snapshot import Snapshot

HOLDOUT_PERIOD = 14 * DAY


def forecast_industry_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each industry's daily order forecast against actuals for the last full week."""
    tables = Snapshot(spark, folder)
    return forecast.backtest_last_week(tables["live_orders"], tables["customer_master"])


def predict_customer_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the industry of each customer with orders, using only purchase history."""
    tables = Snapshot(spark, folder)
    return affinity.predict_industries(tables["live_orders"], tables["customer_master"])


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by order count, amount and line count."""
    return segments.segment_customers(Snapshot(spark, folder)["live_orders"])


def score_unusual_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Score each order for anomalies in its products, volumes and prices."""
    tables = Snapshot(spark, folder)
    return unusual.score_orders(
        tables["live_orders"], tables["customer_master"], tables["product_catalog"]
    )


def predict_customer_lapse(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's probability of churn (no orders in the 14-day holdout), alongside the actual outcome."""
    orders = Snapshot(spark, folder)["live_orders"]
    latest_arrival = get_latest_arrival_time(orders)
    return lapse.predict_lapse(
        orders,
        latest_arrival and latest_arrival - HOLDOUT_PERIOD,
        horizon=HOLDOUT_PERIOD,
    )


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new products per customer, based on purchases before the 14-day holdout."""
    tables = Snapshot(spark, folder)
    orders = tables["live_orders"]
    training_orders = orders.filter(
        col("enqueued_at") <= moment(get_latest_arrival_time(orders)) - HOLDOUT_PERIOD
    )
    return recommend.recommend(
        training_orders, tables["product_catalog"], tables["customer_master"]
    )
