"""Predict customer lapse (churn) from order history."""

import warnings
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    log,
    log1p,
    struct,
    when,
)

from sectorpulse.functions.times import DAY, MICROSECOND, micros_between, moment
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.storage.scratch import materialize

HORIZON = timedelta(days=14)
MAX_ITERATIONS = 300


def predict_lapse(
    orders: DataFrame, as_of: datetime | None, horizon: timedelta = HORIZON
) -> DataFrame:
    """For each customer with an order enqueued by `as_of`, predict the probability of no orders in the next `horizon`.

    Trains a logistic regression on features from one horizon earlier, whose labels are known at `as_of`.
    Orders after `as_of` do not affect the score; `lapsed` is true if the customer has no such orders.
    """
    cutoff = moment(as_of)
    histories = materialize(
        deduplicate_orders(
            orders.dropna(subset="customer_id"), "customer_id", "enqueued_at"
        )
        .groupBy("customer_id")
        .agg(
            _history(cutoff - horizon, horizon).alias("earlier"),
            _history(cutoff, horizon).alias("current"),
            (F.max("enqueued_at") <= cutoff).alias("lapsed"),
        )
        .filter(col("current.orders") > 0)
    )
    label = (col("current.orders") == col("earlier.orders")).cast("double")
    training_data = histories.filter(col("earlier.orders") > 0).select(
        _build_feature_vector("earlier"), label.alias("label")
    )

    if training_data.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-4).fit(
            training_data
        )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            warnings.warn(
                f"The lapse model had not converged after {MAX_ITERATIONS} steps.",
                stacklevel=2,
            )
        # Score manually: `model.transform` would serialize the training summary and its SparkSession with every task.
        features = vector_to_array(_build_feature_vector("current"))
        logit = sum(
            (
                features[i] * float(weight)
                for i, weight in enumerate(model.coefficients)
            ),
            model.intercept,
        )
        score = 1 / (1 + exp(-logit))
    else:
        # Training needs both classes, so fall back to a Poisson process at the customer's historical order rate.
        score = exp(
            -(horizon / DAY)
            * col("current.orders")
            / (col("current.days_known") + horizon / DAY)
        )
    return histories.select(
        "customer_id",
        col("current.orders").alias("past_orders"),
        "lapsed",
        score.alias("lapse_score"),
    )


def _history(cutoff: Column, horizon: timedelta) -> Column:
    enqueued_at = when(col("enqueued_at") <= cutoff, col("enqueued_at"))
    return struct(
        count(enqueued_at).alias("orders"),
        count_if(enqueued_at > cutoff - horizon).alias("recent_orders"),
        (micros_between(F.min(enqueued_at), cutoff) / (DAY // MICROSECOND)).alias(
            "days_known"
        ),
        (micros_between(F.max(enqueued_at), cutoff) / (DAY // MICROSECOND)).alias(
            "days_silent"
        ),
    )


def _build_feature_vector(history_column: str) -> Column:
    history = col(history_column)
    order_rate = history["orders"] / (history["days_known"] + 7)
    missed_orders = order_rate * history["days_silent"]
    count_features = (
        history["orders"],
        history["recent_orders"],
        history["days_silent"],
        missed_orders,
    )
    return array_to_vector(array(log(order_rate), *map(log1p, count_features))).alias(
        "features"
    )
