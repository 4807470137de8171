"""Segment customers by order frequency, value and size."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from sectorpulse.functions.numbers import is_finite
from sectorpulse.functions.orders import line_count
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.storage.scratch import materialize

FEATURE_COLUMNS = ("order_count", "avg_amount", "avg_lines")
MAX_ITERATIONS = 300


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's `FEATURE_COLUMNS` and k-means segment, fitted on log-transformed, standardized features.

    Segments are numbered in ascending order of purchase frequency.
    """
    valid_orders = orders.filter(
        col("customer_id").isNotNull() & is_finite("amount") & (col("amount") > 0)
    )
    customer_features = materialize(
        deduplicate_orders(
            valid_orders, "customer_id", "amount", line_count().alias("lines")
        )
        .filter(col("lines") > 0)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            avg("amount").alias("avg_amount"),
            avg("lines").alias("avg_lines"),
        )
    )
    log_features = [log(name) for name in FEATURE_COLUMNS]
    feature_stats = customer_features.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customer_features.withColumn("segment_no", lit(0))

    scaled_features = [
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_features, feature_stats)
    ]
    training_data = customer_features.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01).fit(
        training_data
    )
    if model.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(
            f"The segments had not settled after {MAX_ITERATIONS} steps.", stacklevel=2
        )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_to_segment = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(training_data).select(
        *customer_features.columns,
        cluster_to_segment[col("prediction")].alias("segment_no"),
    )
