"""Infer each customer's industry affinity from its purchases.

Each purchased product contributes weighted votes for the industries of its other buyers. The customer's own
industry labels are subtracted from the counts, so every prediction is an exact leave-one-out prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    explode,
    lit,
    size,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from sectorpulse.analytics.customers import explode_purchases
from sectorpulse.analytics.membership import get_customer_industries
from sectorpulse.functions.numbers import magnitude_sort_key
from sectorpulse.operators.ranking import top_k
from sectorpulse.storage.scratch import materialize

# Added to each product's label count to down-weight products with few other buyers.
SMOOTHING = 3


def industry_affinity(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer-industry pair that has votes, with its share of the customer's votes as `affinity`.

    `purchases` must contain distinct (customer_id, product_id) pairs.
    """
    labelled_purchases = _with_labels(purchases, customers)
    buyer_counts = materialize(
        labelled_purchases.withColumn("industry", explode("industries"))
        .groupBy("product_id", "industry")
        .agg(F.count("*").alias("buyers"))
        .withColumn("labels", F.sum("buyers").over(Window.partitionBy("product_id")))
    )
    other_buyers = col("buyers") - _industry_indicator(col("industry"))
    other_labels = col("labels") - size("industries")
    affinity = col("votes") / F.sum("votes").over(Window.partitionBy("customer_id"))
    return (
        labelled_purchases.join(buyer_counts, "product_id")
        .filter(other_buyers > 0)
        .groupBy("customer_id", "industry")
        .agg(F.sum(other_buyers / (other_labels + SMOOTHING)).alias("votes"))
        .select("customer_id", "industry", affinity.alias("affinity"))
    )


def predict_industries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the most likely industry and its vote share for each customer with purchases, labelled or not.

    Customers without votes fall back to the most common industry among other customers, with a confidence of 0.
    """
    purchases = materialize(explode_purchases(orders).distinct())
    sort_keys = [magnitude_sort_key("affinity").desc(), "industry"]
    return (
        _with_labels(purchases.select("customer_id").distinct(), customers)
        .join(
            top_k(
                industry_affinity(purchases, customers),
                1,
                sort_keys,
                per=["customer_id"],
            ),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            (size("industries") > 0).alias("is_labelled"),
            coalesce("industry", _leave_one_out_top_industry(customers)).alias(
                "predicted_industry"
            ),
            zeroifnull("affinity").alias("confidence"),
        )
    )


def _leave_one_out_top_industry(customers: DataFrame) -> Column:
    """Return the most common industry, excluding the current row's customer.

    Excluding one customer lowers a count by at most 1, so only industries within 1 of the maximum are candidates.
    """
    counts = materialize(
        get_customer_industries(customers)
        .select(explode("industries"))
        .groupBy("col")
        .count()
    )
    max_count = counts.agg(F.max("count")).first()[0] or 0
    candidates = counts.filter(col("count") >= max_count - 1).collect()

    def build_sort_key(industry: Column, count: Column) -> Column:
        adjusted_count = count - _industry_indicator(industry)
        return when(
            adjusted_count > 0,
            struct((-adjusted_count).alias("rank"), industry.alias("industry")),
        )

    if not candidates:
        return lit(None)
    return array_min(
        zip_with(*(lit(list(values)) for values in zip(*candidates)), build_sort_key)
    )["industry"]


def _with_labels(df: DataFrame, customers: DataFrame) -> DataFrame:
    labelled = df.join(get_customer_industries(customers), "customer_id", "left")
    return labelled.withColumn("industries", coalesce("industries", array()))


def _industry_indicator(industry: Column) -> Column:
    """Return 1 if the row's customer is labelled with `industry`, otherwise 0."""
    return array_contains("industries", industry).cast("int")
