"""Recommend products based on the purchases of similar customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sectorpulse.analytics.customers import explode_purchases
from sectorpulse.analytics.membership import NO_INDUSTRY, join_industries
from sectorpulse.functions.numbers import magnitude_sort_key
from sectorpulse.models.affinity import industry_affinity
from sectorpulse.operators.ordered import with_running_aggregate, with_slices
from sectorpulse.operators.partitioning import repartition_by_hash
from sectorpulse.operators.ranking import top_k
from sectorpulse.storage.scratch import materialize

OVERALL_WEIGHT = 0.0005
# Lowers the pruning threshold by more than a score's floating-point error, so rounding never prunes a valid candidate.
_TOLERANCE_FACTOR = 1 - 1e-9


def recommend(
    orders: DataFrame, products: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Return each buyer's top `k` catalog products among those purchased only by other customers.

    Products are ranked by popularity within each industry and overall. A customer's score for a product is a
    weighted sum over the full overall ranking and the full rankings of all industries it has an affinity for.
    """
    purchases = materialize(
        explode_purchases(orders).distinct().join(products, "product_id", "left_semi")
    )
    # The exponent favours strong affinities over the noise from products bought across many industries.
    industry_weights = industry_affinity(purchases, customers).select(
        "customer_id", "industry", col("affinity") ** 4
    )
    overall_weights = purchases.select(
        "customer_id", lit(NO_INDUSTRY), lit(OVERALL_WEIGHT)
    ).distinct()
    weights = industry_weights.union(overall_weights).toDF(
        "customer_id", "industry", "weight"
    )

    industry_purchases = join_industries(purchases, customers).unionByName(
        purchases.withColumn("industry", lit(NO_INDUSTRY))
    )
    buyer_counts = materialize(
        industry_purchases.groupBy("industry", "product_id").count()
    )
    totals = buyer_counts.groupBy("industry").agg(F.sum("count").alias("total"))
    shares = buyer_counts.join(totals, "industry").select(
        "industry", "product_id", expr("count / total AS share")
    )
    return top_k_by_weighted_score(weights, shares, purchases, k)


def top_k_by_weighted_score(
    weights: DataFrame, shares: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Return each customer's exact top `k` unpurchased products, scored by summing `weight` * `share` over industries.

    Avoids a customer-product cross join with MaxScore-style pruning (Turtle and Flood, 1995). The top entries of the
    customer's highest-weighted ranking and the overall ranking give a lower bound on the k-th best score. To reach it, a
    product needs a minimum share in at least one ranking, so each ranking is scanned only down to that share and only
    those candidates are fully scored.
    """
    rankings = _with_rank_and_level(materialize(shares))
    ranking_stats = rankings.groupBy("industry").agg(
        F.max("share").alias("top_share"), F.max("place").alias("length")
    )
    weights_with_stats = materialize(weights.join(ranking_stats, "industry"))
    weight_maps = weights_with_stats.groupBy("customer_id").agg(
        map_from_entries(collect_list(struct("industry", "weight"))).alias("weights")
    )

    def get_top_candidates(scan_ranges: DataFrame, position_column: str) -> DataFrame:
        """Return each customer's top k products among those with `position_column` between `first` and `last`."""
        # Co-partition purchases and scan ranges by customer, so the large candidate set is generated, filtered to
        # unpurchased products, scored and ranked within one partition.
        purchased_products = purchases.withColumnRenamed("product_id", "owned_id")
        candidates = (
            repartition_by_hash(
                scan_ranges.unionByName(purchased_products, allowMissingColumns=True),
                "customer_id",
            )
            .withColumn(position_column, explode_outer(sequence("first", "last")))
            .join(
                rankings.select("industry", position_column, "product_id", "share"),
                ["industry", position_column],
                "left",
            )
            .filter(isnotnull("owned_id") | (col("share") >= col("min_share")))
            .groupBy(
                "customer_id", coalesce("product_id", "owned_id").alias("product_id")
            )
            .agg(count("owned_id").alias("owned"))
            .filter(col("owned") == 0)
        )
        scores = (
            candidates.join(weight_maps, "customer_id")
            .join(rankings, "product_id")
            .groupBy("customer_id", "product_id")
            .agg(F.sum(col("weights")[col("industry")] * col("share")).alias("score"))
        )
        return top_k(
            scores,
            k,
            [magnitude_sort_key("score").desc(), "product_id"],
            per=["customer_id"],
        )

    score_thresholds = (
        get_top_candidates(
            _initial_candidate_depths(weights_with_stats, purchases, k), "place"
        )
        .filter(col("rank_no") == k)
        .select("customer_id", "score")
    )
    return get_top_candidates(
        _candidate_levels_for_score(weights_with_stats, materialize(score_thresholds)),
        "level",
    ).select("customer_id", "rank_no", "product_id")


def _with_rank_and_level(shares: DataFrame) -> DataFrame:
    """Add each product's 1-based rank within its industry (`place`) and its share bucket (`level`)."""
    window_kwargs = {"keys": ["industry"], "order": ["rarity", "product_id"]}
    sliced = with_slices(shares.withColumn("rarity", -col("share")), **window_kwargs)
    running_counts = with_running_aggregate(
        sliced, "ahead", F.sum, lit(1), **window_kwargs
    )
    rank = (zeroifnull("ahead") + 1).alias("place")
    return materialize(
        running_counts.select(
            *shares.columns, rank, _share_level(col("share")).alias("level")
        )
    )


def _share_level(share: Column) -> Column:
    """Bucket a share as floor(-log2(share)). Shares too small to occur in practice are clamped to the last level."""
    return floor(-log2(greatest(share, lit(2.0**-63))))


def _initial_candidate_depths(
    weights_with_stats: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Return rank ranges deep enough for k unpurchased products in a customer's highest-weighted and overall rankings."""
    top_industry = F.max(struct("weight", "industry")).over(
        Window.partitionBy("customer_id")
    )["industry"]
    return (
        weights_with_stats.withColumn(
            "is_read", col("industry").isin(top_industry, NO_INDUSTRY)
        )
        .filter("is_read")
        .join(purchases.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            "customer_id",
            "industry",
            lit(0.0),
            lit(1),
            least("length", zeroifnull("count") + k),
        )
        .toDF("customer_id", "industry", "min_share", "first", "last")
    )


def _candidate_levels_for_score(
    weights_with_stats: DataFrame, score_thresholds: DataFrame
) -> DataFrame:
    """Return the level ranges that contain every product able to reach a customer's threshold `score`.

    The lowest-contributing rankings are skipped while their maximum contributions sum to less than half the threshold.
    The remaining score must come from the scanned rankings, so in at least one of them a product's share must reach
    the remaining score divided by their total weight.
    """
    threshold = zeroifnull("score") * _TOLERANCE_FACTOR
    max_contribution = col("weight") * col("top_share")
    customer_window = Window.partitionBy("customer_id")
    remaining_score = threshold - zeroifnull(
        F.sum(when(~col("is_read"), max_contribution)).over(customer_window)
    )
    return (
        weights_with_stats.join(score_thresholds, "customer_id", "left")
        .withColumn(
            "is_read",
            F.sum(max_contribution).over(
                customer_window.orderBy(max_contribution, "industry")
            )
            >= threshold / 2,
        )
        .withColumn(
            "min_share",
            try_divide(
                remaining_score,
                F.sum(when(col("is_read"), col("weight"))).over(customer_window),
            ),
        )
        .filter(col("is_read") & (col("top_share") >= col("min_share")))
        .select(
            "customer_id",
            "industry",
            "min_share",
            _share_level(col("top_share")),
            _share_level(col("min_share")),
        )
        .toDF("customer_id", "industry", "min_share", "first", "last")
    )
