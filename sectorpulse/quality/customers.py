"""Customer data quality checks: duplicates, spelling variants, entity resolution and missing customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    first,
    lit,
    lower,
    split,
)

from sectorpulse.functions.numbers import finite_or_null, sum_or_zero
from sectorpulse.functions.text import (
    INDUSTRY_SEPARATOR,
    is_non_empty,
    normalize_company_name,
    null_to_empty,
    trimmed,
)
from sectorpulse.operators.components import connected_components
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.operators.edit_distance import find_similar_texts
from sectorpulse.operators.joins import expand_group_matches, skew_safe_join
from sectorpulse.storage.scratch import materialize


def duplicate_report(raw_customers: DataFrame) -> DataFrame:
    """Report customers with multiple raw records. `variant_count` is 1 for exact duplicates, higher for conflicts."""
    return (
        _clean_customer_ids(raw_customers)
        .groupBy("customer_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(
                null_to_empty("company_name"), null_to_empty("specialized_industries")
            ).alias("variant_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(col("row_count") > 1)
    )


def label_variants(raw_customers: DataFrame) -> DataFrame:
    """List each raw industry label with its frequency and the most common spelling of the same normalized label."""
    frequency_window = Window.partitionBy("label_key").orderBy(
        desc("entry_count"), "raw_label"
    )
    labels = explode(split("specialized_industries", INDUSTRY_SEPARATOR))
    return (
        raw_customers.select("record_id", labels.alias("raw_label"))
        .groupBy("raw_label")
        .agg(
            count("*").alias("entry_count"),
            count_distinct("record_id").alias("record_count"),
        )
        .withColumn("label_key", lower(trimmed("raw_label")))
        .withColumn("usual_label", first("raw_label").over(frequency_window))
    )


def unknown_customers(
    orders: DataFrame, customers: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Summarize orders per customer id missing from `customers` (null as ''), flagging ids found in the raw zone."""
    customer_totals = (
        deduplicate_orders(orders, "customer_id", "amount", "enqueued_at")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            sum_or_zero(finite_or_null("amount")).alias("total_amount"),
            F.min("enqueued_at").alias("first_enqueued_at"),
            F.max("enqueued_at").alias("last_enqueued_at"),
        )
    )
    raw_ids = (
        _clean_customer_ids(raw_customers)
        .select("customer_id")
        .distinct()
        .withColumn("in_raw_zone", lit(True))
    )
    return (
        customer_totals.join(customers, "customer_id", "left_anti")
        .groupBy(null_to_empty("customer_id").alias("customer_id"))
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_amount").alias("total_amount"),
            F.min("first_enqueued_at").alias("first_enqueued_at"),
            F.max("last_enqueued_at").alias("last_enqueued_at"),
        )
        .join(raw_ids, "customer_id", "left")
        .fillna(False, "in_raw_zone")
    )


def find_similar_names(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all customer pairs with names within edit distance `max_edits`, ignoring case, spacing and punctuation."""
    normalized = customers.select(
        normalize_company_name("company_name").alias("text"), "customer_id"
    )
    named_customers = materialize(normalized).filter(is_non_empty("text"))
    name_counts = named_customers.groupBy("text").count()
    exact_matches = name_counts.filter(col("count") > 1).select("text", "text", lit(0))
    matches = find_similar_texts(name_counts.select("text"), max_edits).union(
        exact_matches
    )
    return expand_group_matches(matches, named_customers).toDF(
        "customer_a", "customer_b", "edit_distance"
    )


def identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group customer ids into connected components, linking ids that share a current or historical name.

    Each id is linked to the minimum id with the same name, so a common name adds only one edge per id.
    """
    records = materialize(
        _clean_customer_ids(raw_customers)
        .select("customer_id", normalize_company_name("company_name").alias("name"))
        .distinct()
    )
    named_records = records.filter(is_non_empty("name"))
    hubs = named_records.groupBy("name").agg(
        F.min("customer_id").alias("hub"), count("*").alias("ids")
    )
    edges = skew_safe_join(named_records, hubs.filter(col("ids") > 1), ["name"]).select(
        "customer_id", "hub"
    )
    groups = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        records.select("customer_id")
        .distinct()
        .join(skew_safe_join(groups, group_sizes, ["group_id"]), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _clean_customer_ids(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.withColumn("customer_id", trimmed("customer_id")).filter(
        is_non_empty("customer_id")
    )
