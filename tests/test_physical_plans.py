"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from sectorpulse.analytics.change import top_industries
from sectorpulse.analytics.distribution import compute_change_significance
from sectorpulse.operators.joins import KeyFilter, skew_safe_join
from sectorpulse.plans import industries, quality, sales
from sectorpulse.sources.order_json import decode_messages
from sectorpulse.sources.snapshot import Snapshot
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

# Simulate large tables: disable automatic broadcast joins and let AQE detect skew in partitions of a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_ranking_pushes_down_filters_prunes_columns_and_avoids_global_sort(
    spark, sample
):
    plan = get_physical_plan(industries.top_3_industries(spark, sample))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(ordered_at.*LessThanOrEqual\(ordered_at", plan
    )
    assert "order_lines" not in plan
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan


def test_ranking_prunes_curated_table_partitions(spark, sample, warehouse):
    tables = Snapshot(spark, sample)
    warehouse.orders.take_over(tables["live_orders"])
    result = top_industries(warehouse.orders.read(), tables["customer_master"])
    assert re.search(
        r"PartitionFilters: .*>= 2024-04-14.*<= 2024-05-15", get_physical_plan(result)
    )
    assert_matches_sql(result, "top_3_industries", sample)


@pytest.mark.parametrize(
    "plan",
    [
        quality.order_amount_check,
        quality.order_bounds_check,
        quality.order_quality_by_day,
        quality.double_submitted_orders,
        quality.reconcile_history_with_live,
        industries.industry_line_price_change,
    ],
)
def test_line_checks_do_not_shuffle_order_lines(spark, sample, plan):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(plan(spark, sample))
    )
    assert exchange_inputs and not any(
        "order_lines" in columns for columns in exchange_inputs
    )


def test_unused_nested_fields_are_pruned(spark, sample):
    assert "order_lines:array<struct<volume:int>>" in get_physical_plan(
        quality.order_bounds_check(spark, sample)
    )
    assert "array<struct<product_id:string,volume:int>>" in get_physical_plan(
        sales.top_product_movers(spark, sample)
    )


def test_top_k_per_group_is_limited_before_shuffle(spark, sample):
    assert "row_number(), 200, Partial" in get_physical_plan(
        industries.sample_orders_by_industry(spark, sample)
    )


def test_messages_are_parsed_once_without_python_udfs(spark, sample):
    plan = get_physical_plan(
        decode_messages(Snapshot(spark, sample)["order_messages"]).filter(
            "reason IS NULL"
        )
    )
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_customer_join_splits_skewed_partitions_without_broadcast(spark, larger_sample):
    tables = Snapshot(spark, larger_sample)
    with settings(spark, LARGE_DATA_CONF):
        result = compute_change_significance(
            tables["live_orders"], tables["customer_master"]
        )
        result.collect()
        assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    with settings(spark, LARGE_DATA_CONF):
        key_counts = df.filter("key < 50000").groupBy("key").count()
        result = skew_safe_join(df, key_counts, ["key"], how).groupBy("key").sum()
        result.collect()
        assert "skew=true" in get_physical_plan(result)


def test_key_filter_broadcasts_only_up_to_max_keys(spark):
    df, keys_df = spark.range(100), spark.range(3)
    assert collect_sorted_rows(
        KeyFilter(keys_df, ["id"], max_keys=3)(df)
    ) == collect_sorted_rows(keys_df)
    assert KeyFilter(keys_df, ["id"], max_keys=2)(df) is df
