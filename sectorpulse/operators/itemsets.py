"""Exact co-occurrence counts and frequent itemset mining.

The `basket_items` input has the columns `basket_id` and `item`. Duplicate rows are counted once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.operators.partitioning import repartition_by_hash
from sectorpulse.storage.scratch import materialize


def frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return pairs item_a < item_b in at least `min_count` baskets, with `count` and per-item `count_a`, `count_b`."""
    item_codes, baskets = _encode_baskets(basket_items, min_count)
    item_counts = (
        baskets.select(explode("items").alias("code"), "count")
        .groupBy("code")
        .sum("count")
    )
    items = materialize(item_codes.join(item_counts, "code"))
    left, right = (
        struct(col(f"name_{side}").alias("item"), col(f"count_{side}").alias("count"))
        for side in "ab"
    )
    first = least(left, right)
    second = greatest(left, right)
    return (
        count_pairs(baskets, ["count"])
        .filter(col("count") >= min_count)
        .join(items.toDF("item_a", "name_a", "count_a"), "item_a")
        .join(items.toDF("item_b", "name_b", "count_b"), "item_b")
        .select(
            first["item"].alias("item_a"),
            second["item"].alias("item_b"),
            "count",
            first["count"].alias("count_a"),
            second["count"].alias("count_b"),
        )
    )


def frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted `items` and `count` of every itemset of size two or more in at least `min_count` baskets.

    Itemsets grow by one item per iteration. Each basket is projected to the suffixes that follow a frequent prefix,
    pruned to the items that can still extend it. Unlike MLlib's FP-growth, which builds each item's tree in one
    task's memory, every step is an aggregation that can spill to disk and combines hot items before the shuffle.
    """
    item_codes, baskets = _encode_baskets(basket_items, min_count)
    suffixes = baskets.withColumn("prefix", array().cast("array<bigint>"))
    extended_prefix = array_append("prefix", col("item_a")).alias("prefix")
    itemset_dfs = []
    while True:
        frequent = materialize(
            count_pairs(suffixes, ["count"], keys=["prefix"]).filter(
                col("count") >= min_count
            )
        )
        itemset_dfs.append(
            frequent.select(
                concat("prefix", array("item_a", "item_b")).alias("codes"), "count"
            )
        )
        extensions = materialize(
            frequent.groupBy(extended_prefix)
            .agg(collect_list("item_b").alias("viable"))
            .filter(F.size("viable") > 1)
        )
        if extensions.isEmpty():
            break
        candidates = suffixes.select(
            "*", posexplode("items").alias("at", "item_a")
        ).withColumn("prefix", extended_prefix)
        suffixes = materialize(
            skew_safe_join(candidates, extensions, ["prefix"])
            .withColumn("items", array_intersect(_slice_after("items", "at"), "viable"))
            .filter(F.size("items") > 1)
            .groupBy("prefix", "items")
            .agg(F.sum("count").alias("count"))
        )
    return (
        reduce(DataFrame.union, itemset_dfs)
        .withColumn("code", explode("codes"))
        .join(item_codes, "code")
        .groupBy("codes", "count")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "count")
    )


def count_pairs(
    baskets: DataFrame,
    sum_cols: Sequence[str],
    keys: Sequence[str] = (),
    tile: int = 256,
) -> DataFrame:
    """Sum `sum_cols` by `keys` and item pair (item_a < item_b). Each row's `items` must be sorted and distinct.

    Generated pairs feed directly into a map-side aggregation. Long arrays are first split into tiles that are
    distributed across tasks, so a single row never costs a task more than `tile` squared steps.
    """
    size = F.size("items")
    row_start = col("row_start")
    column_start = col("column_start")
    tiles = (
        baskets.filter(size > 1)
        .withColumn("row_start", explode(sequence(lit(1), size, lit(tile))))
        .withColumn("column_start", explode(sequence(row_start, size, lit(tile))))
        .select(
            *keys,
            *sum_cols,
            F.slice("items", row_start, tile).alias("rows"),
            when(column_start > row_start, F.slice("items", column_start, tile)).alias(
                "columns"
            ),
        )
    )
    return (
        repartition_by_hash(tiles, *keys, "rows", "columns")
        .select("*", posexplode("rows").alias("at", "item_a"))
        .select(
            *keys,
            *sum_cols,
            "item_a",
            explode(coalesce("columns", _slice_after("rows", "at"))).alias("item_b"),
        )
        .groupBy(*keys, "item_a", "item_b")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def _encode_baskets(
    basket_items: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Assign integer codes to potentially frequent items, and count identical encoded baskets."""
    candidate_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    item_codes = materialize(
        candidate_items.select(monotonically_increasing_id().alias("code"), "item")
    )
    baskets = (
        basket_items.join(item_codes, "item")
        .groupBy("basket_id")
        .agg(sort_array(collect_set("code")).alias("items"))
    )
    return item_codes, materialize(baskets.groupBy("items").count())


def _slice_after(array_col: str, index_col: str) -> Column:
    """Return the elements of `array_col` after the zero-based index in `index_col`."""
    return F.slice(array_col, col(index_col) + 2, F.size(array_col))
