"""Trailing time windows, partitioned into time slices so no single task processes an entire series."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode, sequence, zeroifnull

from sectorpulse.functions.times import DAY, HOUR, MICROSECOND, period_index
from sectorpulse.operators.joins import broadcast_if_small
from sectorpulse.operators.partitioning import get_shuffle_parallelism
from sectorpulse.storage.scratch import materialize


def with_overlap(
    rows: DataFrame, time: str, reach: timedelta, slice_length: timedelta
) -> DataFrame:
    """Assign `rows` to overlapping time slices for a lookback of at most `reach`, which must fit in one slice.

    Adds `slice_no` and `is_own`. Rows within `reach` of the end of a slice are copied to the next with `is_own` false.
    Callers should add `slice_no` to the window's partition keys, then filter on `is_own` to drop the copies.
    """
    if reach > slice_length:
        raise ValueError("A slice must be at least as long as the reach of the window.")
    slices = sequence(
        period_index(time, slice_length), period_index(col(time) + reach, slice_length)
    )
    return (
        rows.select("*", posexplode(slices).alias("_copy_no", "slice_no"))
        .withColumn("is_own", col("_copy_no") == 0)
        .drop("_copy_no")
    )


def trailing_totals(
    rows: DataFrame,
    value: str,
    *,
    key: str,
    time: str,
    length: timedelta,
    count: str | None = None,
    short: int = 0,
) -> DataFrame:
    """Compute `trailing_count` and `trailing_sum` over [time - length, time) for each key and timestamp.

    Also returns `greatest`, the maximum value at that timestamp. Values are never subtracted, so a very large one
    leaves no floating-point error after it expires. `count` optionally names a column of pre-aggregated row counts.
    Keys with at most `short` rows are not sliced: they are shuffled once and each window frame is recomputed,
    which is quadratic in `short`.
    """
    aggs = [
        F.sum(count or lit(1)).alias("_count"),
        F.sum(value).alias("_sum"),
        F.max(value).alias("greatest"),
    ]
    if not short:
        return _sliced_totals(rows, aggs, key, time, length)
    key_counts = rows.groupBy(col(key).alias("_long_key")).count()
    hot_keys = broadcast_if_small(
        materialize(key_counts.filter(col("count") > short).select("_long_key"))
    )
    is_hot_key = col(key).eqNullSafe(col("_long_key"))
    regular_df, hot_df = (
        rows.join(hot_keys, is_hot_key, how) for how in ("left_anti", "left_semi")
    )
    return _unsliced_totals(regular_df, aggs, key, time, length).union(
        _sliced_totals(hot_df, aggs, key, time, length)
    )


def _unsliced_totals(
    rows: DataFrame, aggs: list[Column], key: str, time: str, length: timedelta
) -> DataFrame:
    window = (
        Window.partitionBy(key)
        .orderBy("_tick")
        .rangeBetween(-(length // MICROSECOND), -1)
    )
    totals = [
        zeroifnull(F.sum(f"_{metric}").over(window)).alias(f"trailing_{metric}")
        for metric in ("count", "sum")
    ]
    return (
        rows.dropna(subset=time)
        .repartition(key)
        .groupBy(key, time)
        .agg(*aggs)
        .withColumn("_tick", period_index(time, MICROSECOND))
        .select(key, time, "greatest", *totals)
    )


def _sliced_totals(
    rows: DataFrame, aggs: list[Column], key: str, time: str, length: timedelta
) -> DataFrame:
    """Sum each window in three parts: the oldest slice's tail, the full slices between, and the current slice's head."""
    slice_length = _slice_length(rows.sparkSession, length)
    num_slices = length // slice_length
    timestamp_totals = (
        rows.groupBy(key, time)
        .agg(*aggs)
        .withColumns(
            {
                "_slice": period_index(time, slice_length),
                "_tick": period_index(time, MICROSECOND),
            }
        )
    )
    expiring_totals = timestamp_totals.select(
        key,
        (col("_slice") + num_slices).alias("_slice"),
        (col("_tick") + length // MICROSECOND).alias("_tick"),
        col("_count").alias("_expiring_count"),
        col("_sum").alias("_expiring_sum"),
    )
    full_slices_window = (
        Window.partitionBy(key).orderBy("_slice").rangeBetween(1 - num_slices, -1)
    )
    full_slice_totals = (
        timestamp_totals.groupBy(key, "_slice")
        .agg(
            *(
                F.sum(F.sum(metric)).over(full_slices_window).alias(metric)
                for metric in ("_count", "_sum")
            )
        )
        .withColumn("_tick", lit(-1))
    )
    slice_window = Window.partitionBy(key, "_slice")
    head_window = slice_window.orderBy("_tick").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = slice_window.orderBy(desc("_tick")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [
        (
            zeroifnull(F.sum(f"_{metric}").over(head_window))
            + zeroifnull(F.sum(f"_expiring_{metric}").over(tail_window))
        ).alias(f"trailing_{metric}")
        for metric in ("count", "sum")
    ]
    return (
        timestamp_totals.unionByName(expiring_totals, allowMissingColumns=True)
        .unionByName(full_slice_totals, allowMissingColumns=True)
        .select(key, time, "greatest", *totals)
        .dropna(subset=time)
    )


def _slice_length(spark: SparkSession, length: timedelta) -> timedelta:
    """Choose a divisor of `length` that spreads a key across all shuffle partitions, targeting at least one hour."""
    target_length = next(
        (
            size
            for size in (DAY, 6 * HOUR)
            if length / size >= get_shuffle_parallelism(spark)
        ),
        HOUR,
    )
    return min(
        math.gcd(length // MICROSECOND, target_length // MICROSECOND) * MICROSECOND,
        length / 2,
    )
