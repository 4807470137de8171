"""Interval operators: merge nearby time spans and sum over overlapping ranges."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from sectorpulse.functions.times import period_index


def merge_spans(
    spans: DataFrame,
    *,
    key: str,
    start: str,
    end: str,
    gap: timedelta,
    sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's spans that are at most `gap` apart, summing the columns in `sums`.

    Spans that start in the same period of length `gap` always merge. They are pre-aggregated before the
    shuffle, so even a hot key contributes only one row per period to the window.
    """
    aggs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sums),
    ]
    window = Window.partitionBy(key).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.groupBy(key, period_index(start, gap))
        .agg(*aggs)
        .withColumn("_opens", col(start) > prev_max_end + gap)
        .withColumn("_span_no", count_if("_opens").over(window))
        .groupBy(key, "_span_no")
        .agg(*aggs)
        .drop("_span_no")
    )


def sum_over_ranges(
    ranges: DataFrame,
    point_col: str,
    *,
    keys: Sequence[str],
    first: str,
    last: str,
    sums: Sequence[str],
    block_size: int = 16
) -> DataFrame:
    """For each key and integer point, sum the columns in `sums` over rows whose range [`first`, `last`] contains it.

    Each range is split into full blocks plus partial blocks at its ends, which are aggregated before being exploded
    into `point_col`. A running sum would be simpler, but subtracting expired values would propagate the
    floating-point error of one very large value to all later points.
    """
    aggs = [F.sum(name).alias(name) for name in sums]
    block_start = col("_block_start")
    aligned_start = col(first) - pmod(first, lit(block_size))
    return (
        ranges.filter(col(first) <= col(last))
        .withColumn(
            "_block_start", explode(sequence(aligned_start, last, lit(block_size)))
        )
        .groupBy(
            *keys,
            greatest(first, block_start).alias(first),
            least(last, block_start + block_size - 1).alias(last)
        )
        .agg(*aggs)
        .withColumn(point_col, explode(sequence(first, last)))
        .groupBy(*keys, point_col)
        .agg(*aggs)
    )
