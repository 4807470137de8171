"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    percentile_approx,
    raise_error,
    struct,
    when,
)

from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.storage.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the `lower` and `upper` values on either side of the quantile for each group and `percent` (1 to 99).

    Among n values in ascending order, their ranks are ceil(n * percent / 100) and floor(n * percent / 100) + 1.
    `keys` and `value_col` must not contain nulls, and `df` is scanned twice.

    A sketch with a guaranteed rank error brackets each quantile. Values below the bracket are only counted,
    and only those inside it (about 4 / `accuracy` of the group) are sorted.
    """
    margin = 2 / accuracy
    bound_quantiles = [
        min(max(percent / 100 + sign * margin, 0.0), 1.0)
        for percent in percents
        for sign in (-1, 1)
    ]
    double_value = col(value_col).cast("double")
    sketches = df.groupBy(*keys).agg(
        count("*").alias("_size"),
        percentile_approx(double_value, bound_quantiles, accuracy).alias("_edges"),
    )
    brackets = [
        struct(
            lit(percent).alias("percent"),
            col("_edges")[2 * index].alias("_low"),
            col("_edges")[2 * index + 1].alias("_high"),
        )
        for index, percent in enumerate(percents)
    ]
    rank_window = Window.partitionBy(*keys, "percent").orderBy(
        asc_nulls_first("_inside")
    )
    scaled_rank = col("_position") * 100
    scaled_target = col("_size") * col("percent")
    return (
        skew_safe_join(df, materialize(sketches), keys)
        .select(*keys, value_col, "_size", inline(array(*brackets)))
        .filter(double_value <= col("_high"))
        .groupBy(
            *keys,
            "percent",
            "_size",
            when(double_value >= col("_low"), col(value_col)).alias("_inside"),
        )
        .count()
        .withColumn("_position", F.sum("count").over(rank_window))
        .groupBy(*keys, "percent")
        .agg(
            _first_value_or_raise(scaled_rank >= scaled_target).alias("lower"),
            _first_value_or_raise(scaled_rank > scaled_target).alias("upper"),
        )
    )


def _first_value_or_raise(condition: Column) -> Column:
    first_value = min_by("_inside", when(condition, col("_position")))
    return coalesce(
        first_value,
        raise_error("A quantile lies outside the bracket that its sketch guarantees."),
    )
