"""Iterative outlier removal by sigma clipping."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    nanvl,
    percentile_approx,
    stddev_pop,
    struct,
)

from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.storage.scratch import materialize, staged

# Prevents floating-point error from clipping a value that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip(
    df: DataFrame, value_col: str, *, key: str, deviations: float
) -> DataFrame:
    """Remove values more than `deviations` standard deviations from the mean per `key`, repeating until convergence.

    Returns the `kept` and `removed` counts, the `mean` and maximum (`greatest`) of the retained values, and the
    number of `passes` that removed outliers. Retained values always form a range, so the input is written once and
    each pass is a single aggregation that tightens each key's bounds. Values are centered on their key's median
    because, for large and nearly equal values, the rounding error of a plain mean can exceed their spread.
    """
    if deviations < 1:
        raise ValueError("Less than one standard deviation could remove every value.")
    with staged(df.select(key, value_col)) as values:
        medians = materialize(
            values.groupBy(key).agg(
                percentile_approx(value_col, 0.5, 100).alias("centre")
            )
        )
        initial_bounds = medians.withColumns(
            {"low": lit(-math.inf), "high": lit(math.inf), "passes": lit(0)}
        )
        unclipped = skew_safe_join(values, initial_bounds, [key])
        state = materialize(
            _compute_clipping_stats(unclipped, value_col, [key], deviations).withColumn(
                "size", col("kept")
            )
        )
        while not (unconverged := state.filter("has_outliers")).isEmpty():
            bounds = unconverged.select(
                key,
                "size",
                "centre",
                "low",
                "high",
                (col("passes") + 1).alias("passes"),
            )
            is_inlier = (col(value_col) - col("centre")).between(
                col("low"), col("high")
            )
            inliers = skew_safe_join(values, bounds, [key]).filter(is_inlier)
            updated_stats = _compute_clipping_stats(
                inliers, value_col, [key, "size"], deviations
            )
            state = materialize(
                state.filter(~col("has_outliers")).unionByName(updated_stats)
            )
    return state.select(
        key,
        "kept",
        (col("size") - col("kept")).alias("removed"),
        "mean",
        "greatest",
        "passes",
    )


def _compute_clipping_stats(
    inliers: DataFrame, value_col: str, keys: list[str], deviations: float
) -> DataFrame:
    offset = col(value_col) - col("centre")
    mean_offset = avg(offset)
    min_offset = F.min(offset)
    max_offset = F.max(offset)
    threshold = stddev_pop(offset) * (deviations * _TOLERANCE_FACTOR)
    lower_bound = greatest("low", nanvl(mean_offset - threshold, "low"))
    upper_bound = least("high", nanvl(mean_offset + threshold, "high"))
    return (
        inliers.groupBy(*keys, "centre", "passes", "low", "high")
        .agg(
            count("*").alias("kept"),
            avg(value_col).alias("mean"),
            F.max(value_col).alias("greatest"),
            struct(lower_bound.alias("low"), upper_bound.alias("high")).alias("next"),
            (
                (min_offset < max_offset)
                & ((min_offset < lower_bound) | (max_offset > upper_bound))
            ).alias("has_outliers"),
        )
        .select(
            *keys,
            "centre",
            "passes",
            "kept",
            "mean",
            "greatest",
            "has_outliers",
            "next.*",
        )
    )
