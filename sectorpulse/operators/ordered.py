"""Skew-safe window operations over groups of any size.

A standard window sorts an entire group in one task. These operators range-partition large groups into slices by
sort order. Rows are sorted only within their slice, and each slice receives one summary row for the other slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    desc,
    get,
    isnotnull,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.operators.partitioning import get_shuffle_parallelism
from sectorpulse.storage.scratch import materialize

MIN_SLICE_ROWS = 5000
SLICES_PER_PARTITION = 16


def with_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `slice_no`, which increases with `order` within a group and is null for groups that are not split.

    Boundaries are sampled by row hash, so slices are similar in size despite key or timestamp skew, and their
    number scales with the partition count rather than the data volume. `order` should not have large groups of ties,
    and `rows` should be cheap to scan repeatedly.
    """
    rows_per_slice = max(
        MIN_SLICE_ROWS,
        rows.count()
        // (SLICES_PER_PARTITION * get_shuffle_parallelism(rows.sparkSession)),
    )
    with_group_hash = rows.withColumn("_group", xxhash64(*keys))
    sort_key = struct(*order)
    sampled = with_group_hash.filter(
        pmod(xxhash64(*keys, *order), lit(rows_per_slice)) == 0
    )
    boundaries = materialize(
        sampled.groupBy("_group").agg(sort_array(collect_set(sort_key)).alias("_cuts"))
    )
    max_boundaries = boundaries.agg(F.max(size("_cuts"))).first()[0]
    if max_boundaries is None:
        return rows.withColumn("slice_no", lit(None).cast("int"))

    with_boundaries = skew_safe_join(with_group_hash, boundaries, ["_group"], "left")
    return with_search_sorted(
        with_boundaries, "slice_no", sort_key, "_cuts", max_boundaries
    ).drop("_group", "_cuts")


def with_search_sorted(
    rows: DataFrame, output_col: str, value: Column, array_col: str, max_size: int
) -> DataFrame:
    """Add the number of elements <= `value` in `array_col`, an ascending array of at most `max_size` elements.

    The result is null if the array is null. The binary search is unrolled so that it stays in generated code.
    """
    count = col(output_col)
    rows = rows.withColumn(output_col, when(isnotnull(array_col), 0))
    for bit in reversed(range(max_size.bit_length())):
        should_advance = get(array_col, count + (2**bit - 1)) <= value
        rows = rows.withColumn(
            output_col, when(should_advance, count + 2**bit).otherwise(count)
        )
    return rows


def with_running_aggregate(
    sliced: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column] = asc,
) -> DataFrame:
    """Add `agg_func(value)` over the preceding rows in each group, or null for the first row.

    `sliced` must come from `with_slices`, and `agg_func` must be able to merge its own partial results: sum, min
    or max. Pass `direction=F.desc` to aggregate over the following rows instead.
    """
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    cross_slice_window = preceding_frame.partitionBy(*keys).orderBy(
        direction("slice_no")
    )
    slice_window = preceding_frame.partitionBy(*keys, "slice_no").orderBy(
        "_is_row", *map(direction, order)
    )
    summaries = (
        sliced.filter(col("slice_no").isNotNull())
        .withColumn("_value", value)
        .groupBy(*keys, "slice_no")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(cross_slice_window),
                "_is_row": lit(False),
            }
        )
    )
    return (
        sliced.withColumns({"_value": value, "_is_row": lit(True)})
        .unionByName(summaries, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(slice_window))
        .filter("_is_row")
        .drop("_value", "_is_row")
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the preceding row's `order` and `carry` columns (a skew-safe `lag`)."""
    sliced = with_slices(rows, keys, order)
    return with_running_aggregate(
        sliced, "previous", F.max, struct(*order, *carry), keys=keys, order=order
    ).drop("slice_no")


def build_version_history(
    records: DataFrame, value_col: str, *, key: str, since: str, tie_break: str
) -> DataFrame:
    """Build an SCD Type 2 history of the non-null `value_col`, with version_no (from 1), valid_from and valid_to.

    Among records with the same key and `since`, the highest `tie_break` is kept. The latest version is open-ended.
    """
    window_args = {"keys": [key], "order": ["valid_from"]}
    deduped_records = materialize(
        records.groupBy(key, col(since).alias("valid_from")).agg(
            max_by(value_col, tie_break).alias(value_col)
        )
    )
    is_change = ~col(value_col).eqNullSafe(col("previous")[value_col])
    changes = materialize(
        with_lag(deduped_records, carry=[value_col], **window_args)
        .filter(is_change)
        .drop("previous")
    )
    numbered = with_running_aggregate(
        with_slices(changes, **window_args), "earlier", F.sum, lit(1), **window_args
    )
    return with_running_aggregate(
        numbered, "valid_to", F.min, col("valid_from"), direction=desc, **window_args
    ).select(
        key,
        (zeroifnull("earlier") + 1).cast("int").alias("version_no"),
        value_col,
        "valid_from",
        "valid_to",
    )
