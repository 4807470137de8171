"""Compact integer surrogate keys that replace long IDs in repeatedly shuffled rows."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from sectorpulse.storage.scratch import materialize

# `monotonically_increasing_id` stores the per-partition row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_row_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a stable, consecutive, zero-based index in the row order of `df`, using the narrowest type that fits."""
    with_ids = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    index_type = (
        "smallint"
        if offsets[-1] <= 2**15
        else "int" if offsets[-1] <= 2**31 else "bigint"
    )
    return with_ids.withColumn(
        output_col,
        (get(lit(offsets), partition_id) + col(output_col) % 2**_ROW_BITS).cast(
            index_type
        ),
    )
