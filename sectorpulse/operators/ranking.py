"""Top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from sectorpulse.functions.columns import ColumnOrName


def top_k(
    df: DataFrame, k: int, order: Sequence[ColumnOrName], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows by `order`, overall or `per` group, with a one-based `rank_no`.

    Spark applies the limit in each task before the shuffle, so no task has to collect an entire group.
    """
    rank_no = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= k)
