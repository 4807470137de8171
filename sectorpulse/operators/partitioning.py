"""Repartitioning helpers that preserve parallelism where Spark's size estimates would reduce it."""

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.functions.columns import ColumnOrName


def repartition_by_hash(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Hash-partition `df` across all shuffle partitions. Use for rows that are small but expensive to process.

    The partition count is explicit so that AQE does not coalesce the partitions based on their byte size.
    """
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *keys)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive parsing, since its few row groups would leave most cores idle.

    Streaming DataFrames and scans with enough input splits are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() > 2 * num_cores
        else df.repartition(num_cores)
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
