"""Cluster rows by a partition key, skipping the shuffle for rows already clustered in their source files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    floor,
    least,
    pmod,
    xxhash64,
)

from sectorpulse.operators.joins import MAX_BROADCAST_KEYS
from sectorpulse.session import MAX_OPEN_FILES, SMALL_SPLIT_SETTINGS, default_settings
from sectorpulse.storage.scratch import materialize

BLOCK_ROWS = 16_000
MIN_RUN_ROWS = 1000
# Row groups that would need more scans than this fall back to Spark's external sort.
MAX_SCANS = 16


def distribute_for_write(
    source_df: DataFrame,
    partition_key: Column,
    extra_df: DataFrame | None = None,
    max_runs: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Distribute `source_df` and `extra_df` so each task can write one file per `partition_key` value it holds.

    `source_df` must be a Parquet scan, optionally filtered. A run is the rows of one file block that share a partition
    key. Long runs stay in the task that reads them and all other rows are rebalanced, so the source ordering only
    affects performance.

    A row group cannot span input splits. One that is too large to sort in memory is read in several scans, each
    selecting a subset of its rows.
    """
    # Identify runs by file position, which is stable across scans, unlike task assignment.
    block = floor(col("_metadata.row_index") / BLOCK_ROWS)
    tagged_df = source_df.withColumn(
        "_run", xxhash64("_metadata.file_path", block, partition_key)
    )
    runs = _compute_run_stats(tagged_df, partition_key)
    is_long = col("_rows") >= MIN_RUN_ROWS
    long_runs, clustered_dfs = runs.filter(is_long), []
    if 0 < long_runs.count() <= max_runs:
        clustered_dfs = [
            tagged_df.join(broadcast(subset), "_run", "left_semi").drop("_run")
            for subset in _split_runs_by_label(long_runs)
        ]
        tagged_df, runs = tagged_df.join(
            broadcast(long_runs), "_run", "left_anti"
        ), runs.filter(~is_long)
    num_scans = _scan_count(runs, F.sum("_load"))
    unclustered_dfs = [
        tagged_df.filter(pmod("_run", num_scans) == scan).drop("_run")
        for scan in range(num_scans)
    ]
    shuffle_df = reduce(
        DataFrame.unionByName,
        unclustered_dfs if extra_df is None else [*unclustered_dfs, extra_df],
    )
    rebalanced_df = (
        shuffle_df.withColumn("_label", partition_key)
        .hint("rebalance", "_label")
        .drop("_label")
    )
    return reduce(DataFrame.unionByName, [*clustered_dfs, rebalanced_df])


def _compute_run_stats(tagged_df: DataFrame, partition_key: Column) -> DataFrame:
    """Return each run's key hash, split, row count and load (estimated bytes as a fraction of a task's sort budget)."""
    runs = tagged_df.groupBy("_run").agg(
        F.min(xxhash64(partition_key)).alias("_label"),
        F.min(xxhash64("_metadata.file_path")).alias("_file"),
        F.min(xxhash64("_metadata.file_path", "_metadata.file_block_start")).alias(
            "_split"
        ),
        F.max("_metadata.file_size").alias("_file_bytes"),
        F.max("_metadata.file_block_length").alias("_split_bytes"),
        F.max("_metadata.row_index").alias("_last_row"),
        count("*").alias("_rows"),
    )
    row_bytes = col("_file_bytes") / (
        F.max("_last_row").over(Window.partitionBy("_file")) + 1
    )
    # A row group is assigned to the split containing its midpoint, so a normal task can read twice the split length.
    load = col("_rows") * row_bytes / (2 * col("_split_bytes"))
    with default_settings(tagged_df.sparkSession, SMALL_SPLIT_SETTINGS):
        return materialize(
            runs.select("_run", "_label", "_split", "_rows", load.alias("_load"))
        )


def _split_runs_by_label(runs: DataFrame) -> list[DataFrame]:
    """Split `runs` by partition key so each task has either few enough keys to skip sorting or few rows to sort."""
    ranked_runs = runs.withColumn(
        "_label_no", dense_rank().over(Window.partitionBy("_split").orderBy("_label"))
    )
    # Spark falls back to sorting as soon as it reaches the open file limit, so stay one below it.
    num_scans = _scan_count(
        ranked_runs, least(F.max("_label_no") / (MAX_OPEN_FILES - 1), F.sum("_load"))
    )
    return (
        [runs]
        if num_scans == 1
        else [
            ranked_runs.filter(col("_label_no") % num_scans == scan)
            for scan in range(num_scans)
        ]
    )


def _scan_count(runs: DataFrame, required_scans: Column) -> int:
    """Return the maximum of `required_scans` across input splits, rounded up and capped at `MAX_SCANS`."""
    max_required = (
        runs.groupBy("_split")
        .agg(ceil(required_scans).alias("_scans"))
        .agg(F.max("_scans"))
        .first()[0]
    )
    return min(max_required or 1, MAX_SCANS)
