"""Pairwise comparison of rows within hash buckets, without loading a whole skewed bucket into one task.

A skewed bucket is first split by secondary keys, if the operator has keys that preserve every matching pair. A bucket
that still exceeds `tile_size` rows is divided into tiles, and each pair of tiles is a *cell* that any task can process.
Candidate pairs are generated and tested in blocks inside the task, and are never materialized as Spark rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    transform,
    when,
    xxhash64,
)

from sectorpulse.llm.arrays import (
    concat_ranges,
    find_run_boundaries,
    iter_weighted_slices,
)
from sectorpulse.llm.frames import ColumnBatch, map_batches, checkpoint_df
from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.operators.partitioning import repartition_by_hash

TILE_ROWS = 512
BLOCK_PAIRS = 1 << 13
# Cells with at least this many pairs are evaluated as a dense matrix instead of a list of pairs.
DENSE_PAIRS = 1 << 10

IndexPairs = tuple[np.ndarray, np.ndarray]


def split_skewed_buckets(
    entries: DataFrame, secondary_keys: Column, crowd: int
) -> DataFrame:
    """Split buckets with more than `crowd` entries, copying each entry to one sub-bucket per secondary key.

    Matching entries must agree in at least one position of `secondary_keys`.
    """
    skewed_buckets = checkpoint_df(
        entries.groupBy("bucket").count().filter(col("count") > crowd)
    )
    sub_buckets = transform(
        secondary_keys, lambda key, index: xxhash64("bucket", index, key)
    )
    buckets = when(col("count").isNull(), array("bucket")).otherwise(sub_buckets)
    return (
        skew_safe_join(entries, skewed_buckets, ["bucket"], "left")
        .withColumn("bucket", explode(buckets))
        .drop("count")
    )


def assign_to_cells(
    entries: DataFrame, tile_size: int = TILE_ROWS, is_settled: Column | None = None
) -> DataFrame:
    """Return one row per entry and cell, dropping entries with nothing to compare against in their bucket.

    Two entries that both satisfy `is_settled` are never compared. `entries` needs a long `bucket` column and a `node`
    that is unique within each bucket. The added `side` is 0 in a cell that compares a tile with itself, and otherwise
    -1 for one tile and 1 for the other.
    """
    is_settled = lit(False) if is_settled is None else is_settled
    open_tiles = col("open_tiles")
    settled_tiles = col("settled_tiles")
    tile_counts = (
        entries.groupBy("bucket")
        .agg(count_if(~is_settled).alias("open"), count_if(is_settled).alias("settled"))
        .filter((col("open") > 0) & (col("open") + col("settled") > 1))
        .select(
            "bucket",
            *(
                ceil(col(status) / tile_size).alias(f"{status}_tiles")
                for status in ("open", "settled")
            ),
        )
    )
    node_hash = xxhash64("node")
    other_tile = col("other_tile")
    own_tile = when(is_settled, open_tiles + pmod(node_hash, settled_tiles)).otherwise(
        pmod(node_hash, open_tiles)
    )
    n_candidate_tiles = open_tiles + when(is_settled, 0).otherwise(settled_tiles)
    return (
        skew_safe_join(entries, tile_counts, ["bucket"])
        .withColumn("other_tile", explode(sequence(lit(0), n_candidate_tiles - 1)))
        .withColumn(
            "cell",
            greatest(own_tile, other_tile) * open_tiles + least(own_tile, other_tile),
        )
        .withColumn("side", signum(own_tile - other_tile).cast("byte"))
        .drop("open_tiles", "settled_tiles", "other_tile")
    )


def map_cells(
    cell_entries: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete cells, sorted as `iter_close_pairs` expects, and return its output rows."""
    sorted_entries = repartition_by_hash(
        cell_entries, "bucket", "cell"
    ).sortWithinPartitions("bucket", "cell", "side")
    return map_batches(
        sorted_entries,
        lambda batches: (
            out for cells in _align_batches_to_cells(batches) for out in func(cells)
        ),
        schema,
    )


def iter_close_pairs(
    cells: pa.RecordBatch, is_close: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[IndexPairs]:
    """Yield blocks of within-cell row index pairs that satisfy `is_close`, which must support NumPy broadcasting."""
    side = cells["side"].to_numpy()
    bounds = _find_cell_boundaries(cells)
    starts, stops = bounds[:-1], bounds[1:]
    right_starts = starts + np.add.reduceat(side < 0, starts, dtype=np.int64)
    left_stops = np.where(side[starts] == 0, stops, right_starts)
    is_dense = (left_stops - starts) * (stops - right_starts) >= DENSE_PAIRS

    for cell in np.flatnonzero(is_dense):
        left, right = np.ogrid[
            starts[cell] : left_stops[cell], right_starts[cell] : stops[cell]
        ]
        rows, columns = np.nonzero(is_close(left, right) & (left < right))
        yield rows + starts[cell], columns + right_starts[cell]

    left_counts = np.where(is_dense, 0, left_stops - starts)
    left_indices = concat_ranges(starts, left_counts)
    candidate_starts = np.maximum(
        left_indices + 1, np.repeat(right_starts, left_counts)
    )
    candidate_counts = np.repeat(stops, left_counts) - candidate_starts
    for block in iter_weighted_slices(candidate_counts, BLOCK_PAIRS):
        left = np.repeat(left_indices[block], candidate_counts[block])
        right = concat_ranges(candidate_starts[block], candidate_counts[block])
        close_mask = is_close(left, right)
        yield left[close_mask], right[close_mask]


def _find_cell_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_boundaries(batch["bucket"].to_numpy(), batch["cell"].to_numpy())


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Carry the last cell of each batch over to the next batch, since it may be incomplete."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        last_cell_start = int(_find_cell_boundaries(combined)[-2])
        carryover = [combined[last_cell_start:]]
        if last_cell_start:
            yield combined[:last_cell_start]
    yield from carryover
