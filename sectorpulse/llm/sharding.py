"""Uniform shuffling into exactly sized shards, using a hypergeometric communication matrix (Gustedt, SPAA 2003).

Under a uniform permutation, the row counts sent from each input partition to each target follow a multivariate
hypergeometric distribution. This matrix of counts is sampled first. Each partition then permutes its rows and assigns
them to targets according to its row of the matrix, a single exchange moves them, and each target permutes the rows it
receives. Targets are *cells* (contiguous ranges of slots), so no task has to sort an entire shard.

Edge cases: row contents are never inspected, so nulls, long texts and duplicate rows need no special handling. If there
are fewer rows than shards, the last shards are empty. Existing `shard` and `slot` columns are overwritten.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from sectorpulse.llm.arrays import sizes_to_offsets, find_run_boundaries
from sectorpulse.llm.frames import checkpoint_df

CELL_ROWS = 200_000
MIN_CELLS_PER_SHARD = 32
# Number of low bits `monotonically_increasing_id` uses for the row index. The upper bits hold the partition id.
ROW_BITS = 33


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it, both zero-based. Shard sizes differ by at most one.

    Every permutation is equally likely. The result is deterministic for a given seed and input partitions.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    # Checkpoint row positions before counting, so that retried tasks see positions consistent with the matrix.
    permuted_df = checkpoint_df(
        df.select(
            struct("*").alias("row"),
            xxhash64(lit(seed), monotonically_increasing_id()).alias("lot"),
        )
        .sortWithinPartitions("lot")
        .select("row", monotonically_increasing_id().alias("place"))
    )
    counts = dict(permuted_df.groupBy(shiftright("place", ROW_BITS)).count().collect())
    partition_sizes = np.array(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)]
    )

    shard_sizes = _split_evenly(partition_sizes.sum(), n_shards)
    cells_per_shard = max(MIN_CELLS_PER_SHARD, math.ceil(shard_sizes[0] / cell_rows))
    cell_sizes = _split_evenly(shard_sizes[:, None], cells_per_shard)
    first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()
    matrix = CommunicationMatrix(partition_sizes, cell_sizes.ravel(), seed)

    @arrow_udf("struct<shard: int, first_slot: long>")
    def assign_cell_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for cells in matrix.targets(
            np.divmod(row_ids.to_numpy(), 1 << ROW_BITS) for row_ids in batches
        ):
            shards = (cells // cells_per_shard).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [shards, first_slots[cells]], ["shard", "first_slot"]
            )

    cell_window = Window.partitionBy("shard", "first_slot").orderBy(
        xxhash64("place", lit(seed)), "place"
    )
    assigned_df = (
        permuted_df.withColumn("cell", assign_cell_udf("place"))
        .select("row", "place", "cell.*")
        .withColumn("slot", col("first_slot") + row_number().over(cell_window) - 1)
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with the given row and column sums, distributed as under a uniform permutation.

    The full matrix is never materialised. Sources are recursively bisected, and a seeded sample splits each target's
    remaining quota between the halves. Any task can therefore compute any row with a logarithmic number of samples.
    """

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that `source` sends to each target."""
        offsets = sizes_to_offsets(self.source_sizes)
        low = 0
        high = len(self.source_sizes)
        quota = self.target_sizes
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            lower_quota = sample_multivariate_hypergeometric(
                rng, quota, offsets[middle] - offsets[low]
            )
            low, high, quota = (
                (low, middle, lower_quota)
                if source < middle
                else (middle, high, quota - lower_quota)
            )
        return quota

    def targets(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Yield the targets for each batch of rows, given each row's source and its rank within that source.

        The latest matrix row is cached, so consecutive rows from the same source reuse it, even across batches.
        """
        get_end_offsets = lru_cache(maxsize=1)(lambda source: self.row(source).cumsum())
        for sources, ranks in batches:
            targets = np.empty(len(sources), dtype=np.int64)
            bounds = find_run_boundaries(sources)
            for start, stop in zip(bounds, bounds[1:]):
                targets[start:stop] = np.searchsorted(
                    get_end_offsets(sources[start]), ranks[start:stop], "right"
                )
            yield targets


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, supporting populations above NumPy's limit of 10^9 items.

    Bernoulli sampling gives a uniform subset of roughly the requested size. Resampling the unselected or selected items
    corrects the shortfall or excess while preserving uniformity. The last few items are sampled individually.
    """
    selected = np.zeros_like(category_sizes)
    while shortfall := size - selected.sum():
        pool = category_sizes - selected if shortfall > 0 else selected
        if abs(shortfall) > len(pool):
            drawn = rng.binomial(pool, abs(shortfall) / pool.sum())
        else:
            items = np.sort(
                rng.choice(pool.sum(), abs(shortfall), replace=False, shuffle=False)
            )
            drawn = np.diff(np.searchsorted(items, sizes_to_offsets(pool)))
        selected = selected + np.sign(shortfall) * drawn
    return selected


def _split_evenly(total: np.ndarray, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)
