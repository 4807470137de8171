"""Set similarity self-join using Jaccard similarity.

MinHash LSH generates candidate pairs and is the only step that can cause false negatives. The banding parameters do
not depend on the data, so whether a pair is found is independent of the other sets. Each set is shuffled once per band
as a list of compact integer codes, and compared in the task that receives its bucket. Tasks emit only matching pairs,
regardless of bucket size.

All but the smallest buckets also use prefix filtering: two sets must share one of their rarest items, so frequent
items do not generate candidates. A bitmap filter (Sandes, Teodoro and Melo, Information Systems 2020) prunes most
false positives in a few instructions before exact verification.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    md5,
    pmod,
    sequence,
    signum,
    size,
    sort_array,
    unhex,
    xxhash64,
    zeroifnull,
)

from sectorpulse.operators.joins import broadcast_if_small, expand_group_matches
from sectorpulse.operators.numbering import with_row_index
from sectorpulse.operators.partitioning import (
    repartition_by_hash,
    get_shuffle_parallelism,
)
from sectorpulse.session import SMALL_SPLIT_SETTINGS, default_settings
from sectorpulse.storage.scratch import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BAND = 4
MAX_BUCKET_SIZE = 8
SETS_PER_TILE = 10_000
ITEMS_PER_LOAD = 2_000_000

_BANDS_PER_STEP = 5
_BITMAP_WORDS = 4
_ITEMS_PER_PIECE = 2**16
_BATCHES_PER_TASK = 8
_PENDING_PAIRS = 1_000_000


def find_similar_sets(
    owner_items: DataFrame,
    *,
    threshold: float,
    min_size: int = 1,
    recall: float = 0.99,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find pairs of owners with similar item sets, given (`owner`, `item`) rows.

    Returns `owner_a` < `owner_b`, their `shared` item count and their `similarity`, which is at least `threshold`.
    A pair exactly at the threshold is found with probability `recall`, more similar pairs with higher probability,
    and identical sets always. Buckets with more than `crowd` sets use prefix filtering, which does not reduce recall.
    """
    owner_sets, sets = _distinct_sets(owner_items, threshold, min_size)
    schema = "set_a binary, set_b binary, shared bigint, similarity double"
    matches = materialize(
        _batch_buckets(sets, threshold, recall)
        .applyInArrow(
            lambda members: _BucketBatch(members, threshold, crowd).matches(), schema
        )
        .select(
            least("set_a", "set_b").alias("a"),
            greatest("set_a", "set_b").alias("b"),
            "shared",
            "similarity",
        )
        .distinct()
        .union(
            sets.filter(col("owners") > 1).select(
                "set_id", "set_id", size("items"), lit(1.0)
            )
        )
    )
    return expand_group_matches(matches, owner_sets.select("set_id", "owner")).toDF(
        "owner_a", "owner_b", "shared", "similarity"
    )


def count_comparisons(
    owner_items: DataFrame,
    *,
    threshold: float,
    recall: float = 0.99,
    crowd: int = MAX_BUCKET_SIZE,
) -> int:
    """Count the candidate comparisons that `find_similar_sets` makes, as a measure of the join's cost."""

    def count_pairs(members: pa.Table) -> pa.Table:
        return pa.table(
            {
                "count": [
                    sum(
                        len(a)
                        for a, _ in _BucketBatch(members, threshold, crowd).meetings()
                    )
                ]
            }
        )

    _, sets = _distinct_sets(owner_items, threshold, min_size=1)
    counts = _batch_buckets(sets, threshold, recall).applyInArrow(
        count_pairs, "count bigint"
    )
    return counts.agg(zeroifnull(F.sum("count"))).first()[0]


def _distinct_sets(
    owner_items: DataFrame, threshold: float, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each owner's set, and the deduplicated sets with their `owners` count.

    Items are dictionary-encoded by ascending frequency before the shuffle. Sets are first collected in bounded chunks.
    """
    item_counts = owner_items.groupBy("item").count().orderBy("count", "item")
    codes = broadcast_if_small(with_row_index(item_counts.select("item"), "code"))
    with default_settings(owner_items.sparkSession, SMALL_SPLIT_SETTINGS):
        chunks = materialize(
            owner_items.select("owner", "item")
            .join(codes, "item")
            .groupBy("owner", floor(col("code") / _ITEMS_PER_PIECE))
            .agg(collect_set("code").alias("codes"))
            .select("owner", "codes")
        )
    eligible_chunks = chunks.filter(
        ~col("owner").isin(_find_size_outlier_owners(chunks, threshold))
    )
    owner_sets = _build_owner_sets(
        eligible_chunks.select("owner", explode("codes").alias("code")).join(
            codes, "code"
        ),
        min_size,
    )
    return owner_sets, materialize(
        owner_sets.groupBy("set_id", "items", "hashes").agg(count("*").alias("owners"))
    )


def _find_size_outlier_owners(chunks: DataFrame, threshold: float) -> list:
    """Return owners whose set size differs too much from all others to reach `threshold`.

    Excluding them avoids collecting the full set of a hot key.
    """
    sizes = chunks.groupBy("owner").agg(F.sum(size("codes")).alias("size"))
    size_bin = floor(log("size") / math.log(1.01 / threshold))
    bins = sizes.groupBy(size_bin).agg(count("*"), F.min("owner")).collect()
    bin_ids = {bin_id for bin_id, _, _ in bins}
    return [
        owner
        for bin_id, num_owners, owner in bins
        if num_owners == 1 and not bin_ids & {bin_id - 1, bin_id + 1}
    ]


def _build_owner_sets(encoded_items: DataFrame, min_size: int) -> DataFrame:
    """Collect each owner's encoded `items` (rarest first), their `hashes`, and a `set_id` shared by identical sets.

    The input is deduplicated, so set size is bounded by the number of distinct items, not by the owner's row count.
    """
    return materialize(
        encoded_items.groupBy("owner")
        .agg(
            sort_array(collect_list("code")).alias("items"),
            sort_array(collect_list(xxhash64("item"))).alias("hashes"),
        )
        .filter(size("items") >= min_size)
        .withColumn("set_id", unhex(md5(col("items").cast("string"))))
    )


def _assign_lsh_buckets(
    sets: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Assign each set an LSH bucket per band. Bands are batched to reduce the rows fed to the aggregation."""

    def hash_band(band: int) -> Column:
        seeds = range(band * rows_per_band, (band + 1) * rows_per_band)
        return xxhash64(*(F.min(xxhash64(lit(seed), "salted_item")) for seed in seeds))

    return materialize(
        repartition_by_hash(sets, "set_id")
        .select("set_id", explode("hashes").alias("item"))
        .withColumn("step", explode(lit(list(range(0, num_bands, _BANDS_PER_STEP)))))
        .withColumn("salted_item", xxhash64("step", "item"))
        .groupBy("set_id", "step")
        .agg(array(*map(hash_band, range(_BANDS_PER_STEP))).alias("buckets"))
        .drop("step")
    )


def _batch_buckets(sets: DataFrame, threshold: float, recall: float) -> GroupedData:
    """Group bucket members into batches of whole buckets, scaling the number of batches with the data volume.

    To mitigate skew, an oversized bucket is split into tiles and each pair of tiles becomes its own bucket, spreading
    the comparisons across tasks. `side` is -1 or 1 to distinguish the two tiles of such a pair, and 0 otherwise.
    """
    band_miss_prob = 1 - threshold**ROWS_PER_BAND
    num_bands = (
        math.ceil(math.log(1 - recall) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )
    set_buckets = _assign_lsh_buckets(sets, num_bands, ROWS_PER_BAND)
    bucket = explode("buckets").alias("bucket")
    tile_counts = (
        set_buckets.select(bucket)
        .groupBy("bucket")
        .agg(ceil(count("*") / SETS_PER_TILE).alias("tiles"))
    )
    num_items = sets.agg(zeroifnull(F.sum(size("items")))).first()[0]
    num_tasks = max(
        get_shuffle_parallelism(sets.sparkSession),
        math.ceil(num_items * num_bands / (ITEMS_PER_LOAD * _BATCHES_PER_TASK)),
    )
    tile = pmod(F.hash("set_id"), "tiles")
    other_tile = col("other_tile")
    return (
        set_buckets.repartition(num_tasks, "set_id")
        .join(sets.select("set_id", "items"), "set_id")
        .select("set_id", "items", bucket)
        .join(
            broadcast_if_small(materialize(tile_counts.filter(col("tiles") > 1))),
            "bucket",
            "left",
        )
        .fillna(1, "tiles")
        .withColumn("other_tile", explode(sequence(lit(0), col("tiles") - 1)))
        .select(
            xxhash64(
                "bucket", least(tile, other_tile), greatest(tile, other_tile)
            ).alias("bucket"),
            signum(tile - other_tile).cast("tinyint").alias("side"),
            "set_id",
            "items",
        )
        .withColumn("load_no", pmod("bucket", lit(num_tasks * _BATCHES_PER_TASK)))
        .repartition(num_tasks, "load_no")
        .groupBy("load_no")
    )


class _BucketBatch:
    """Compares the sets in one batch of LSH buckets. Sets are identified by their row index in `members`."""

    def __init__(self, members: pa.Table, threshold: float, crowd: int):
        item_lists = members["items"].combine_chunks()
        self.threshold = threshold
        self.ids = members["set_id"]
        self.sides = members["side"].to_numpy()
        self.items = item_lists.flatten().to_numpy().astype(np.int64)
        self.sizes = item_lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.span = self.items.max() + 1
        _, self.buckets, bucket_sizes = np.unique(
            members["bucket"].to_numpy(), return_inverse=True, return_counts=True
        )
        self.is_crowded = bucket_sizes[self.buckets] > crowd

    def matches(self) -> pa.Table:
        """Return the candidate pairs whose exact similarity reaches the threshold. May contain duplicates."""
        item_keys = self.rows * self.span + self.items
        match_batches = [np.empty((3, 0), np.int64)]
        for a, b in self._candidates():
            pair_indices, items = self._first_items(a, self.sizes[a])
            probe_keys = b[pair_indices] * self.span + items
            is_shared = (
                item_keys.take(np.searchsorted(item_keys, probe_keys), mode="clip")
                == probe_keys
            )
            overlap = np.bincount(pair_indices[is_shared], minlength=len(a))
            match_batches.append(
                np.stack([a, b, overlap])[
                    :, self._similarity(a, b, overlap) >= self.threshold
                ]
            )
        a, b, overlap = np.concatenate(match_batches, axis=1)
        columns = [
            self.ids.take(a),
            self.ids.take(b),
            overlap,
            self._similarity(a, b, overlap),
        ]
        return pa.table(columns, names=["set_a", "set_b", "shared", "similarity"])

    def meetings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of pairs that share a bucket, prefix-filtering buckets with more than `crowd` sets."""
        prefix_lengths = np.minimum(
            self.sizes,
            self.sizes - np.floor(self.sizes * self.threshold).astype(np.int64) + 1,
        )
        rows, items = self._first_items(
            np.arange(len(self.sizes)), np.where(self.is_crowded, prefix_lengths, 1)
        )
        join_keys = self.buckets[rows] * self.span + items * self.is_crowded[rows]
        order = np.argsort(join_keys, kind="stable")
        rows = rows[order]
        join_keys = np.append(join_keys[order], -1)
        left, offset = np.arange(len(rows)), 1
        while len(left := left[join_keys[left] == join_keys[left + offset]]):
            a, b = rows[left], rows[left + offset]
            should_compare = self.sides[a] == -self.sides[b]
            yield a[should_compare], b[should_compare]
            offset += 1

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs that pass the length and bitmap filters.

        Each item flips one bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on
        the size of the sets' symmetric difference.
        """
        bitmaps = np.zeros((_BITMAP_WORDS, len(self.sizes)), np.uint64)
        bits = np.uint64(1) << (self.items // _BITMAP_WORDS % 64).astype(np.uint64)
        np.bitwise_xor.at(
            bitmaps.reshape(-1),
            self.items % _BITMAP_WORDS * len(self.sizes) + self.rows,
            bits,
        )
        pending_pairs, num_pending = [], 0
        for a, b in self.meetings():
            size_a, size_b = self.sizes[a], self.sizes[b]
            min_distance = sum(
                np.bitwise_count(words[a] ^ words[b]).astype(np.int16)
                for words in bitmaps
            )
            min_distance = np.maximum(min_distance, np.abs(size_a - size_b))
            is_candidate = (size_a + size_b - min_distance) / (
                size_a + size_b + min_distance
            ) >= self.threshold
            pending_pairs.append(a[is_candidate] * len(self.sizes) + b[is_candidate])
            num_pending += len(pending_pairs[-1])
            if num_pending >= _PENDING_PAIRS:
                yield from self._distinct_pairs(pending_pairs)
                pending_pairs, num_pending = [], 0
        if num_pending:
            yield from self._distinct_pairs(pending_pairs)

    def _distinct_pairs(
        self, encoded_pairs: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Deduplicate and decode pairs, then split them into batches of about `ITEMS_PER_LOAD` items."""
        a, b = np.divmod(np.unique(np.concatenate(encoded_pairs)), len(self.sizes))
        split_indices = (
            np.flatnonzero(np.diff(np.cumsum(self.sizes[a]) // ITEMS_PER_LOAD)) + 1
        )
        return zip(np.split(a, split_indices), np.split(b, split_indices))

    def _first_items(
        self, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first `counts[i]` items of each set `rows[i]` as parallel arrays of positions `i` and items."""
        positions = np.repeat(np.arange(len(rows)), counts)
        offsets = self.starts[rows] - (np.cumsum(counts) - counts)
        return positions, self.items[offsets[positions] + np.arange(len(positions))]

    def _similarity(
        self, a: np.ndarray, b: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return overlap / (self.sizes[a] + self.sizes[b] - overlap)
