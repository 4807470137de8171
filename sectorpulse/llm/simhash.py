"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku, Jain and Das Sarma, WWW 2007).

Each fingerprint is split into `max_distance + key_blocks` blocks. Two fingerprints within Hamming distance
`max_distance` match on at least `key_blocks` blocks, so joining on every combination of that many blocks finds all
pairs. In skewed buckets, the remaining bits are split into blocks again, and a pair must also match on one of those.
This extends the join key from 21 to 30 bits wherever near-duplicates, or billions of documents, overfill the buckets.

Edge cases: a null or blank text has fingerprint 0 and is matched normally. A text shorter than one shingle is treated
as a single shingle, and texts are never truncated. A bit set in exactly half of the shingles is 0. Every row gets a
result, even if its id is null or duplicated. Other columns are not read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    row_number,
    struct,
    to_json,
    transform,
    xxhash64,
)

from sectorpulse.llm.arrays import iter_index_blocks, find_run_boundaries
from sectorpulse.llm.buckets import (
    TILE_ROWS,
    iter_close_pairs,
    assign_to_cells,
    map_cells,
    split_skewed_buckets,
)
from sectorpulse.llm.frames import (
    ColumnBatch,
    doc_key,
    select_keyed_rows,
    checkpoint_df,
    apply_text_udf,
)
from sectorpulse.llm.graph import LINK_SCHEMA, UnionFind, propagate_component_min
from sectorpulse.llm.words import LOWERCASE_TABLE, TokenizedTexts
from sectorpulse.operators.joins import skew_safe_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Shingles hashed per block. Keeps per-bit counts within 16 bits, so one 64-bit sum counts four bit positions at once.
BLOCK_SHINGLES = 1 << 13
LANE_BITS = 16
LANE_ONES = np.uint64(0x0001_0001_0001_0001)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash as a long: the bitwise majority of all word shingles' XXH64 hashes, with A-Z lowercased."""
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_blocks: int = 2,
    tile: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `fingerprint` and `component_id` for every row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the minimum non-null id in
    each connected component.
    """
    hashed_df = checkpoint_df(
        docs.select("doc_id", fingerprint(col("text"), shingle_words).alias("node"))
    )
    nodes = checkpoint_df(
        hashed_df.groupBy("node").agg(F.min("doc_id").alias("component_id"))
    )
    clusters_df = propagate_component_min(
        nodes, find_hamming_links(nodes, max_distance, key_blocks, tile), "component_id"
    )
    return skew_safe_join(hashed_df, clusters_df, ["node"]).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_blocks: int = 2,
    tile: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, choosing the lowest id (nulls last).

    Ties on id are broken by row content.
    """
    sort_key = struct(col("doc_id").isNull().alias("nameless"), doc_key())
    hashed_df = docs.select(
        sort_key.alias("first"), fingerprint(col("text"), shingle_words).alias("node")
    )
    nodes = checkpoint_df(hashed_df.groupBy("node").agg(F.min("first").alias("first")))
    clusters_df = propagate_component_min(
        nodes, find_hamming_links(nodes, max_distance, key_blocks, tile), "first"
    )
    canonical_keys_df = clusters_df.select("first.doc").distinct()

    doc_window = Window.partitionBy("doc").orderBy(
        to_json(col("row").dropFields("text"))
    )
    unique_df = (
        select_keyed_rows(docs)
        .withColumn("copy_no", row_number().over(doc_window))
        .filter(col("copy_no") == 1)
    )
    return unique_df.join(canonical_keys_df, "doc", "left_semi").select("row.*")


def find_hamming_links(
    nodes: DataFrame, max_distance: int, key_blocks: int = 2, tile: int = TILE_ROWS
) -> DataFrame:
    """Return edges between the distinct fingerprints in `node`.

    The edges produce the same connected components as linking every pair within Hamming distance `max_distance`.
    """
    if (
        max_distance < 0
        or key_blocks < 1
        or max_distance + key_blocks > FINGERPRINT_BITS
    ):
        raise ValueError(
            f"{FINGERPRINT_BITS} bits cannot be cut into {max_distance} + {key_blocks} blocks."
        )

    def find_cell_links(cells: pa.RecordBatch) -> Iterator[ColumnBatch]:
        union_find = UnionFind(cells["node"].to_numpy())
        hashes = cells["node"].to_numpy().view(np.uint64)
        for pairs in iter_close_pairs(
            cells, lambda a, b: np.bitwise_count(hashes[a] ^ hashes[b]) <= max_distance
        ):
            union_find.unite(*pairs)
        yield union_find.stars()

    key_masks, secondary_masks = zip(*_iter_block_masks(max_distance, key_blocks))
    masks_df = nodes.select(
        "node", posexplode(lit(np.array(key_masks))).alias("table", "mask")
    )
    keyed_df = masks_df.withColumn(
        "bucket", xxhash64("table", col("node").bitwiseAND(col("mask")))
    ).drop("mask")
    secondary_keys = transform(
        array(*map(lit, secondary_masks))[col("table")],
        lambda mask: col("node").bitwiseAND(mask),
    )
    bucketed_df = split_skewed_buckets(keyed_df, secondary_keys, crowd=tile // 4).drop(
        "table"
    )
    return map_cells(assign_to_cells(bucketed_df, tile), find_cell_links, LINK_SCHEMA)


def _iter_block_masks(
    max_distance: int, key_blocks: int
) -> Iterator[tuple[np.int64, np.ndarray]]:
    """Yield each table's key mask and the `max_distance + 1` secondary masks that partition the remaining bits."""
    bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    for selected_blocks in combinations(
        np.array_split(bits, max_distance + key_blocks), key_blocks
    ):
        key_mask = np.bitwise_or.reduce(np.concatenate(selected_blocks))
        secondary_blocks = np.array_split(bits[bits & key_mask == 0], max_distance + 1)
        yield key_mask, np.array(
            [np.bitwise_or.reduce(block) for block in secondary_blocks]
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    shingle_widths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - shingle_widths + 1
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), dtype=np.int64)
    for text_idx, positions in iter_index_blocks(shingle_counts, BLOCK_SHINGLES):
        shingle_starts = words.bounds[text_idx] + positions
        shingles = words.phrases(
            shingle_starts, shingle_starts + shingle_widths[text_idx]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(shingles),
        )
        run_starts = find_run_boundaries(text_idx)[:-1]
        bit_counts[text_idx[run_starts]] += _count_set_bits(hashes, run_starts)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _count_set_bits(hashes: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Count how many hashes have each bit set, for each run beginning at an index in `run_starts`."""
    counts = np.empty((len(run_starts), FINGERPRINT_BITS), dtype=np.int64)
    for bit in range(LANE_BITS):
        lanes = np.add.reduceat(hashes >> bit & LANE_ONES, run_starts)
        counts[:, bit::LANE_BITS] = (
            lanes.astype("<u8").view("<u2").reshape(len(run_starts), -1)
        )
    return counts
