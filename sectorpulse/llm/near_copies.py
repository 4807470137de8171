"""Weight training examples so that each group of near duplicates counts as one text.

Texts with the same label are near duplicates if their word trigrams have a MinHash-estimated Jaccard similarity of at
least 0.5. This also tolerates edits that flip many bits of a SimHash fingerprint. Only the signatures are collected,
so memory use does not depend on text length. A text of fewer than three words is never grouped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64

from sectorpulse.llm.arrays import to_list_array, mix64, find_run_boundaries
from sectorpulse.llm.frames import apply_text_udf
from sectorpulse.llm.graph import UnionFind
from sectorpulse.llm.words import LOWERCASE_ALPHANUMERIC_TABLE, TokenizedTexts

SHINGLE_WORDS = 3
BANDS, BAND_HASHES = 24, 3
NUM_HASHES = BANDS * BAND_HASHES
MIN_SIMILARITY = 0.5
# Weights are rounded to multiples of this value, so that their sums are exact in any order.
WEIGHT_UNIT = 2.0**-30


def weight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Add a `weight` of 1 / near-duplicate group size to each row returned by `sample_labelled_texts`."""
    keyed_examples = examples.withColumn("text_hash", xxhash64("text"))
    signature = apply_text_udf(_compute_minhash_signatures, "array<int>", col("text"))
    signature_rows = keyed_examples.select(
        "text_hash", "label", signature.alias("signature")
    ).filter(size("signature") > 0)
    table = signature_rows.toArrow().sort_by("text_hash")
    signatures = (
        table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_HASHES)
    )
    group_sizes = _compute_group_sizes(signatures, table["label"].to_numpy())
    weights = pa.table(
        {
            "text_hash": table["text_hash"],
            "weight": np.round(1 / group_sizes / WEIGHT_UNIT) * WEIGHT_UNIT,
        }
    )
    duplicate_weights = examples.sparkSession.createDataFrame(
        weights.filter(group_sizes > 1)
    )
    return (
        keyed_examples.join(broadcast(duplicate_weights), "text_hash", "left")
        .fillna({"weight": 1.0})
        .drop("text_hash")
    )


def _compute_minhash_signatures(texts: pa.Array) -> pa.ListArray:
    """Return a MinHash signature of `NUM_HASHES` values for each text, or an empty list if it has no shingles."""
    words = TokenizedTexts(texts, LOWERCASE_ALPHANUMERIC_TABLE)
    text_indices, window_starts = words.windows(SHINGLE_WORDS)
    shingles = words.hashes(SHINGLE_WORDS)[window_starts].astype(np.uint32)
    text_offsets = find_run_boundaries(text_indices)[:-1]
    multipliers = (
        mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, text_offsets)
            for multiplier in multipliers
        ]
    )
    return to_list_array(
        min_hashes.ravel().view(np.int32), (words.counts >= SHINGLE_WORDS) * NUM_HASHES
    )


def _compute_group_sizes(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the size of each text's near-duplicate group.

    Sorting by an LSH band makes texts that match on it adjacent. Adjacent texts are then compared by full signature.
    """
    union_find = UnionFind(np.arange(len(labels)))
    for band in np.split(signatures, BANDS, axis=1):
        order = np.lexsort([*band.T, labels])
        a, b = order[:-1], order[1:]
        is_match = (labels[a] == labels[b]) & (
            (signatures[a] == signatures[b]).mean(axis=1) >= MIN_SIMILARITY
        )
        union_find.unite(a[is_match], b[is_match])
    group_ids = union_find.parents()
    return np.bincount(group_ids)[group_ids]
