"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri et al. 2006; Xiao et al. 2008).

Each *window* of a benchmark item is a set of word shingles with their offsets. A document contains the window if a span
of the same length matches at least `min_containment` of those shingles at the same offsets; 1 requires an exact match.
A span that may miss m shingles must contain one of any m + 1, so only the m + 1 rarest in the corpus are joined. Each
candidate match is checked to fit within the document, then verified against the actual words.

The corpus is scanned twice, to count and to match, and its text is not shuffled: a fixed-size bitmap filter drops
nearly all non-benchmark shingles on the map side. The benchmark itself can be any size.

Edge cases: words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A text that is null or
has no words is clean as a document and matches nothing as an item. An item shorter than the window forms a single
window, and long texts are never truncated. Items that share an ID count as one, and an item with a null ID contributes
to `hit_words` but not to `item_ids`. Every document row gets a result, even if its ID is null or duplicated. Other
columns are not read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    decode,
    expr,
    flatten,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    when,
    zip_with,
)

from sectorpulse.llm.arrays import parent_indices, concat_ranges
from sectorpulse.llm.frames import (
    DOC_KEY_TYPE,
    ColumnBatch,
    doc_key,
    select_keyed_rows,
    select_keyed_texts,
    map_text_chunks,
    checkpoint_df,
    apply_text_udf,
    join_doc_results,
)
from sectorpulse.llm.words import LOWERCASE_ALPHANUMERIC_TABLE, TokenizedTexts
from sectorpulse.operators.joins import skew_safe_join


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting overlap between documents and a benchmark.

    `filter_bits` is the base-2 logarithm of the filter's size in bits (8 MB by default). An undersized filter lets
    more false positives into the join but does not affect the results.
    """

    window: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0
    filter_bits: int = 26

    def __post_init__(self):
        if (
            self.window < 1
            or self.shingle_words < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Windows and shingles have at least one word, and 0 < min_containment <= 1."
            )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, sorted `hit_words` (0-based positions) and sorted `item_ids` for each document row.

    `benchmark` must have `item_id` and `text` columns.
    """
    hits_by_doc = (
        find_contained_windows(docs, benchmark, overlap)
        .groupBy("doc")
        .agg(
            _collect_array_union(sequence("start", col("stop") - 1)).alias("hit_words"),
            _collect_array_union(col("item_ids")).alias("item_ids"),
        )
    )
    n_words = apply_text_udf(
        lambda texts: TokenizedTexts(texts, LOWERCASE_ALPHANUMERIC_TABLE).counts,
        "long",
        col("text"),
    )
    return join_doc_results(
        docs.select(doc_key(), "doc_id", n_words.alias("n_words")),
        checkpoint_df(hits_by_doc),
    ).select(
        "doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that contain any window of the benchmark's `text`, preserving all columns."""
    # Null out the IDs to avoid collecting large sets for windows that most items share, such as a template prefix.
    benchmark_without_ids = benchmark.select(
        lit(None).cast("long").alias("item_id"), "text"
    )
    contaminated = checkpoint_df(
        find_contained_windows(docs, benchmark_without_ids, overlap)
        .select("doc")
        .distinct()
    )
    return (
        select_keyed_rows(docs).join(contaminated, "doc", "left_anti").select("row.*")
    )


def find_contained_windows(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc`, word range [`start`, `stop`) and `item_ids` for each contained window, once per matching token."""
    texts = select_keyed_texts(docs)
    tokens = checkpoint_df(_build_window_tokens(benchmark, overlap))
    prefixes = checkpoint_df(_select_prefix_tokens(tokens, texts, overlap))

    schema = f"doc {DOC_KEY_TYPE}, shingle long, position int, words_before int, words_from int, context binary"
    probes = map_text_chunks(
        texts,
        partial(_iter_probes, _build_shingle_filter(prefixes, overlap), overlap.window),
        schema,
    )
    in_bounds = (col("offset") <= col("words_before")) & (
        col("size") - col("offset") <= col("words_from")
    )
    # The optimizer may evaluate the verification before the bounds check, so guard the slice as well.
    doc_span = when(
        in_bounds,
        F.slice(
            _split_words("context"),
            col("words_before") - col("offset") + 1,
            col("size"),
        ),
    )
    matched_shingles = F.filter(
        sequence(lit(1), _shingle_count()),
        lambda shingle_start: array_min(
            F.slice("same_words", shingle_start, col("width"))
        ),
    )
    start = col("position") - col("offset")
    return (
        skew_safe_join(probes, prefixes, ["shingle"], where=in_bounds)
        .withColumn(
            "same_words",
            zip_with(
                doc_span,
                _split_words("window"),
                lambda actual, wanted: actual == wanted,
            ),
        )
        .filter(F.size(matched_shingles) >= _required_shingles(overlap))
        .select(
            "doc", start.alias("start"), (start + col("size")).alias("stop"), "item_ids"
        )
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """Single-hash Bloom filter over shingles. `widths` lists the shingle lengths, in words, to check."""

    bits: np.ndarray
    widths: list[int]

    def passing(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, yield the text indices, start word indices and hashes of shingles that pass the filter."""
        for width in self.widths:
            hashes = words.hashes(width).view(np.int64)
            starts = np.flatnonzero(
                self.bits[hashes >> 6 & len(self.bits) - 1] >> (hashes & 63) & 1
            )
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + width <= words.bounds[text_indices + 1]
            yield text_indices[in_bounds], starts[in_bounds], hashes[starts[in_bounds]]


def _build_shingle_filter(tokens: DataFrame, overlap: OverlapConfig) -> _ShingleFilter:
    bits = np.zeros(1 << max(overlap.filter_bits - 6, 0), dtype=np.int64)
    slots = (
        tokens.groupBy(shiftright("shingle", 6).bitwiseAND(len(bits) - 1).alias("slot"))
        .agg(
            expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits"),
            collect_set("width").alias("widths"),
        )
        .toArrow()
    )
    bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return _ShingleFilter(
        bits, slots["widths"].combine_chunks().flatten().unique().to_pylist()
    )


def _build_window_tokens(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per `shingle` (of `width` words) and `offset` in each distinct `window` (of `size` words)."""
    items = benchmark.select("item_id", col("text").cast("binary").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, window binary, size int, width int, offset int, shingle long"
    return (
        map_text_chunks(items, partial(_iter_window_tokens, overlap), schema)
        .groupBy("window", "size", "width", "offset", "shingle")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _select_prefix_tokens(
    tokens: DataFrame, texts: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select each window's prefix tokens by ascending corpus frequency, then drop those absent from the corpus."""
    counts = map_text_chunks(
        texts.select("text"),
        partial(_iter_shingle_counts, _build_shingle_filter(tokens, overlap)),
        "shingle long, count long",
    )
    frequencies = counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    by_rarity = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        skew_safe_join(tokens, frequencies, ["shingle"], "left")
        .withColumn("rarity", row_number().over(by_rarity))
        .filter(
            (col("rarity") <= _shingle_count() - _required_shingles(overlap) + 1)
            & (col("frequency") > 0)
        )
        .drop("rarity", "frequency")
    )


def _shingle_count() -> Column:
    return col("size") - col("width") + 1


def _required_shingles(overlap: OverlapConfig) -> Column:
    return ceil(_shingle_count() * lit(overlap.min_containment).cast("decimal(10, 9)"))


def _split_words(column_name: str) -> Column:
    """Split a binary column into words. Latin-1 maps each byte to one character, so arbitrary bytes compare exactly."""
    return split(decode(column_name, "ISO-8859-1"), " ")


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _iter_window_tokens(
    overlap: OverlapConfig, chunk: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    words = TokenizedTexts(chunk["text"], LOWERCASE_ALPHANUMERIC_TABLE)
    sizes = np.minimum(words.counts, overlap.window)
    for size in np.unique(sizes[sizes > 0]):
        width = min(size, overlap.shingle_words)
        windows_per_item = np.where(sizes == size, words.counts - size + 1, 0)
        starts = concat_ranges(words.bounds[:-1], windows_per_item)
        hashes = words.hashes(width).view(np.int64)
        windows = {
            "item_id": chunk["item_id"].take(parent_indices(windows_per_item)),
            "window": pa.array(words.phrases(starts, starts + size)),
            "size": np.full(len(starts), size),
            "width": np.full(len(starts), width),
        }
        for offset in range(size - width + 1):
            yield {
                **windows,
                "offset": np.full(len(starts), offset),
                "shingle": hashes[starts + offset],
            }


def _iter_shingle_counts(
    wanted: _ShingleFilter, chunk: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    for _, _, hashes in wanted.passing(
        TokenizedTexts(chunk["text"], LOWERCASE_ALPHANUMERIC_TABLE)
    ):
        yield dict(zip(("shingle", "count"), np.unique(hashes, return_counts=True)))


def _iter_probes(
    wanted: _ShingleFilter, window: int, chunk: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Yield each shingle that may be a prefix token, with enough context to verify any window that contains it."""
    words = TokenizedTexts(chunk["text"], LOWERCASE_ALPHANUMERIC_TABLE)
    for text_indices, starts, hashes in wanted.passing(words):
        positions = starts - words.bounds[text_indices]
        words_before = np.minimum(positions, window - 1)
        words_from = np.minimum(words.bounds[text_indices + 1] - starts, window)
        yield {
            "doc": chunk["doc"].take(text_indices),
            "shingle": hashes,
            "position": positions,
            "words_before": words_before,
            "words_from": words_from,
            "context": words.phrases(starts - words_before, starts + words_from),
        }
