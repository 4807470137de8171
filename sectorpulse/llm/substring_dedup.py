"""Exact substring deduplication: remove every repeated `window`-word sequence, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. A window's *anchor* is
its minimizer (the word n-gram with the smallest hash), and a *passage* is a run of consecutive windows with the same
anchor. Identical windows have identical anchors, so sharding passages by anchor co-locates all duplicates of a window,
and passages whose anchor occurs only once need not be shuffled. Each shard indexes its passages, queries the index with
them, and reports the intervals where the matching statistics reach `window`. This step compares full words, not hashes.

Identical passages are shuffled once, with their count. An anchor with more than `crowd` distinct passages is treated
as skewed: its passages are split into single windows, each sharded by a hash of all its words.

Edge cases: words are split on whitespace and are not normalised. Null or blank texts have no words and produce an
empty string. Texts shorter than the window are kept, and long texts are never truncated. All occurrences are removed,
including the first, even if they overlap or are in the same document. Each row is a separate document even if its id
is null or duplicated, so duplicate rows count as repeats. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    decode,
    encode,
    explode,
    inline,
    lit,
    md5,
    pmod,
    sequence,
    size,
    split,
    struct,
    unhex,
    xxhash64,
)

from sectorpulse.llm.arrays import (
    range_coverage_mask,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_boundaries,
)
from sectorpulse.llm.fm_index import END_SYMBOL, FmIndex
from sectorpulse.llm.frames import (
    DOC_KEY_TYPE,
    ColumnBatch,
    select_keyed_texts,
    map_text_chunks,
    checkpoint_df,
    apply_text_udf,
    join_doc_results,
)
from sectorpulse.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts
from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.operators.partitioning import (
    repartition_by_hash,
    get_shuffle_parallelism,
)

MAX_PASSAGE_WINDOWS = 64
PASSAGES_PER_SHARD = 4_000
SKEW_THRESHOLD = 500
POSITION_MASK = np.uint64(0xFFFFFFFF)

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def dedup_substrings(
    docs: DataFrame,
    window: int = 35,
    passages_per_shard: int = PASSAGES_PER_SHARD,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Remove repeated substrings and return `doc_id`, `n_words`, `n_removed`, `removed_spans` and `text` per row.

    Spans are disjoint [start, stop) ranges of zero-based word indices. The remaining words are joined by single spaces.
    `passages_per_shard` and `crowd` limit task memory and do not affect the result.
    """
    docs_with_spans = join_doc_results(
        select_keyed_texts(docs),
        find_repeated_spans(docs, window, passages_per_shard, crowd),
    )
    result_type = f"struct<n_words: long, n_removed: long, removed_spans: {SPANS_TYPE}, text: binary>"
    cleaned = apply_text_udf(_remove_spans, result_type, col("text"), col("spans"))
    return (
        docs_with_spans.select(col("doc.id").alias("doc_id"), cleaned.alias("cleaned"))
        .select("doc_id", "cleaned.*")
        .withColumn("text", col("text").cast("string"))
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    passages_per_shard: int = PASSAGES_PER_SHARD,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return each `doc` that has repeated windows, with the possibly overlapping `spans` that cover them."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    occurrences = checkpoint_df(
        _find_candidate_passages(select_keyed_texts(docs), window)
    )
    passages = checkpoint_df(
        occurrences.groupBy("anchor", "passage").agg(count("*").alias("copies"))
    )
    pieces = _split_skewed_passages(passages, window, crowd)

    n_shards = max(
        get_shuffle_parallelism(docs.sparkSession),
        math.ceil(pieces.count() / passages_per_shard),
    )
    sharded = (
        pieces.groupBy("anchor", "piece")
        .agg(F.sum("copies").alias("copies"))
        .select(
            pmod("anchor", lit(n_shards)).alias("shard"),
            "piece",
            _digest("piece"),
            "copies",
        )
    )
    matches = repartition_by_hash(sharded, "shard").groupBy("shard")
    matches = checkpoint_df(
        matches.applyInArrow(
            lambda shard: _search_shard(shard, window),
            "piece_id binary, start int, stop int",
        )
    )

    passage_spans = (
        skew_safe_join(
            pieces.select(_digest("piece"), "passage_id", "offset"),
            matches,
            ["piece_id"],
        )
        .groupBy("passage_id")
        .agg(collect_list(_shift_span("offset")).alias("spans"))
    )
    return checkpoint_df(
        skew_safe_join(
            occurrences.select("doc", "offset", _digest("passage")),
            passage_spans,
            ["passage_id"],
        )
        .select("doc", "offset", inline("spans"))
        .groupBy("doc")
        .agg(collect_set(_shift_span("offset")).alias("spans"))
    )


def _digest(column: str) -> Column:
    return unhex(md5(column)).alias(f"{column}_id")


def _shift_span(offset_col: str) -> Column:
    return struct(
        *(
            (col(offset_col) + col(endpoint)).alias(endpoint)
            for endpoint in ("start", "stop")
        )
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return `doc`, `offset`, `anchor` and `passage` for passages whose anchor occurs more than once."""
    schema = f"doc {DOC_KEY_TYPE}, start int, stop int, anchor long, places int"
    passage_ranges = checkpoint_df(
        map_text_chunks(texts, partial(_split_into_passages, window), schema)
    )
    repeated_anchors = (
        passage_ranges.groupBy("anchor")
        .agg(F.sum("places").alias("places"))
        .filter(col("places") > 1)
    )
    candidates = checkpoint_df(
        skew_safe_join(passage_ranges, repeated_anchors.select("anchor"), ["anchor"])
        .groupBy("doc")
        .agg(collect_set(struct("start", "stop", "anchor")).alias("cuts"))
    )
    schema = f"doc {DOC_KEY_TYPE}, offset int, anchor long, passage binary"
    return map_text_chunks(
        skew_safe_join(texts, candidates, ["doc"]), _read_passages, schema
    )


def _split_skewed_passages(passages: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return each `piece` to search and its `offset`: single windows for skewed anchors, otherwise whole passages."""
    skewed_anchors = checkpoint_df(
        passages.groupBy("anchor").count().filter(col("count") > crowd).select("anchor")
    )
    with_ids = passages.select("*", _digest("passage"))
    unsplit = with_ids.join(skewed_anchors, "anchor", "left_anti").withColumns(
        {"offset": lit(0), "piece": col("passage")}
    )
    # Latin-1 maps each byte to one character, so arbitrary bytes round-trip losslessly.
    window_text = array_join(F.slice("words", col("offset") + 1, window), " ")
    single_windows = (
        with_ids.join(skewed_anchors, "anchor", "left_semi")
        .select(
            "passage_id",
            "copies",
            split(decode("passage", "ISO-8859-1"), " ").alias("words"),
        )
        .withColumn("offset", explode(sequence(lit(0), size("words") - window)))
        .withColumn("piece", encode(window_text, "ISO-8859-1"))
        .withColumn("anchor", xxhash64("piece"))
    )
    return unsplit.drop("passage").unionByName(single_windows.drop("words"))


def _split_into_passages(window: int, chunk: pa.RecordBatch) -> Iterator[ColumnBatch]:
    """Yield passage ranges and anchors. `places` is 2 if the anchor repeats within the passage, as in periodic text."""
    words = TokenizedTexts(chunk["text"], CASE_SENSITIVE_TABLE)
    anchor_width = math.ceil(window / 3)
    hashes = words.hashes(anchor_width)
    doc_idx, window_starts = words.windows(window)
    sort_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchor_idx = (
        _sliding_minimum(sort_keys, window - anchor_width + 1)[window_starts]
        & POSITION_MASK
    ).view(np.int64)

    run_bounds = find_run_boundaries(doc_idx, hashes[anchor_idx])
    n_passages = -(-np.diff(run_bounds) // MAX_PASSAGE_WINDOWS)
    first_windows = (
        np.repeat(run_bounds[:-1], n_passages)
        + concat_ranges(np.zeros_like(n_passages), n_passages) * MAX_PASSAGE_WINDOWS
    )
    last_windows = np.append(first_windows, len(doc_idx))[1:] - 1
    doc_offsets = words.bounds[doc_idx[first_windows]]
    yield {
        "doc": chunk["doc"].take(doc_idx[first_windows]),
        "start": window_starts[first_windows] - doc_offsets,
        "stop": window_starts[last_windows] + window - doc_offsets,
        "anchor": hashes[anchor_idx[first_windows]].view(np.int64),
        "places": 1 + (anchor_idx[first_windows] != anchor_idx[last_windows]),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _spans_to_word_ranges(
    words: TokenizedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to chunk-level start and stop word indices."""
    text_offsets = words.bounds[spans.value_parent_indices().to_numpy()]
    flat_spans = spans.flatten()
    return (
        text_offsets + flat_spans.field("start").to_numpy(),
        text_offsets + flat_spans.field("stop").to_numpy(),
    )


def _read_passages(chunk: pa.RecordBatch) -> Iterator[ColumnBatch]:
    words = TokenizedTexts(chunk["text"], CASE_SENSITIVE_TABLE)
    passage_ranges = chunk["cuts"]
    yield {
        "doc": chunk["doc"].take(passage_ranges.value_parent_indices()),
        "offset": passage_ranges.flatten().field("start"),
        "anchor": passage_ranges.flatten().field("anchor"),
        "passage": words.phrases(*_spans_to_word_ranges(words, passage_ranges)),
    }


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find a shard's repeated intervals. A piece always matches itself, which only counts if `copies` exceeds 1."""
    words = TokenizedTexts(shard["piece"].combine_chunks(), CASE_SENSITIVE_TABLE)
    token_ids = np.insert(
        words.as_array().dictionary_encode().indices.to_numpy() + 1,
        words.bounds[1:],
        END_SYMBOL,
    )
    min_count = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    match_lengths = FmIndex(token_ids).matching_statistics(token_ids, min_count)[
        token_ids != END_SYMBOL
    ]
    starts = np.flatnonzero(match_lengths >= window)
    piece_idx, spans = _mask_to_spans(
        words, range_coverage_mask(len(words), starts, starts + match_lengths[starts])
    )
    return pa.Table.from_struct_array(spans).add_column(
        0, "piece_id", shard["piece_id"].take(piece_idx)
    )


def _mask_to_spans(
    words: TokenizedTexts, mask: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the text index and span of each run of words where `mask` is true."""
    text_idx = parent_indices(words.counts)
    bounds = find_run_boundaries(text_idx, mask)
    starts = bounds[:-1][mask[bounds[:-1]]]
    stops = bounds[1:][mask[bounds[:-1]]]
    endpoints = [
        (endpoint - words.bounds[text_idx[starts]]).astype(np.int32)
        for endpoint in (starts, stops)
    ]
    return text_idx[starts], pa.StructArray.from_arrays(endpoints, ["start", "stop"])


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts, CASE_SENSITIVE_TABLE)
    is_removed = range_coverage_mask(len(words), *_spans_to_word_ranges(words, spans))
    n_removed = np.diff(sizes_to_offsets(is_removed)[words.bounds])
    text_idx, merged_spans = _mask_to_spans(words, is_removed)
    remaining_words = to_list_array(
        words.as_array().filter(~is_removed).cast(pa.binary()), words.counts - n_removed
    )
    fields = {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": to_list_array(
            merged_spans, np.bincount(text_idx, minlength=len(texts))
        ),
        "text": pc.binary_slice(pc.binary_join(remaining_words, b""), 0, -1),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
