"""Remove exact and near-duplicate lines with a segment-partition join (Li et al., VLDB 2012).

If a line is split into `max_edits + 1` segments, at least one is unchanged after `max_edits` edits. Each distinct line
is indexed by its segments, along with the line length and segment number. It probes the indexes for equal and slightly
shorter lengths with the few substrings that could be an unchanged segment. Only the resulting candidates are fetched
and compared; until then, hashes are shuffled instead of text. When many lines share a segment, as templated lines do,
they must also match on one of a few projections of the whole line, which introduces no false negatives.

A line is removed if an earlier line, ordered by `doc_id` and line number, is within `max_edits` of it. Lines are split
on line feeds, and edit distance is measured in characters.

Edge cases: blank lines are always kept. A line under `min_chars` characters matches only exact duplicates, since a few
edits turn any short line into any other. A null text stays null and has no lines. Lines of any length are compared in
full. Null ids sort first, and ties on id are broken by text hash. Rows with the same id and text are treated as one
document and all get the same result. Other columns are not read.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    first,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sectorpulse.functions.columns import with_column_evaluated_once
from sectorpulse.llm.arrays import find_run_boundaries
from sectorpulse.llm.banded_distance import (
    SKETCH_BITS_PER_EDIT,
    compute_bigram_sketch,
    compute_projection_keys,
    is_within_edit_distance,
)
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
    join_doc_results,
)
from sectorpulse.operators.joins import KeyFilter, skew_safe_join

MAX_EDITS = 2
MIN_CHARS = 20
# Up to this many candidate line keys are broadcast to filter the document scan. Larger sets use a shuffle join.
MAX_BROADCAST_LINES = 1_000_000

# Two independent 64-bit hashes identify a line's text.
DIGEST_COLUMNS = ["digest_a", "digest_b"]


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    tile: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_lines` and zero-based `removed_lines` for every row."""
    texts = docs.select(doc_key(), "doc_id", "text")
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    return join_doc_results(
        texts, find_repeated_lines(docs, max_edits, min_chars, tile)
    ).select(
        "doc_id",
        _strip_removed_lines(col("text")).alias("text"),
        coalesce(array_size(split("text", "\n")), lit(0)).alias("n_lines"),
        removed_lines.alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines from each `text`, and drop documents that become blank as a result."""
    return (
        join_doc_results(
            select_keyed_rows(docs), find_repeated_lines(docs, max_edits, min_chars)
        )
        .withColumn("text", _strip_removed_lines(col("row.text")))
        .filter(col("removed_lines").isNull() | col("text").rlike(r"\S"))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def find_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    tile: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc` and its sorted `removed_lines` for each document with lines to remove."""
    if not 0 <= max_edits < min_chars:
        raise ValueError(
            "A line needs a character for each segment: 0 <= max_edits < min_chars."
        )
    lines = _explode_lines(docs)
    has_min_chars = F.length(F.substring("line", 1, min_chars)) == min_chars
    distinct_lines = checkpoint_df(
        with_column_evaluated_once(lines, "utf32", encode("line", "UTF-32"))
        .withColumn("probes", when(has_min_chars, _build_probe_keys(max_edits)))
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            first("probes").alias("probes"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    entries = checkpoint_df(_find_candidate_buckets(distinct_lines, max_edits))
    candidates = checkpoint_df(
        distinct_lines.select("node", "first", *DIGEST_COLUMNS).join(
            entries.select("node").distinct(), "node"
        )
    )
    candidate_lines = KeyFilter(candidates, DIGEST_COLUMNS, MAX_BROADCAST_LINES)(
        lines
    ).select(*DIGEST_COLUMNS, col("line").cast("binary"))
    projections = apply_text_udf(
        partial(_compute_line_projection_keys, max_edits), "array<long>", col("line")
    )
    texts = checkpoint_df(
        candidates.join(candidate_lines.distinct(), DIGEST_COLUMNS)
        .drop(*DIGEST_COLUMNS)
        .withColumn("projections", projections)
    )
    keyed_entries = skew_safe_join(
        entries, texts.select("node", "projections"), ["node"]
    )
    entries = checkpoint_df(
        split_skewed_buckets(keyed_entries, col("projections"), crowd=tile // 8).drop(
            "projections"
        )
    )
    cells = skew_safe_join(
        assign_to_cells(entries, tile), texts.drop("projections"), ["node"]
    )
    near_duplicates = checkpoint_df(
        map_cells(
            cells, partial(_find_near_duplicate_lines, max_edits), "node long"
        ).distinct()
    )

    duplicates = (
        distinct_lines.join(
            near_duplicates.withColumn("is_variant", lit(True)), "node", "left"
        )
        .filter(col("is_variant") | (col("copies") > 1))
        .select(*DIGEST_COLUMNS, "first", "is_variant")
    )
    return checkpoint_df(
        skew_safe_join(lines.drop("line"), duplicates, DIGEST_COLUMNS)
        .filter(col("is_variant") | (col("place") != col("first")))
        .groupBy(col("place.doc").alias("doc"))
        .agg(sort_array(collect_set("place.line_no")).alias("removed_lines"))
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    return (
        docs.select(doc_key(), "text")
        .select("doc", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line").rlike(r"\S"))
        .select(
            struct("doc", "line_no").alias("place"),
            "line",
            *(xxhash64(lit(name), "line").alias(name) for name in DIGEST_COLUMNS),
        )
    )


def _get_probe_specs(max_edits: int) -> list[tuple[int, int, int]]:
    """Return, for each probe, how much shorter the indexed line is, its segment, and the shift in the probing line.

    At least one unchanged segment is preceded by no more edits than segments, and the same holds for what follows it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _build_probe_keys(max_edits: int) -> Column:
    """Build the index key for each probe of a line. Probes with no length difference or shift are its own segments.

    The line is read from `utf32`, whose fixed-width encoding locates a substring without scanning from the start.
    """
    keys = []
    for length_diff, segment, shift in _get_probe_specs(max_edits):
        length = shiftright(F.length("utf32"), 2) - length_diff
        start, stop = (
            (length.cast("long") * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        substring = F.substring("utf32", 4 * (start + shift) + 1, 4 * (stop - start))
        keys.append(xxhash64(length, lit(segment), substring))
    return array(*keys)


def _find_candidate_buckets(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return `bucket`, `node` and an `indexed` flag for the keys where a probe matches another line's segment."""
    own_segments = [
        i
        for i, (length_diff, _, shift) in enumerate(_get_probe_specs(max_edits))
        if length_diff == shift == 0
    ]
    probes = distinct_lines.select(
        "node", posexplode("probes").alias("number", "bucket")
    ).select("bucket", "node", col("number").isin(own_segments).alias("indexed"))
    index = (
        probes.filter("indexed").groupBy("bucket").agg(F.min("node").alias("holder"))
    )
    # Join against one representative per key (`holder`), so the output has one row per line instead of one per pair.
    matches = skew_safe_join(
        probes, index, ["bucket"], where=col("node") != col("holder")
    )
    pair_entries = array(
        struct("node", "indexed"),
        struct(col("holder").alias("node"), lit(True).alias("indexed")),
    )
    return (
        matches.select("bucket", inline(pair_entries))
        .groupBy("bucket", "node")
        .agg(F.max("indexed").alias("indexed"))
    )


def _decode_lines(lines: pa.Array) -> list[str]:
    return [line.decode("utf-8", "replace") for line in lines.to_pylist()]


def _compute_line_projection_keys(max_edits: int, lines: pa.Array) -> list[list[int]]:
    return [compute_projection_keys(line, max_edits) for line in _decode_lines(lines)]


def _find_near_duplicate_lines(
    max_edits: int, cells: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Yield the lines within `max_edits` of an earlier line in their cell, stopping at each line's first match."""
    lines = _decode_lines(cells["line"])
    is_indexed = cells["indexed"].to_numpy(zero_copy_only=False)
    sketches = np.array([compute_bigram_sketch(line) for line in lines])
    ranks = _rank_by_input_order(cells["first"])

    def is_candidate_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        is_similar = (
            np.bitwise_count(sketches[a] ^ sketches[b])
            <= SKETCH_BITS_PER_EDIT * max_edits
        )
        return is_similar & (is_indexed[a] | is_indexed[b])

    is_near_duplicate = np.zeros(len(cells), dtype=bool)
    for a, b in iter_close_pairs(cells, is_candidate_pair):
        earlier, later = np.where(ranks[a] < ranks[b], [a, b], [b, a])
        similarity_order = np.lexsort(
            [np.bitwise_count(sketches[a] ^ sketches[b]), later]
        )
        earlier = earlier[similarity_order]
        later = later[similarity_order]
        bounds = find_run_boundaries(later)
        for row, candidates in zip(later[bounds[:-1]], np.split(earlier, bounds[1:-1])):
            if not is_near_duplicate[row]:
                is_near_duplicate[row] = any(
                    is_within_edit_distance(lines[row], lines[candidate], max_edits)
                    for candidate in candidates
                )
    yield {"node": cells["node"].filter(is_near_duplicate)}


def _rank_by_input_order(positions: pa.StructArray) -> np.ndarray:
    fields = pa.Table.from_struct_array(positions).flatten()
    sort_keys = [(i, "ascending") for i in range(fields.num_columns)]
    return np.argsort(
        pc.sort_indices(fields, sort_keys, null_placement="at_start").to_numpy()
    )


def _strip_removed_lines(text: Column) -> Column:
    """Remove `removed_lines` from `text` by concatenating the slices between them."""
    removed_lines = col("removed_lines")

    def slice_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(removed_lines, -1)
        upper_bounds = array_append(removed_lines, size(lines))
        return flatten(
            zip_with(
                lower_bounds,
                upper_bounds,
                lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
            )
        )

    # The one-element array binds the lines to a lambda variable, so the text is not split again for each slice.
    remaining_lines = transform(array(split(text, "\n")), slice_remaining_lines)[0]
    return when(removed_lines.isNull(), text).otherwise(
        array_join(remaining_lines, "\n")
    )
