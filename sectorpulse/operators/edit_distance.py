"""Exact similarity self-join on edit distance.

Based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011): if a text is split into k + 1 segments, any text within
k edits contains one of them unchanged at a nearby position. Only texts that share such a segment are compared.

Real company names share long substrings, such as a legal suffix or a parent company's name. Segment boundaries
are therefore placed where a bucket's texts differ, and oversized buckets are split recursively after removing the
shared segment. A bucket with too little diversity to split is distributed across tasks with a tiled join. None of
these steps drops a matching pair.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from sectorpulse.operators.joins import skew_safe_join, tiled_join
from sectorpulse.operators.partitioning import repartition_by_hash
from sectorpulse.storage.scratch import materialize

TILE_SIZE = 1000


def find_similar_texts(
    texts: DataFrame, max_edits: int, comparisons_per_text: int = 200
) -> DataFrame:
    """Return text_a, text_b and edit_distance once for each pair of distinct `text` values within `max_edits`.

    A bucket is split while it needs more than `comparisons_per_text` comparisons per member. This threshold
    affects performance only, not the result.
    """
    return (
        generate_candidate_pairs(texts, max_edits, comparisons_per_text)
        .withColumn("edit_distance", levenshtein("text_a", "text_b", max_edits))
        .filter(col("edit_distance") > 0)
        .distinct()
    )


def generate_candidate_pairs(
    texts: DataFrame, max_edits: int, comparisons_per_text: int
) -> DataFrame:
    """Return the candidate pairs (text_a, text_b) whose edit distance must be checked."""
    # Each text is indexed by its length and probes for matches that are 0 to `max_edits` characters shorter.
    # `rest` is its unmatched remainder, and `width` is the length of an indexed text's remainder.
    roles = [(False, 0), *((True, length_diff) for length_diff in range(max_edits + 1))]
    role_structs = [
        struct(lit(is_probe).alias("probes"), lit(length_diff).alias("surplus"))
        for is_probe, length_diff in roles
    ]
    members = materialize(
        repartition_by_hash(texts, "text")
        .select("text", col("text").alias("rest"), inline(array(*role_structs)))
        .withColumn("width", length("text") - col("surplus"))
        .withColumn("bucket", xxhash64("width"))
    )
    leaf_members = []
    while True:
        boundaries = materialize(
            _compute_segment_boundaries(
                _find_oversized_bucket_members(members, comparisons_per_text), max_edits
            )
        )
        leaf_members.append(
            skew_safe_join(members, boundaries, ["bucket"], "left_anti")
        )
        if boundaries.isEmpty():
            break
        members = materialize(
            _split_buckets(
                skew_safe_join(members, boundaries, ["bucket"]), max_edits
            ).distinct()
        )

    members = reduce(DataFrame.unionByName, leaf_members)
    index_side = members.filter(~col("probes")).select(
        "bucket", col("text").alias("text_a")
    )
    probe_side = members.filter("probes").select(
        "bucket", "surplus", col("text").alias("text_b")
    )
    is_canonical_pair = (col("surplus") > 0) | (col("text_a") < col("text_b"))
    return (
        tiled_join(index_side, probe_side, "bucket", "text_a", TILE_SIZE)
        .filter(is_canonical_pair)
        .select("text_a", "text_b")
    )


def _find_oversized_bucket_members(
    members: DataFrame, comparisons_per_text: int
) -> DataFrame:
    """Return the index-side members of buckets that exceed the comparison limit."""
    comparison_count = count_if("probes").cast("double") * count_if(~col("probes"))
    buckets = members.groupBy("bucket").agg(
        (comparison_count > count("*") * comparisons_per_text).alias("is_crowded")
    )
    return skew_safe_join(
        members.filter(~col("probes")),
        buckets.filter("is_crowded"),
        ["bucket"],
        "left_semi",
    )


def _compute_segment_boundaries(index_side: DataFrame, max_edits: int) -> DataFrame:
    """Compute segment boundaries (`edges`) that divide each bucket's character diversity evenly.

    Diversity at a position is the probability that two texts differ there (Gini impurity). Low-diversity buckets
    are omitted: a large fraction of their pairs match, so comparing all pairs wastes little work.
    """
    bucket_window = Window.partitionBy("bucket")
    diversity = col("variety")
    cumulative_diversity = (
        F.sum(diversity).over(bucket_window.orderBy("position")) - diversity / 2
    )
    boundaries = [lit(0)]
    for segment_no in range(1, max_edits + 1):
        ideal_boundary = count_if(
            col("reached") < col("total") * segment_no / (max_edits + 1)
        )
        boundaries.append(
            least(
                greatest(ideal_boundary, boundaries[-1] + 1),
                count("*") - (max_edits + 1 - segment_no),
            )
        )
    chars = regexp_extract_all("rest", lit("(?s)."), 0)
    return (
        index_side.select("bucket", posexplode(chars).alias("position", "letter"))
        .groupBy("bucket", "position", "letter")
        .count()
        .groupBy("bucket", "position")
        .agg((1 - F.sum(col("count") ** 2) / F.sum("count") ** 2).alias("variety"))
        .withColumns(
            {
                "reached": cumulative_diversity,
                "total": F.sum(diversity).over(bucket_window),
            }
        )
        .filter(col("total") > max_edits + 0.5)
        .groupBy("bucket")
        .agg(array(*boundaries, count("*")).cast("array<int>").alias("edges"))
    )


def _split_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign index-side members to a sub-bucket per segment, and probes to one per candidate segment position."""
    segment_no = col("segment_no")
    remainder = col("rest")
    position = col("place")
    start = get("edges", segment_no)
    segment_length = get("edges", segment_no + 1) - start

    # At least one unchanged segment has no more edits on each side than there are segments on that side.
    length_diff = col("surplus")
    segments_after = max_edits - segment_no
    probe_positions = sequence(
        start + greatest(-segment_no, length_diff - segments_after),
        start + least(segment_no, length_diff + segments_after),
    )
    return (
        members.withColumn("segment_no", explode(lit(list(range(max_edits + 1)))))
        .withColumn(
            "place",
            explode(when(col("probes"), probe_positions).otherwise(array(start))),
        )
        .filter(
            (position >= 0) & (position + segment_length <= col("width") + length_diff)
        )
        .select(
            xxhash64(
                "bucket", segment_no, substring(remainder, position + 1, segment_length)
            ).alias("bucket"),
            "probes",
            "surplus",
            "text",
            overlay(remainder, lit(""), position + 1, segment_length).alias("rest"),
            (col("width") - segment_length).alias("width"),
        )
    )
