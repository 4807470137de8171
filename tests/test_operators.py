"""Compare the generic operators with pure Python references, using settings that force their skew-handling paths."""

import itertools
import math
import random
import string
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, spark_partition_id, when

from sectorpulse.operators import joins, set_similarity
from sectorpulse.operators.as_of import as_of_join
from sectorpulse.operators.clipping import sigma_clip
from sectorpulse.operators.components import connected_components
from sectorpulse.operators.edit_distance import (
    generate_candidate_pairs,
    find_similar_texts,
)
from sectorpulse.operators.itemsets import count_pairs, frequent_itemsets
from sectorpulse.operators.joins import expand_group_matches, tiled_join
from sectorpulse.operators.numbering import with_row_index
from sectorpulse.operators.ordered import build_version_history, with_lag, with_slices
from sectorpulse.operators.quantiles import exact_quantiles
from sectorpulse.operators.set_similarity import count_comparisons, find_similar_sets
from sectorpulse.operators.spans import merge_spans, sum_over_ranges
from sectorpulse.operators.trailing import trailing_totals
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    get_shuffle_bytes,
)

START = datetime(1969, 12, 31, 20)


@pytest.fixture
def chance():
    return random.Random(11)


def timestamp_at(minutes):
    return START + timedelta(minutes=minutes)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def test_hot_key_with_tied_timestamps_is_sliced_in_order(spark):
    key = when(col("id") % 3 > 0, col("id"))
    df = spark.range(300_000).select("id", key.alias("key"), lit("noon").alias("time"))
    hot_key_df = with_slices(df, ["key"], ["time", "id"]).filter(isnull("key"))
    slices = collect_sorted_rows(
        hot_key_df.groupBy("slice_no").agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert all(
        previous[2] < current[1] for previous, current in itertools.pairwise(slices)
    )
    assert max(size for *_, size in slices) < 30_000


def test_version_history_across_slices(spark, chance, tiny_slices):
    values = chance.choices("aab", k=300)
    records = spark.createDataFrame(
        [("k", n, 0, x) for n, x in enumerate(values)],
        "k string, n int, id int, x string",
    )
    starts = [n for n, value in enumerate(values) if n == 0 or value != values[n - 1]]
    expected = [
        ("k", version, values[n], n, end)
        for version, (n, end) in enumerate(zip(starts, [*starts[1:], None]), 1)
    ]
    assert (
        collect_sorted_rows(
            build_version_history(records, "x", key="k", since="n", tie_break="id")
        )
        == expected
    )


def test_lag_across_slices(spark, chance, tiny_slices):
    numbers = {
        key: sorted(chance.sample(range(-300, 300), size))
        for key, size in (("hot", 200), ("a", 9), ("b", 1))
    }
    df = spark.createDataFrame(
        [(key, n) for key in numbers for n in numbers[key]], "key string, n int"
    )
    result = with_lag(df, keys=["key"], order=["n"])
    expected = [
        (key, *pair)
        for key, values in numbers.items()
        for pair in zip(values, [None, *values])
    ]
    assert_same_rows(collect_sorted_rows(result, "key", "n", "previous.n"), expected)


@pytest.mark.parametrize("era_versions", [None, 3, 1])
def test_as_of_join_within_and_across_time_buckets(spark, chance, era_versions):
    facts = [
        (
            n,
            chance.choice(["a", "a", "b", "c", None]),
            timestamp_at(10 * chance.randrange(90)),
        )
        for n in range(300)
    ]
    versions = [
        (
            chance.choice("ab"),
            timestamp_at(30 * chance.randrange(3, 25)),
            n,
            chance.choice([n, None]),
        )
        for n in range(40)
    ]
    joined = as_of_join(
        spark.createDataFrame(facts, "n int, key string, time timestamp_ntz"),
        spark.createDataFrame(
            versions, "key string, since timestamp_ntz, id int, value int"
        ),
        "value",
        key="key",
        at="time",
        since="since",
        tie_break="id",
        era_versions=era_versions,
    )
    expected = [
        max((v for v in versions if v[0] == f[1] and v[1] <= f[2]), default=[None])[-1]
        for f in facts
    ]
    assert collect_sorted_rows(joined, "n", "value") == list(enumerate(expected))


def test_as_of_join_with_hot_key_on_both_sides(spark):
    versions = spark.range(100_000).selectExpr(
        "'hot' AS key", "id * 10 AS since", "id", "id AS value"
    )
    facts = spark.range(-5, 1_000_000, 3).selectExpr(
        "'hot' AS key", "nullif(id, 1) AS time"
    )
    joined = as_of_join(
        facts, versions, "value", key="key", at="time", since="since", tie_break="id"
    )
    assert (
        joined.filter("value <=> if(time >= 0, time DIV 10, NULL)").count()
        == joined.count()
        == facts.count()
    )


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(spark):
    left = spark.range(330).selectExpr("greatest(id - 299, 0) AS key", "id AS a")
    right = spark.range(60).selectExpr("greatest(id - 9, 0) AS key", "id AS b")
    joined = tiled_join(left, right, "key", "a", tile=10)
    assert collect_sorted_rows(joined) == collect_sorted_rows(left.join(right, "key"))
    assert (
        joined.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .select("task")
        .distinct()
        .count()
        > 4
    )


def test_trailing_totals_keep_precision_after_large_value_leaves_window(spark, chance):
    rows = [(0, "a", timestamp_at(0), 1e200)]
    rows += [
        (
            n,
            chance.choice("aab"),
            timestamp_at(15 * chance.randrange(60)),
            chance.random(),
        )
        for n in range(1, 200)
    ]
    df = spark.createDataFrame(rows, "n int, key string, time timestamp_ntz, x double")
    length = timedelta(hours=3)
    result = trailing_totals(df, "x", key="key", time="time", length=length)
    windows = {
        (k, t): [r[3] for r in rows if r[1] == k and t - length <= r[2] < t]
        for _, k, t, _ in rows
    }
    expected = [
        (*window_key, len(values), sum(values))
        for window_key, values in windows.items()
    ]
    assert_same_rows(collect_sorted_rows(result.drop("greatest")), expected)


@pytest.mark.parametrize("short", [70, 1000])
def test_trailing_totals_match_with_and_without_slicing(spark, chance, short):
    rows = [("b", timestamp_at(0), 1e200), ("b", None, 1.0)]
    rows += [
        (
            chance.choice([*"aaab", None]),
            timestamp_at(15 * chance.randrange(60)),
            chance.random(),
        )
        for _ in range(200)
    ]
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, x double")
    window_args = {"key": "key", "time": "time", "length": timedelta(hours=3)}
    assert_same_rows(
        *(
            collect_sorted_rows(trailing_totals(df, "x", **window_args, short=limit))
            for limit in (short, 0)
        )
    )


def test_merge_spans_handles_nested_intervals(spark):
    minutes = [(0, 200), (10, 20), (100, 110), (230, 230), (261, 270), (262, 263)]
    schema = "key int, first timestamp_ntz, last timestamp_ntz, n int"
    spans = spark.createDataFrame(
        [(1, timestamp_at(first), timestamp_at(last), 1) for first, last in minutes],
        schema,
    )
    merged = merge_spans(
        spans,
        key="key",
        start="first",
        end="last",
        gap=timedelta(minutes=30),
        sums=["n"],
    )
    assert collect_sorted_rows(merged) == [
        (1, timestamp_at(0), timestamp_at(230), 4),
        (1, timestamp_at(261), timestamp_at(270), 2),
    ]


def test_sums_over_ranges(spark, chance):
    ranges = [
        (chance.randrange(-40, 40), chance.randrange(-40, 90), chance.randrange(1, 9))
        for _ in range(60)
    ]
    expected = Counter()
    for first, last, weight in ranges:
        expected.update(dict.fromkeys(range(first, last + 1), weight))
    df = spark.createDataFrame(ranges, "first bigint, last bigint, weight int")
    result = sum_over_ranges(
        df, "point", keys=[], first="first", last="last", sums=["weight"]
    )
    assert collect_sorted_rows(result) == sorted(expected.items())


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, chance, accuracy):
    groups = {
        "one": [5],
        "two": [1, 9],
        "ties": [chance.randrange(3) for _ in range(1000)],
        "large": [int(chance.lognormvariate(12, 3)) for _ in range(30_000)],
        "beyond doubles": [2**60 + n for n in range(200)],
    }
    df = spark.createDataFrame(
        [(key, x) for key in groups for x in groups[key]], "key string, x bigint"
    )
    expected = [
        (
            key,
            percent,
            sorted(xs)[math.ceil(len(xs) * percent / 100) - 1],
            sorted(xs)[len(xs) * percent // 100],
        )
        for key, xs in groups.items()
        for percent in (1, 50, 99)
    ]
    result = exact_quantiles(
        df, "x", keys=["key"], percents=[1, 50, 99], accuracy=accuracy
    )
    assert collect_sorted_rows(result) == sorted(expected)


def test_sigma_clip_removes_only_outliers(spark):
    groups = {
        "equal": [0.1] * 30,
        "on the limit": [0.0] * 16 + [17.0],
        "staircase": [1.0, 3.0] * 20 + [1e3, -1e6, 1e9],
    }
    df = spark.createDataFrame(
        [(key, x) for key in groups for x in groups[key]], "key string, x double"
    )
    assert_same_rows(
        collect_sorted_rows(sigma_clip(df, "x", key="key", deviations=4)),
        [
            ("equal", 30, 0, 0.1, 0.1, 0),
            ("on the limit", 17, 0, 1.0, 17.0, 0),
            ("staircase", 40, 3, 2.0, 3.0, 3),
        ],
    )


def test_sigma_clip_is_exact_for_large_or_nearly_equal_values(spark):
    groups = {
        "large": [1e9] * 100 + [1e9 + 0.5, 1e15],
        "last bit": [0.3] * 1000 + [0.1 + 0.2],
    }
    groups["two last bits"] = [0.3, 0.1 + 0.2] * 500
    df = spark.createDataFrame(
        [(key, x) for key in groups for x in groups[key]], "key string, x double"
    )
    clipped = sigma_clip(df, "x", key="key", deviations=4)
    assert collect_sorted_rows(clipped, "key", "kept") == [
        ("large", 100),
        ("last bit", 1000),
        ("two last bits", 1000),
    ]


def test_connected_components_on_path_star_and_cycle_graphs(spark, chance):
    path = chance.sample(range(1000, 1600), 600)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(200, 500)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    expected = {
        **dict.fromkeys(path, 1000),
        **dict.fromkeys(range(200, 501), 200),
        1: 1,
        2: 1,
    }
    assert collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == sorted(expected.items())


def test_pairs_are_counted_once_across_tiles(spark, chance):
    baskets = [
        (sorted(chance.sample(range(25), chance.randrange(15))), chance.randrange(1, 4))
        for _ in range(40)
    ]
    expected = Counter()
    for items, weight in baskets:
        expected.update(dict.fromkeys(itertools.combinations(items, 2), weight))
    result = count_pairs(
        spark.createDataFrame(baskets, "items array<int>, weight int"),
        ["weight"],
        tile=4,
    )
    assert collect_sorted_rows(result) == sorted(
        (*pair, weight) for pair, weight in expected.items()
    )


def test_group_matches_expand_to_member_pairs_across_tiles(spark):
    groups = {"big": range(0, 40, 2), "small": [1, 99], "alone": [3]}
    members = spark.createDataFrame(
        [(group, x) for group in groups for x in groups[group]], "g string, m int"
    )
    matches = spark.createDataFrame(
        [("big", "big", 0), ("small", "big", 1)], "a string, b string, distance int"
    )
    expected = [(*pair, 0) for pair in itertools.combinations(groups["big"], 2)]
    expected += [
        (*sorted(pair), 1) for pair in itertools.product(groups["small"], groups["big"])
    ]
    assert collect_sorted_rows(
        expand_group_matches(matches, members, tile=3)
    ) == sorted(expected)


def test_frequent_itemsets(spark, chance):
    baskets = [
        chance.choices("aabbcdefghij", k=chance.randrange(8)) for _ in range(150)
    ] + [list("cdefghi")] * 6
    counts = Counter(
        subset
        for xs in baskets
        for size in range(2, 8)
        for subset in itertools.combinations(sorted(set(xs)), size)
    )
    items_df = spark.createDataFrame(
        [(n, x) for n, xs in enumerate(baskets) for x in xs],
        "basket_id int, item string",
    )
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 6]
    assert_same_rows(collect_sorted_rows(frequent_itemsets(items_df, 6)), expected)


@pytest.mark.parametrize(
    "max_edits, comparisons_per_text", [(1, 48), (2, 48), (2, 1), (3, 2)]
)
def test_edit_distance_join_matches_brute_force(
    spark, chance, max_edits, comparisons_per_text
):
    texts = {
        "".join(chance.choices("abé😀", k=chance.randrange(1, 7)))
        + chance.choice(["", "gmbh", "gmbh", "gbh"])
        for _ in range(300)
    }
    result = find_similar_texts(
        spark.createDataFrame([(t,) for t in texts], "text string"),
        max_edits,
        comparisons_per_text,
    )
    distances = (
        (a, b, edit_distance(a, b)) for a, b in itertools.combinations(sorted(texts), 2)
    )
    assert sorted((*sorted(row[:2]), row[2]) for row in result.collect()) == [
        d for d in distances if d[2] <= max_edits
    ]


def test_texts_with_long_common_suffix_generate_few_candidate_pairs(spark, chance):
    suffix = "".join(chance.choices(string.ascii_lowercase, k=1500))
    texts = {
        "".join(chance.choices(string.ascii_lowercase, k=8)) + suffix
        for _ in range(600)
    }
    texts |= {
        "abcdefgh" + suffix[:index] + "0" + suffix[index + 1 :]
        for index in range(0, 1500, 50)
    }
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert generate_candidate_pairs(df, 2, comparisons_per_text=48).count() < 20 * len(
        texts
    )
    assert find_similar_texts(df, 2).count() == math.comb(30, 2)


def test_splitting_skewed_buckets_preserves_similar_sets(spark, chance):
    sets = {
        owner: {*range(4), *chance.sample(range(4, 16), chance.randrange(2, 7))}
        for owner in range(120)
    }
    sets.update({owner + 1000: sets[0] for owner in range(3)})
    items_df = spark.createDataFrame(
        [(owner, x) for owner in sets for x in sets[owner]], "owner int, item int"
    )
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    )
    expected = {
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pairs
        if overlap / union >= 0.6
    }

    unsplit, split = (
        collect_sorted_rows(find_similar_sets(items_df, threshold=0.6, crowd=limit))
        for limit in (1000, 2)
    )
    assert split == unsplit
    assert set(unsplit) <= expected and len(set(unsplit)) == len(unsplit) >= 0.95 * len(
        expected
    )
    assert (1000, 1002, len(sets[0]), 1.0) in unsplit


def test_similarity_join_is_subquadratic_with_frequent_items(spark, chance):
    sets = [{0, 1, 2, *chance.sample(range(3, 20_000), 7)} for _ in range(4000)]
    near_duplicate_ids = range(0, 1000, 10)
    for owner in near_duplicate_ids:
        sets[owner + 1] = {*sorted(sets[owner])[:8], -owner - 1, -owner - 2}
    items_df = spark.createDataFrame(
        [(n, x) for n, items in enumerate(sets) for x in items], "owner int, item int"
    )
    subset_df = items_df.filter("owner < 1000")

    subset_comparisons, full_comparisons = (
        count_comparisons(df, threshold=0.6) for df in (subset_df, items_df)
    )
    assert full_comparisons < 6 * subset_comparisons and full_comparisons < 10 * len(
        sets
    )
    subset_matches, full_matches = (
        collect_sorted_rows(find_similar_sets(df, threshold=0.6), "owner_a")
        for df in (subset_df, items_df)
    )
    assert subset_matches == full_matches and len(subset_matches) >= 0.9 * len(
        near_duplicate_ids
    )


def test_splitting_skewed_buckets_has_low_shuffle_overhead(spark, chance):
    sets = [{*range(20), *chance.sample(range(20, 3000), 20)} for _ in range(600)]
    items_df = spark.createDataFrame(
        [(n, x) for n, items in enumerate(sets) for x in items], "owner int, item int"
    )

    def measure_shuffle_bytes(bucket_limit):
        before = get_shuffle_bytes(spark)
        assert (
            find_similar_sets(items_df, threshold=0.6, crowd=bucket_limit).collect()
            == []
        )
        return get_shuffle_bytes(spark) - before

    assert measure_shuffle_bytes(bucket_limit=2) < 1.2 * measure_shuffle_bytes(
        bucket_limit=len(sets)
    )


def test_sets_are_aggregated_from_small_input_splits(spark, watch_splits):
    df = spark.createDataFrame(
        [(owner, item) for owner in (1, 2) for item in range(30)], "owner int, item int"
    )
    items_df, splits = watch_splits(set_similarity, df.coalesce(1))
    assert collect_sorted_rows(find_similar_sets(items_df, threshold=0.6)) == [
        (1, 2, 30, 1.0)
    ]
    assert splits["codes"] == 6
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_small_tile_chunk_and_batch_sizes_preserve_similar_sets(
    spark, chance, monkeypatch
):
    sets = [
        {*range(6), *chance.sample(range(6, 20), chance.randrange(2, 7))}
        for _ in range(60)
    ]
    items_df = spark.createDataFrame(
        [(n, x) for n, items in enumerate(sets) for x in items], "owner int, item int"
    )
    expected = collect_sorted_rows(find_similar_sets(items_df, threshold=0.6))
    for name, value in {
        "SETS_PER_TILE": 4,
        "ITEMS_PER_LOAD": 200,
        "_ITEMS_PER_PIECE": 4,
        "_PENDING_PAIRS": 5,
    }.items():
        monkeypatch.setattr(set_similarity, name, value)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert (
        expected
        and collect_sorted_rows(find_similar_sets(items_df, threshold=0.6, crowd=3))
        == expected
    )


@pytest.mark.parametrize(
    "count, kind", [(0, "smallint"), (2**15, "smallint"), (2**15 + 1, "int")]
)
def test_row_index_is_contiguous_across_partitions(spark, count, kind):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = with_row_index(spark.range(count).orderBy(desc("id")), "number")
    assert dict(df.dtypes)["number"] == kind
    assert df.filter(col("number") == count - 1 - col("id")).count() == count
