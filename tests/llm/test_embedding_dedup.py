import math

import numpy as np
import pytest

from sectorpulse.llm.embedding_dedup import StableHashing, cluster_embeddings
from sectorpulse.llm.queries import embedding_near_dedup, read_table
from tests.llm.corpus import (
    min_reachable_ids,
    build_adjacency_list,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    recorded_executions,
    collect_sorted_rows,
    count_output_rows,
)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def reference_groups(ids, matrix):
    cosines = normalize_rows(matrix) @ normalize_rows(matrix).T
    adjacency = build_adjacency_list(len(ids), lambda a, b: cosines[a, b] >= 0.9)
    return [
        (i, len(neighbours), min_id, i == min_id)
        for i, neighbours, min_id in zip(
            ids, adjacency, min_reachable_ids(ids, adjacency)
        )
    ]


def make_pairs_with_cosine(cosine, n, rng):
    base = normalize_rows(rng.standard_normal((n, 64)))
    noise = rng.standard_normal((n, 64))
    orthogonal = normalize_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    return np.concatenate([base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal])


def test_query_matches_brute_force_comparison(spark, sample):
    ids, vectors = zip(
        *collect_sorted_rows(
            read_table(spark, sample, "embeddings"), "vec_id", "embedding"
        )
    )
    assert collect_sorted_rows(embedding_near_dedup(spark, sample)) == reference_groups(
        ids, np.array(vectors)
    )


@pytest.mark.parametrize("most_noise", [0.08, 0.19])
def test_each_edge_in_dense_cluster_is_counted_once(spark, most_noise):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 64))[np.minimum(rng.geometric(0.35, 400), 39)]
    noise = rng.choice([0.08, most_noise], (400, 1)) * rng.standard_normal(
        centres.shape
    )
    matrix = (centres + noise) * rng.uniform(0.1, 9, (400, 1))
    matrix = np.concatenate([matrix, matrix[:50], matrix[:5]])
    clusters_df = cluster_embeddings(
        table(spark, list(enumerate(matrix.tolist()))),
        0.9,
        StableHashing(tables=150),
        tile=48,
    )
    assert collect_sorted_rows(clusters_df) == reference_groups(
        range(len(matrix)), matrix
    )


def test_large_near_duplicate_cluster_scales_linearly(spark):
    rng, cluster_size = np.random.default_rng(2), 3000
    matrix = np.concatenate(
        [
            1 + 0.1 * rng.standard_normal((cluster_size, 64)),
            rng.standard_normal((500, 64)),
        ]
    )
    with recorded_executions(spark) as executions:
        actual = collect_sorted_rows(
            cluster_embeddings(table(spark, list(enumerate(matrix.tolist()))), tile=32)
        )
    assert [row[1:3] for row in actual] == [(cluster_size - 1, 0)] * cluster_size + [
        (0, i) for i in range(cluster_size, len(matrix))
    ]
    assert (
        count_output_rows(spark, executions, "Generate")
        < 3 * StableHashing().tables * cluster_size
    )


def test_meets_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    matrix = np.concatenate(
        [
            make_pairs_with_cosine(0.9001, 1000, rng),
            make_pairs_with_cosine(0.8999, 300, rng),
        ]
    )
    link_counts = [
        n_links
        for _, n_links, _, _ in collect_sorted_rows(
            cluster_embeddings(table(spark, list(enumerate(matrix.tolist()))))
        )
    ]
    assert np.mean(link_counts[:2000]) == pytest.approx(
        StableHashing().recall(0.9), abs=0.02
    )
    assert (
        np.mean(link_counts[:2000]) >= 0.95
        and max(link_counts[:2000]) == 1
        and not any(link_counts[2000:])
    )


@pytest.mark.parametrize("min_cosine", [0.75, 0.99])
def test_recall_holds_at_other_thresholds(spark, min_cosine):
    matrix = make_pairs_with_cosine(min_cosine + 1e-4, 500, np.random.default_rng(4))
    link_counts = collect_sorted_rows(
        cluster_embeddings(table(spark, list(enumerate(matrix.tolist()))), min_cosine),
        "n_links",
    )
    assert np.mean(link_counts) >= 0.94 and np.max(link_counts) == 1


def test_lsh_table_count_meets_target_recall():
    assert StableHashing.for_threshold(0.9) == StableHashing()
    selective_lsh = StableHashing.for_threshold(0.9, projections=18)
    assert (
        selective_lsh.recall(0.9) >= 0.97
        and selective_lsh.recall(0) < StableHashing().recall(0) / 20
    )
    for min_cosine in (-1, 0, 0.8, 1):
        assert (
            StableHashing.for_threshold(min_cosine, recall=0.999).recall(min_cosine)
            >= 0.999
        )
    with pytest.raises(ValueError):
        StableHashing.for_threshold(0.9, recall=1)


def test_near_threshold_pairs_are_classified_exactly_in_large_bucket(spark):
    rng = np.random.default_rng(3)
    matrix = np.concatenate(
        [
            make_pairs_with_cosine(0.9 + 1e-12, 30, rng),
            make_pairs_with_cosine(0.9 - 1e-12, 30, rng),
        ]
    )
    single_bucket_lsh = StableHashing(tables=1, projections=1, step=1e9)
    clusters_df = cluster_embeddings(
        table(spark, list(enumerate(matrix.tolist()))), 0.9, single_bucket_lsh
    )
    assert collect_sorted_rows(clusters_df, "vec_id", "n_links") == [
        (i, int(i < 60)) for i in range(120)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (21, [1e300, 1e298]),
        (None, [1e-320, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [-1.0, 0.0]), (20, [0.0, 1.0]), *enumerate(invalid_vectors)]
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    expected += [
        (None, 0, None, True),
        (20, 0, 20, True),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
    ]
    assert_same_rows(
        collect_sorted_rows(cluster_embeddings(table(spark, rows))), expected
    )


def test_handles_empty_input(spark):
    assert cluster_embeddings(table(spark, [])).count() == 0
