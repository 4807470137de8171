import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from sectorpulse.llm import queries
from sectorpulse.llm.queries import read_table, sharding
from sectorpulse.llm.sharding import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import assert_columns_unchanged, create_documents_df
from tests.support import assert_same_rows, collect_sorted_rows


def expected_shard_positions(n_rows, n_shards):
    return sorted((row % n_shards, row // n_shards) for row in range(n_rows))


def test_manifest_assigns_each_document_exactly_once(spark, sample):
    texts = collect_sorted_rows(
        read_table(spark, sample, "documents"), "doc_id", "text"
    )
    manifest = sharding(spark, sample)
    assert collect_sorted_rows(
        manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(manifest, "shard", "slot") == expected_shard_positions(
        len(texts), 40
    )


def test_manifest_size_and_checksum_are_computed_after_shuffle(
    spark, sample, monkeypatch
):
    def shuffle_and_corrupt(df, n_shards):
        assert df.dtypes == read_table(spark, sample, "documents").dtypes
        # Simulate data corruption during the shuffle.
        return shuffle_into_shards(df, n_shards).withColumn("text", lit("lost"))

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_corrupt)
    assert set(collect_sorted_rows(sharding(spark, sample), "size", "text_crc32")) == {
        (4 + 16, zlib.crc32(b"lost"))
    }


def test_shuffle_balances_skewed_partitions_and_is_deterministic_per_seed(spark):
    skewed_df = spark.range(0, 40_000, numPartitions=10).filter(
        "id < 8000 or id % 50 = 0 and id >= 12000"
    )
    baseline, same_seed_rows, other_seed_rows = (
        collect_sorted_rows(shuffle_into_shards(skewed_df, 7, seed, cell_rows=20))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_rows != other_seed_rows
    assert sorted(row[1:] for row in baseline) == expected_shard_positions(
        len(baseline), 7
    )
    _, shards, slots = np.array(baseline).T
    for series in (shards, slots):
        assert abs(np.corrcoef(np.arange(len(baseline)), series)[0, 1]) < 0.04
        assert abs(np.corrcoef(series[1:], series[:-1])[0, 1]) < 0.04


def test_matrix_distribution_matches_uniform_permutation():
    source_sizes = np.array([2, 0, 1, 3])
    target_sizes = np.array([3, 2, 1])
    n_trials = 3000
    matrices = (
        CommunicationMatrix(source_sizes, target_sizes, seed)
        for seed in range(n_trials)
    )
    observed_counts = Counter(
        tuple(tuple(matrix.row(source)) for source in range(4)) for matrix in matrices
    )
    normalizer = math.prod(
        map(math.factorial, [*source_sizes, *target_sizes])
    ) / math.factorial(6)
    probabilities = {
        cells: normalizer / math.prod(map(math.factorial, np.ravel(cells)))
        for cells in observed_counts
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    for cells, probability in probabilities.items():
        assert (
            np.sum(cells, axis=1).tolist() == source_sizes.tolist()
            and np.sum(cells, axis=0).tolist() == target_sizes.tolist()
        )
        assert abs(observed_counts[cells] - n_trials * probability) < 4 * math.sqrt(
            n_trials * probability
        )


def test_matrix_row_is_sampled_once_per_source_across_batches(monkeypatch):
    sizes = np.array([25, 0, 7, 18])
    sampled_sources = []
    original_row = CommunicationMatrix.row
    monkeypatch.setattr(
        CommunicationMatrix,
        "row",
        lambda matrix, source: sampled_sources.append(source)
        or original_row(matrix, source),
    )
    sources = np.repeat(np.arange(4), sizes)
    ranks = np.concatenate([np.arange(size) for size in sizes])
    targets = CommunicationMatrix(sizes, np.full(5, 10), 0).targets(
        zip(np.split(sources, 5), np.split(ranks, 5))
    )
    assert np.bincount(np.concatenate(list(targets))).tolist() == [10] * 5
    assert sampled_sources == [0, 2, 3]


def test_hypergeometric_samples_from_trillion_rows_have_exact_size_and_expected_std():
    rng = np.random.default_rng(0)
    population_counts = np.array([6 * 10**11, 4 * 10**11, 0])
    sample_size = 5 * 10**11
    draws = np.array(
        [
            sample_multivariate_hypergeometric(rng, population_counts, sample_size)
            for _ in range(2000)
        ]
    )
    assert set(draws.sum(axis=1)) == {sample_size} and not draws[:, 2].any()
    assert draws[:, 0].std() == pytest.approx(
        math.sqrt(sample_size * 0.6 * 0.4 * 0.5), rel=0.06
    )


def test_handles_edge_case_rows_and_fewer_rows_than_shards(spark):
    rows = [(None, None), (1, ""), (2, "x" * 2_000_000), (3, "same"), (3, "same")]
    docs = create_documents_df(spark, rows)
    sharded_df = shuffle_into_shards(docs.withColumn("slot", lit("own")), 8)
    assert_same_rows(collect_sorted_rows(sharded_df, "doc_id", "text"), rows)
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        5, 8
    )
    assert_columns_unchanged(sharded_df.drop("shard", "slot"), docs)
    assert shuffle_into_shards(create_documents_df(spark, []), 8).count() == 0


def test_write_shards_preserves_rows_in_slot_order(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(500), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "id", "shard", "slot"
    ) == collect_sorted_rows(sharded_df)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)
