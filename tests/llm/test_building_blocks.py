import random
import re
from itertools import combinations
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sectorpulse.llm.arrays import iter_index_blocks
from sectorpulse.llm.buckets import iter_close_pairs, assign_to_cells, map_cells
from sectorpulse.llm.frames import checkpoint_df, run_checkpointed_stages
from sectorpulse.llm.graph import find_component_roots
from sectorpulse.llm.training import minimise
from sectorpulse.llm.words import (
    CASE_SENSITIVE_TABLE,
    LOWERCASE_ALPHANUMERIC_TABLE,
    TokenizedTexts,
)
from tests.llm.corpus import SMALL_ARROW_BATCH_SETTINGS
from tests.support import collect_sorted_rows, settings


@given(
    st.lists(
        st.none() | st.text("aZ9_ \t\n\x0b\x00\x1cé\u00a0É😀", max_size=30), max_size=5
    )
)
def test_tokenization_matches_reference_regexes(texts):
    encoded = [None if text is None else text.encode() for text in texts]
    for byte_table, pattern, normalize_case in (
        (CASE_SENSITIVE_TABLE, rb"[^\x20\x09-\x0D]+", bytes),
        (
            LOWERCASE_ALPHANUMERIC_TABLE,
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            bytes.lower,
        ),
    ):
        expected = [
            re.findall(pattern, normalize_case(text or b"")) for text in encoded
        ]
        tokenized = TokenizedTexts(pa.array(encoded, pa.binary()), byte_table)
        tokens = tokenized.phrases(
            np.arange(len(tokenized)), np.arange(len(tokenized)) + 1
        )
        assert tokens == sum(expected, []) and tokenized.counts.tolist() == list(
            map(len, expected)
        )
        bigrams = list(zip(tokens, tokens[1:]))
        assert (
            len(set(zip(bigrams, tokenized.hashes(2))))
            == len(set(bigrams))
            == len(set(tokenized.hashes(2)))
        )


@given(st.lists(st.integers(0, 12), max_size=6), st.integers(1, 9))
def test_index_blocks_cover_each_element_once(sizes, max_block_size):
    blocks = [
        list(zip(*block))
        for block in iter_index_blocks(np.array(sizes, dtype=np.int64), max_block_size)
    ]
    assert sum(blocks, []) == [
        (segment, offset)
        for segment, size in enumerate(sizes)
        for offset in range(size)
    ]
    assert all(0 < len(block) <= max_block_size for block in blocks)


def test_intermediate_checkpoints_are_deleted_on_success_and_failure(spark):
    source_df = checkpoint_df(spark.range(3))
    checkpoint_files = []

    def all_files_exist(files):
        return all(Path(unquote(urlparse(file).path)).exists() for file in files)

    def double_ids(df):
        intermediate_df = checkpoint_df(df.selectExpr("id * 2 AS id"))
        checkpoint_files.extend([df.inputFiles(), intermediate_df.inputFiles()])
        return intermediate_df

    assert collect_sorted_rows(
        run_checkpointed_stages(source_df, [double_ids] * 3)
    ) == [(0,), (8,), (16,)]
    assert list(map(all_files_exist, checkpoint_files)) == [True] + [False] * 5

    checkpoint_files.clear()
    with pytest.raises(Exception, match="no luck"):
        run_checkpointed_stages(
            source_df,
            [
                double_ids,
                lambda df: double_ids(df).filter("isnull(raise_error('no luck'))"),
            ],
        )
    assert list(map(all_files_exist, checkpoint_files)) == [True] + [False] * 3


@pytest.mark.parametrize("tile", [4, 40, 1000])
def test_each_pair_in_bucket_is_compared_exactly_once(spark, tile):
    nodes_by_bucket = {1: range(1), 2: range(2), 3: range(9), 4: range(100)}
    entries_df = spark.createDataFrame(
        [(b, n) for b, nodes in nodes_by_bucket.items() for n in nodes],
        "bucket long, node long",
    )

    def iter_all_pairs(cells):
        nodes = cells["node"].to_numpy()
        buckets = cells["bucket"].to_numpy()
        for a, b in iter_close_pairs(cells, lambda a, b: a + b >= 0):
            yield {
                "bucket": buckets[a],
                "a": np.minimum(nodes[a], nodes[b]),
                "b": np.maximum(nodes[a], nodes[b]),
            }

    cells_df = assign_to_cells(entries_df, tile)
    with settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        compared_pairs = collect_sorted_rows(
            map_cells(cells_df, iter_all_pairs, "bucket long, a long, b long")
        )
    assert compared_pairs == [
        (bucket, *pair)
        for bucket, nodes in nodes_by_bucket.items()
        for pair in combinations(nodes, 2)
    ]
    assert (
        max(
            row["count"] for row in cells_df.groupBy("bucket", "cell").count().collect()
        )
        <= 5 * tile
    )


def test_finds_chain_and_star_components_spanning_tasks(spark):
    shuffled = random.Random(1).sample(range(1000, 1200), 200)
    components = [list(range(-100, 100)), shuffled]
    edges = [
        pair for component in components for pair in zip(component, component[1:])
    ] + [(9000, n) for n in range(5000, 5300)]
    components.append([9000, *range(5000, 5300)])
    with settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        actual = collect_sorted_rows(
            find_component_roots(
                spark.createDataFrame([*edges, (7777, 7777)], "node long, parent long")
            )
        )
    assert actual == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_minimise_converges_or_warns():
    scales = np.array([1.0, 30.0, 900.0])

    def quadratic_loss_and_gradient(point):
        return float(scales @ (point - 2) ** 2), 2 * scales * (point - 2)

    assert minimise(quadratic_loss_and_gradient, np.zeros(3)) == pytest.approx(
        2, abs=1e-3
    )
    with pytest.warns(UserWarning, match="not converged"):
        minimise(quadratic_loss_and_gradient, np.zeros(3), max_steps=2)
