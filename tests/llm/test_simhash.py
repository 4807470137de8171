import random
import re

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from sectorpulse.llm.graph import find_component_roots
from sectorpulse.llm.queries import read_table, simhash_near_dedup
from sectorpulse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_links,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    assert_columns_unchanged,
    create_documents_df,
    min_reachable_ids,
    build_adjacency_list,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

LONG_TEXT = generate_text(1, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "oNE\r\n"),
    (6, "É two three"),
    (7, "é two three"),
    (8, "a tie of two shingles"),
    (10, LONG_TEXT),
    (9, LONG_TEXT + " and more"),
    (11, generate_text(2, 50)),
    (11, generate_text(2, 50)),
    (11, generate_text(3, 50)),
    (None, generate_text(3, 50)),
    (None, generate_text(4, 50)),
]


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(shingles))) for column in bit_columns
        ),
        2,
    )


def reference_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    adjacency = build_adjacency_list(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return list(zip(ids, fingerprints, min_reachable_ids(ids, adjacency)))


def test_query_matches_all_pairs_reference(spark, sample):
    expected = reference_groups(
        collect_sorted_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    assert collect_sorted_rows(simhash_near_dedup(spark, sample)) == [
        (i, f"{bits:016x}", root) for i, bits, root in expected
    ]
    assert len({bits for _, bits, _ in expected}) > len({root for *_, root in expected})


def test_edge_case_rows_match_reference(spark):
    actual = [
        (i, bits % 2**64, root)
        for i, bits, root in collect_sorted_rows(
            cluster_by_simhash(create_documents_df(spark, EDGE_CASE_ROWS))
        )
    ]
    assert_same_rows(actual, reference_groups(EDGE_CASE_ROWS))


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    hashes_match = fingerprint(lit("Just  four\nWords é")) == xxhash64(
        lit("just four words é")
    )
    assert spark.range(1).select(hashes_match).first()[0]


@pytest.mark.parametrize("max_distance, key_blocks", [(4, 1), (4, 2), (3, 3)])
def test_blocking_misses_no_links_in_skewed_buckets(spark, max_distance, key_blocks):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(63) for _ in range(3)]
    fingerprints = sorted(
        {
            c ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(7)))
            for c in centres * 100
        }
    )
    adjacency = build_adjacency_list(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    nodes_df = spark.createDataFrame([(bits,) for bits in fingerprints], "node long")
    actual = collect_sorted_rows(
        find_component_roots(
            find_hamming_links(nodes_df, max_distance, key_blocks, tile=16)
        )
    )
    assert actual == [
        (node, root)
        for node, root in zip(fingerprints, min_reachable_ids(fingerprints, adjacency))
        if node != root
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
        [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 7, 9, 10, 12, 14)],
    )
    assert_columns_unchanged(deduplicated_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).count() == 0
