import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorpulse.llm.expected import REPEATED_SUBSTRINGS_SQL
from sectorpulse.llm.fm_index import FmIndex, WaveletTree
from sectorpulse.llm.queries import substring_dedup
from sectorpulse.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import create_documents_df, generate_text, run_duckdb_query
from tests.support import assert_same_rows, collect_sorted_rows


def reference_result(rows, window):
    tokenized_docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ngrams_by_doc = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = []
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [(run[0], run[-1] + 1) for run in runs],
                deduplicated_text,
            )
        )
    return result


def actual_result(spark, rows, *args):
    result_rows = dedup_substrings(create_documents_df(spark, rows), *args).collect()
    return [
        (*row[:3], [tuple(span) for span in row.removed_spans], row.text)
        for row in result_rows
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", max_size=20), min_size=1, max_size=5), st.integers(1, 3))
def test_matching_statistics_equal_brute_force_search(passages, min_count):
    joined = "".join(f"{passage}$" for passage in passages)
    encoded_text = np.unique(list(joined), return_inverse=True)[1]

    def longest_match_length(start):
        ends = range(start + 1, joined.index("$", start) + 1)
        return sum(
            len(re.findall(f"(?={joined[start:end]})", joined)) >= min_count
            for end in ends
        )

    actual = FmIndex(encoded_text).matching_statistics(
        encoded_text, np.full(len(passages), min_count)
    )
    assert actual.tolist() == [
        longest_match_length(start) for start in range(len(joined))
    ]


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    _, sequence, counts = np.unique(
        rng.zipf(1.4, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 500)
    positions = rng.integers(0, len(sequence) + 1, 500)
    assert tree.rank(symbols, positions).tolist() == [
        (sequence[:p] == s).sum() for s, p in zip(symbols, positions)
    ]
    entropy = -(counts * np.log2(counts / len(sequence))).sum()
    assert (
        len(tree.bits)
        < entropy + len(sequence)
        < 0.7 * len(sequence) * np.log2(len(counts))
    )


@pytest.mark.parametrize(
    "window, vocabulary, crowd", [(1, 3000, 500), (6, 4, 3), (35, 2, 2), (35, 500, 500)]
)
def test_sharding_and_skew_handling_miss_no_duplicates(
    spark, window, vocabulary, crowd
):
    rng = random.Random(window)
    shared_words = generate_text(0, 150, vocabulary).split()
    rows = []
    for doc_id in range(40):
        start = rng.randrange(100)
        excerpt = " ".join(shared_words[start : start + rng.randrange(2 * window)])
        prefix = generate_text(doc_id + 1, rng.randrange(60), vocabulary)
        suffix = generate_text(doc_id + 99, 20, vocabulary)
        rows.append((doc_id, f"{prefix}\n{excerpt}\t{suffix}"))
    expected = reference_result(rows, window)
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)
    assert_same_rows(actual_result(spark, rows, window, 20, crowd), expected)


def test_edge_case_rows_match_reference(spark):
    # These words differ only in their middle character, which the sharding hashes ignore.
    colliding_texts = [
        " ".join(f"{i:08}{middle}{i:08}" for i in range(40)) for middle in "xy"
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_text(1, 34)),
        (5, generate_text(1, 34)),
    ]
    rows += [(6, generate_text(2, 35)), (None, generate_text(2, 36))]
    rows += [
        (7, "la " * 35),
        (8, "lu " * 36),
        (9, "a b c " * 900),
        (10, generate_text(3, 50)),
        (10, generate_text(3, 50)),
    ]
    rows += [
        (10, generate_text(4, 50)),
        (11, generate_text(4, 50).upper()),
        (12, f"{generate_text(5, 60_000)} é\u00a0😀 {generate_text(5, 40)}"),
    ]
    rows += enumerate(colliding_texts, 13)
    assert_same_rows(actual_result(spark, rows), reference_result(rows, 35))


def test_query_matches_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    columns, expected = run_duckdb_query(folder, REPEATED_SUBSTRINGS_SQL, "documents")
    assert_same_rows(
        collect_sorted_rows(substring_dedup(spark, folder), *columns), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(create_documents_df(spark, [])).count() == 0
