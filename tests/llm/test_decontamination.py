import math
import re

import pytest

from sectorpulse.llm.decontamination import (
    OverlapConfig,
    build_contamination_report,
    drop_contaminated,
)
from sectorpulse.llm.expected import BENCHMARK_OVERLAP_SQL
from sectorpulse.llm.queries import decontamination
from tests.llm.corpus import (
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

# The benchmark items are synthetic test data.
BENCHMARK_QUESTION = "Which river runs through the seven hills of the old capital city?"
EDGE_CASE_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (10, BENCHMARK_QUESTION.upper()),
    (2, "Café noir"),
]
EDGE_CASE_ITEMS += [(3, None), (4, "?!"), (None, "zebra")]
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (
        3,
        f"{generate_text(1, 60_000)} river_runs THROUGH the seven-hills,\nof the old capital",
    ),
    (4, "river runs through the seven hills of the old"),
    (5, "capital city"),
    (6, "café NOIR, CAFÉ noir"),
    (6, "café NOIR, CAFÉ noir"),
    (6, "café"),
    (None, "noir zebra"),
]


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string").coalesce(1)
    )


def reference_report(docs, benchmark, overlap):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def meets_min_containment(span, window):
        width = min(overlap.shingle_words, len(window))
        shingle_matches = [
            span[i : i + width] == window[i : i + width]
            for i in range(len(window) - width + 1)
        ]
        return sum(shingle_matches) >= math.ceil(
            overlap.min_containment * len(shingle_matches)
        )

    item_ids_by_window = {}
    for item_id, words in (
        (item_id, tuple(tokenize(text))) for item_id, text in benchmark
    ):
        for i in range(max(len(words) - overlap.window + 1, 1) if words else 0):
            item_ids_by_window.setdefault(words[i : i + overlap.window], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, tuple(tokenize(text))) for doc_id, text in docs):
        matched_positions, matched_ids = set(), set()
        for window, item_ids in item_ids_by_window.items():
            for i in range(len(words) - len(window) + 1):
                if meets_min_containment(words[i : i + len(window)], window):
                    matched_positions = matched_positions | set(
                        range(i, i + len(window))
                    )
                    matched_ids = matched_ids | item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(7), OverlapConfig(7, filter_bits=0), OverlapConfig(9, 2, 0.75)],
    ids=str,
)
def test_prefilters_have_no_false_negatives(spark, overlap):
    docs = [(i, generate_text(i, i % 50, vocabulary=3)) for i in range(80)]
    benchmark = [(i, generate_text(-i, i, vocabulary=3)) for i in range(5, 20)]
    expected = list(reference_report(docs, benchmark, overlap))
    assert 0 < sum(len(row[2]) for row in expected) < sum(row[1] for row in expected)
    assert_same_rows(
        collect_sorted_rows(
            build_contamination_report(
                create_documents_df(spark, docs), items(spark, benchmark), overlap
            )
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    docs = create_documents_df(spark, EDGE_CASE_DOCS)
    benchmark = items(spark, EDGE_CASE_ITEMS)
    assert_same_rows(
        collect_sorted_rows(build_contamination_report(docs, benchmark)),
        reference_report(EDGE_CASE_DOCS, EDGE_CASE_ITEMS, OverlapConfig()),
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        EDGE_CASE_DOCS[i] for i in (0, 1, 3, 4, 7)
    ]
    assert_columns_unchanged(clean_df, docs)


def test_shared_prefix_matches_all_benchmark_items(spark):
    benchmark = items(
        spark, [(i, f"{BENCHMARK_QUESTION} {generate_text(i, 3)}") for i in range(500)]
    )
    docs = create_documents_df(
        spark, [(1, f"first {BENCHMARK_QUESTION} last"), (2, generate_text(-1000, 40))]
    )
    assert collect_sorted_rows(
        build_contamination_report(docs, benchmark), "doc_id", "item_ids"
    ) == [(1, list(range(500))), (2, [])]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark.select("text")), "doc_id"
    ) == [(2,)]


def test_query_matches_reference_sql(spark, sample):
    columns, expected = run_duckdb_query(
        sample, BENCHMARK_OVERLAP_SQL, "documents", "benchmark"
    )
    result = decontamination(spark, sample)
    assert result.columns == columns and any(row[-1] for row in expected)
    assert_same_rows(collect_sorted_rows(result), expected)


def test_handles_empty_inputs(spark):
    assert (
        build_contamination_report(
            create_documents_df(spark, []), items(spark, EDGE_CASE_ITEMS)
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        build_contamination_report(
            create_documents_df(spark, [(1, BENCHMARK_QUESTION)]), items(spark, [])
        )
    ) == [(1, 12, [], [])]
