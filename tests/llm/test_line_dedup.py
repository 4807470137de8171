import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorpulse.llm.banded_distance import (
    SKETCH_BITS_PER_EDIT,
    compute_bigram_sketch,
    compute_projection_keys,
    is_within_edit_distance,
)
from sectorpulse.llm.line_dedup import dedup_lines, drop_repeated_lines
from sectorpulse.llm.queries import line_dedup, read_table
from tests.llm.corpus import (
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

FOOTER = "All rights reserved, 2023 edition"
LONG_TEXT = generate_text(1, 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, f"{FOOTER}\nshort"),
    (3, f"short\n{' ' * 30}\n{FOOTER.replace('3', '4')}\n{' ' * 30}\n"),
    (4, f"{LONG_TEXT}\n{LONG_TEXT}"),
    (4, f"{LONG_TEXT}\n{LONG_TEXT}"),
    (5, f"😀{LONG_TEXT[:-1]}\n \n"),
    (5, f"three{LONG_TEXT[2:]}"),
]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def apply_random_edits(rng, line, n_edits, alphabet="abé😀"):
    for _ in range(n_edits):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1500, deadline=None)
@given(
    st.text("abé😀", max_size=24), st.integers(0, 7), st.integers(0, 5), st.integers()
)
def test_banded_distance_and_prefilters_agree_with_full_edit_distance(
    a, n_edits, max_edits, seed
):
    b = apply_random_edits(random.Random(seed), a, n_edits)
    assert (
        is_within_edit_distance(a, b, max_edits)
        == is_within_edit_distance(b, a, max_edits)
        == (edit_distance(a, b) <= max_edits)
    )
    assert (
        compute_bigram_sketch(a) ^ compute_bigram_sketch(b)
    ).bit_count() <= SKETCH_BITS_PER_EDIT * edit_distance(a, b)
    assert any(
        x == y
        for x, y in zip(
            compute_projection_keys(a, n_edits), compute_projection_keys(b, n_edits)
        )
    )


@pytest.mark.parametrize("max_edits, tile", [(0, 512), (2, 4), (3, 512)])
def test_similarity_join_matches_brute_force_comparison(spark, max_edits, tile):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé😀", k=rng.randint(3, 22))) for _ in range(40)
    ]
    docs = [
        [
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5))
            for _ in range(4)
        ]
        for _ in range(60)
    ]
    expected = []
    seen_long_lines = []
    seen_short_lines = set()
    for doc_id, lines in enumerate(docs):
        removed = []
        for line_no, line in enumerate(lines):
            if len(line) >= 5:
                if any(
                    abs(len(line) - len(x)) <= max_edits
                    and edit_distance(line, x) <= max_edits
                    for x in seen_long_lines
                ):
                    removed.append(line_no)
                seen_long_lines.append(line)
            elif line in seen_short_lines:
                removed.append(line_no)
            elif line:
                seen_short_lines.add(line)
        expected.append(
            (
                doc_id,
                "\n".join(x for i, x in enumerate(lines) if i not in removed),
                4,
                removed,
            )
        )
    docs_df = create_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(docs)][::-1]
    )
    assert (
        collect_sorted_rows(dedup_lines(docs_df, max_edits, min_chars=5, tile=tile))
        == expected
    )


def test_handles_edge_case_rows(spark):
    assert_same_rows(
        collect_sorted_rows(dedup_lines(create_documents_df(spark, EDGE_CASE_ROWS))),
        [
            (1, None, 0, []),
            (2, "", 1, []),
            (None, f"{FOOTER}\nshort", 2, []),
            (3, f"{' ' * 30}\n{' ' * 30}\n", 5, [0, 2]),
            (4, LONG_TEXT, 2, [1]),
            (4, LONG_TEXT, 2, [1]),
            (5, " \n", 3, [0]),
            (5, f"three{LONG_TEXT[2:]}", 1, []),
        ],
    )


def test_short_lines_are_deduplicated_by_exact_match_only(spark):
    page = f"Home\n\n{FOOTER}"
    docs = create_documents_df(
        spark, [(1, page), (2, page), (3, "Hose\n\nx\nx\n \n \nHome\nx")]
    )
    assert collect_sorted_rows(dedup_lines(docs), "doc_id", "removed_lines") == [
        (1, []),
        (2, [0, 2]),
        (3, [3, 6, 7]),
    ]
    assert collect_sorted_rows(drop_repeated_lines(docs), "doc_id", "text") == [
        (1, page),
        (3, "Hose\n\nx\n \n "),
    ]


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_repeated_lines(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (4,),
        (4,),
        (5,),
    ]
    assert_columns_unchanged(deduplicated_df, docs)


def test_query_removes_duplicates_and_retains_most_distinct_lines(spark, sample):
    def collect_long_lines(docs):
        lines = (
            line
            for (text,) in collect_sorted_rows(docs, "text")
            for line in text.split("\n")
        )
        return [line for line in lines if len(line) >= 20 and line.strip()]

    before = collect_long_lines(read_table(spark, sample, "documents"))
    after = collect_long_lines(line_dedup(spark, sample))
    assert len(after) == len(set(after)) and set(after) <= set(before)
    assert 0.98 * len(set(before)) < len(after) < len(set(before))


def test_handles_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0
