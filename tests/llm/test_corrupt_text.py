"""Test that operators tolerate invalid UTF-8, using deliberately corrupted texts."""

import pytest
from pyspark.sql.functions import col, size

from sectorpulse.llm.decontamination import build_contamination_report
from sectorpulse.llm.line_dedup import dedup_lines
from sectorpulse.llm.quality import quality_score, train_quality
from sectorpulse.llm.simhash import cluster_by_simhash
from sectorpulse.llm.substring_dedup import dedup_substrings
from sectorpulse.llm.toxicity import toxicity_score, train_toxicity
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows

INVALID_UTF8 = b"\xff\xe2\x82 " + generate_text(1, 40).encode()


@pytest.fixture
def docs(spark):
    binary_df = spark.createDataFrame(
        [(1, INVALID_UTF8), (2, INVALID_UTF8), (3, INVALID_UTF8 + b"\xc3")],
        "doc_id long, text binary",
    )
    return binary_df.withColumn("text", col("text").cast("string")).coalesce(1)


def test_detects_duplicates_with_invalid_utf8(docs):
    assert collect_sorted_rows(dedup_lines(docs), "doc_id", "removed_lines") == [
        (1, []),
        (2, [0]),
        (3, [0]),
    ]
    assert collect_sorted_rows(
        dedup_substrings(docs, crowd=0), "doc_id", "n_removed"
    ) == [(1, 41), (2, 41), (3, 40)]
    assert collect_sorted_rows(cluster_by_simhash(docs), "doc_id", "component_id")[
        :2
    ] == [(1, 1), (2, 1)]
    report = build_contamination_report(
        docs, docs.filter("doc_id = 1").withColumnRenamed("doc_id", "item_id")
    )
    assert collect_sorted_rows(
        report.select("doc_id", size("hit_words").alias("n"))
    ) == [(1, 41), (2, 41), (3, 40)]


@pytest.mark.parametrize(
    "train, score", [(train_quality, quality_score), (train_toxicity, toxicity_score)]
)
def test_scores_texts_with_invalid_utf8(docs, train, score):
    model = train(
        docs, docs.select("doc_id", (col("doc_id") == 3).cast("int").alias("label"))
    )
    assert all(
        0 < value < 1 for (value,) in docs.select(score(col("text"), model)).collect()
    )
