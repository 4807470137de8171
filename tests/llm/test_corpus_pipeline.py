import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from sectorpulse.llm.frames import checkpoint_df
from sectorpulse.llm.piece_dropout import decode_pieces
from sectorpulse.llm.piece_vocabulary import load_vocabulary
from tests.llm.corpus import (
    assert_columns_unchanged,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

# The insult, footer and benchmark question are synthetic test data.
INSULT = "snorflewump"
FOOTER = "Subscribe to our weekly newsletter today"
BENCHMARK_QUESTION = "Which river runs through the seven hills of the old capital city?"
CLEAN_DOCS = {i: generate_text(i, 40) for i in range(150)} | {
    200: generate_text(200, 30_000),
    203: None,
    None: generate_text(204, 40),
}
ROWS = [
    *CLEAN_DOCS.items(),
    *((i, f"{generate_text(i, 40)} {INSULT}") for i in range(150, 200)),
    (201, f"{generate_text(201, 40)}\n{FOOTER}"),
    (202, f"{FOOTER}!\n{generate_text(202, 40)}"),
    (210, CLEAN_DOCS[0]),
    (211, f"{CLEAN_DOCS[200]} and a few more words"),
    (212, ""),
    (1, CLEAN_DOCS[1]),
    (220, f"{generate_text(220, 40)} {BENCHMARK_QUESTION}"),
]
DROPPED_IDS_BY_STAGE = {
    "toxicity": list(range(150, 200)),
    "line_dedup": [210],
    "simhash_near_dedup": [1, 211, 212],
    "decontamination": [220],
}


def write_corpus(spark, output_dir, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "n_chars", length("text").cast("long")
    )
    labels_df = spark.createDataFrame(
        [(i, int(i >= 150)) for i in range(200)], "doc_id long, toxic int"
    )
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION), (None, None)], "item_id long, text string"
    )
    for name, df in {
        "documents": with_conflicting_columns(docs),
        "labels": labels_df,
        "benchmark": benchmark,
    }.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), ROWS)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = checkpoint_df(stage(spark, docs, corpus))
        assert collect_sorted_rows(
            docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        ) == [(i,) for i in DROPPED_IDS_BY_STAGE[name]]
        assert_columns_unchanged(output_df, docs)
        assert output_df.filter(~col("n_chars").eqNullSafe(length("text"))).count() == 0
        docs = output_df


def test_output_tokens_decode_to_cleaned_text(spark, corpus):
    decoded_df = decode_pieces(corpus_pipeline.run(spark, corpus), load_vocabulary())
    expected = CLEAN_DOCS | {
        201: f"{generate_text(201, 40)}\n{FOOTER}",
        202: generate_text(202, 40),
    }
    assert_same_rows(
        collect_sorted_rows(decoded_df, "doc_id", "decoded", "lossless"),
        [(*row, True) for row in expected.items()],
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
