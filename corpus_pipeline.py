"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables. All stages but
the last preserve their input columns, regardless of column names. Every stage accepts an empty DataFrame, and texts
are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sectorpulse.llm.decontamination import drop_contaminated
from sectorpulse.llm.frames import run_checkpointed_stages
from sectorpulse.llm.line_dedup import drop_repeated_lines
from sectorpulse.llm.queries import (
    SCORE_THRESHOLD,
    tokenize_with_roundtrip_check,
    read_table,
    read_training_labels,
)
from sectorpulse.llm.simhash import drop_near_duplicates
from sectorpulse.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null texts are scored as empty strings, and duplicate rows are kept or dropped together. If there are no toxic
    training examples, all rows are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity(docs, read_training_labels(spark, sf_dir, "toxic")),
        SCORE_THRESHOLD,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents left empty, and recompute `n_chars` if present.

    Null and empty texts pass through unchanged. Rows with the same id and text have the same lines removed.
    """
    deduped = drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest id. Null and blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row with merge dropout and verify the round trip by decoding.

    A null text yields null token ids, and an empty text yields an empty array.
    """
    return tokenize_with_roundtrip_check(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back.
    """
    stages = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_checkpointed_stages(read_table(spark, sf_dir, "documents"), stages)
