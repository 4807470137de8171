"""Queries that run each operator with its production parameters on a folder of corpus tables.

The folder contains `documents`, `labels`, `benchmark`, `embeddings` and `pages`, each stored as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from sectorpulse.llm.decontamination import build_contamination_report
from sectorpulse.llm.embedding_dedup import cluster_embeddings
from sectorpulse.llm.line_dedup import dedup_lines
from sectorpulse.llm.piece_dropout import encode_and_decode
from sectorpulse.llm.piece_vocabulary import load_vocabulary
from sectorpulse.llm.quality import quality_score, train_quality
from sectorpulse.llm.sharding import shuffle_into_shards
from sectorpulse.llm.simhash import cluster_by_simhash
from sectorpulse.llm.substring_dedup import dedup_substrings
from sectorpulse.llm.toxicity import toxicity_score, train_toxicity
from sectorpulse.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SCORE_THRESHOLD = 0.3
# (modulus, remainder) per label. A document is held out for evaluation if crc32(doc_id) % modulus == remainder.
HOLDOUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Cap the Arrow batch size: 10,000 long documents make a very large batch, and both the JVM and Python hold copies.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table and apply any `TEXT_SETTINGS` that are not already set on the session."""
    for name, value in TEXT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def read_training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Return `doc_id` and `label` for the labelled documents outside the holdout set."""
    return (
        read_table(spark, folder, "labels")
        .filter(~_is_held_out(label))
        .select("doc_id", col(label).alias("label"))
    )


def tokenize_with_roundtrip_check(docs: DataFrame) -> DataFrame:
    """Tokenize with 10% BPE-dropout and return `doc_id`, `token_ids`, `n_tokens` and a `lossless` round-trip flag."""
    return encode_and_decode(
        docs.select("doc_id", "text"), load_vocabulary(), dropout=0.1
    ).select(
        "doc_id",
        "token_ids",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
    )


def sentencepiece_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with BPE-dropout and check that it decodes to the original text."""
    return tokenize_with_roundtrip_check(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    deduplicated_df = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated_df.withColumn("n_removed", size("removed_lines"))


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbour count and cluster, using a minimum cosine similarity of 0.9."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), min_cosine=0.9)


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate `URL_RULES` for each page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest for a uniform shuffle into shards balanced by row count. Null text counts as zero bytes."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(read_table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier and predict each document's probability of being high quality."""
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, read_training_labels(spark, folder, "quality"))
    return _build_predictions(docs, "quality", quality_score(col("text"), model))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its cluster, using a maximum Hamming distance of 4."""
    clusters_df = cluster_by_simhash(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 35-word spans and summarise the result for each document."""
    cleaned = dedup_substrings(read_table(spark, folder, "documents"), window=35)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        "removed_spans",
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Train the toxicity classifier and predict each document's probability of being toxic."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, read_training_labels(spark, folder, "toxic"))
    return _build_predictions(docs, "toxic", toxicity_score(col("text"), model))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    report_df = build_contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return report_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _is_held_out(label: str) -> Column:
    modulus, remainder = HOLDOUT_FOLDS[label]
    return (crc32(col("doc_id").cast("string").cast("binary")) % modulus).eqNullSafe(
        remainder
    )


def _build_predictions(docs: DataFrame, label: str, score: Column) -> DataFrame:
    scored_df = docs.select(
        "doc_id", _is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= SCORE_THRESHOLD).cast("int")
    )
