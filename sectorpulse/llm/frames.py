"""DataFrame helpers for document keys, Arrow batch processing and checkpointing."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from sectorpulse.llm.arrays import iter_text_slices
from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.session import default_settings
from sectorpulse.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_read_back,
)

ColumnBatch = Mapping[str, object]

DOC_KEY_TYPE = "struct<id: long, text_hash: long>"

# Upstream shuffle files are no longer needed once a checkpoint is written.
CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder, where it survives executor loss, and read it back."""
    with default_settings(df.sparkSession, CHECKPOINT_SETTINGS):
        return materialize(df)


def run_checkpointed_stages(
    df: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each stage to the checkpointed output of the previous stage.

    When a stage ends, its scratch data and the previous checkpoint are deleted, so the shared folder holds at most
    two stage outputs at a time.
    """
    spark, previous_folder = df.sparkSession, None
    for stage in stages:
        folder = create_scratch_folder(spark)
        try:
            with scratch_scope():
                result = stage(df)
                with default_settings(spark, CHECKPOINT_SETTINGS):
                    df = write_and_read_back(result, folder)
        finally:
            if previous_folder:
                previous_folder.remove()
        previous_folder = folder
    return df


def doc_key() -> Column:
    """Build the `doc` key from the id and a text hash, which distinguishes documents with null or duplicate ids."""
    # Keep the hash nullable to match keys read from Parquet, so joining the two needs no cast or extra shuffle.
    text_hash = when(isnotnull("text"), xxhash64("text"))
    return struct(
        col("doc_id").cast("long").alias("id"), text_hash.alias("text_hash")
    ).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc` and `text`, casting the text to binary so that invalid UTF-8 cannot fail a task."""
    return docs.select(doc_key(), col("text").cast("binary").alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `doc` and `row`, a struct of all input columns that avoids name collisions with operator columns."""
    return docs.select(doc_key(), struct("*").alias("row"))


def join_doc_results(keyed_docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which has at most one row per `doc`. Its columns are null for unmatched documents."""
    return skew_safe_join(keyed_docs, results, ["doc"], "left")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column names to arrays."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    return df.mapInArrow(apply_and_cast, schema)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches with a `text` column into small chunks at row boundaries."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def map_text_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[ColumnBatch]], schema: str
) -> DataFrame:
    """Apply `func` to each small chunk of `df` and return the rows it yields."""
    return map_batches(
        df,
        lambda batches: (
            out for chunk in iter_text_chunks(batches) for out in func(chunk)
        ),
        schema,
    )


def apply_text_udf(
    func: Callable[..., object], result_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF to small chunks of `text`, cast to binary, and `extra_columns`."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        )
        arrays = (
            result if isinstance(result, pa.Array) else pa.array(result)
            for result in results
        )
        return pa.chunked_array(
            [array.cast(arrow_type) for array in arrays], arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not repeat it in every filter and expression that uses it.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        text.cast("binary"), *extra_columns
    )
