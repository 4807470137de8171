"""Shared reader configuration for streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def create_file_stream_reader(
    spark: SparkSession, schema: str, **options: str
) -> DataStreamReader:
    """Create a reader with bounded micro-batches and no effective file age limit. `options` override these defaults.

    By default, Spark ignores files over a week older than the newest one it has seen, which often affects restored files.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if "maxFilesPerTrigger" not in options:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return reader.options(**options)
