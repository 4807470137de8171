"""Read landing zone files as raw text for the ingestion jobs, or as typed records for direct use."""

import bz2
import gzip
import io
import lzma
import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    assert_true,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    split,
    substring,
    timestamp_millis,
    when,
)

from sectorpulse.functions.columns import create_empty_df
from sectorpulse.functions.numbers import parse_decimal
from sectorpulse.functions.text import INDUSTRY_SEPARATOR
from sectorpulse.functions.times import to_utc_ntz
from sectorpulse.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS
from sectorpulse.sources.csv_text import HIDDEN_NAME, read_price_records, read_records
from sectorpulse.sources.file_stream import create_file_stream_reader
from sectorpulse.sources.order_json import decode_lines
from sectorpulse.storage.files import Folder
from sectorpulse.storage.scratch import materialize

MAX_DECOMPRESSED_BYTES = 1 << 30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_csv_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively read every file in `folders`, regardless of name or size, as file_path, landed_at and csv_text.

    Decompresses gzip, bzip2 and xz files. A file that is corrupt or exceeds `MAX_DECOMPRESSED_BYTES` stays compressed
    and is rejected downstream like any other non-CSV file. Hidden files, such as in-progress uploads, have a null
    csv_text.
    """
    decoded_files = _decode_landed_files(
        spark.read.format("binaryFile").load(list(folders), recursiveFileLookup=True)
    )
    landed_at = to_utc_ntz(timestamp_millis("modified_millis"))
    placeholder_text = when(~col("is_hidden"), "")
    return decoded_files.union(
        _list_skipped_files(spark, folders).select("path", landed_at, placeholder_text)
    )


def stream_csv_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream each file once on arrival, decoded as in `read_csv_files`. Hidden and zero-byte files are skipped."""
    reader = create_file_stream_reader(
        spark, _BINARY_FILE_SCHEMA, **{"recursiveFileLookup": "true", **options}
    )
    return _decode_landed_files(reader.format("binaryFile").load(folder))


def read_history_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively read every line of the files in `folders` as file_path, line_no (1-based) and line_text.

    Large files are read in parallel blocks. Each task numbers its own lines, and the line counts of the preceding
    blocks provide the offset, so no task needs the whole file. A zero-byte file yields one empty line, and a hidden
    file yields one line with null text.
    """
    lines = materialize(
        spark.read.text(list(folders), recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy("file_path", "block").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_path").orderBy("block"))
    offsets = materialize(
        block_stats.select(
            "file_path", "block", (last_line_no - col("last")).alias("offset")
        )
    )
    line_no = col("serial") + col("offset")
    numbered_lines = lines.join(offsets, ["file_path", "block"]).select(
        "file_path", line_no.alias("line_no"), "line_text"
    )
    return numbered_lines.union(
        _list_skipped_files(spark, folders).select(
            "encoded_path", lit(1), when(~col("is_hidden"), "")
        )
    )


def read_customers(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read uncleansed customers from CSV files, with industries as an array. Fails on an invalid file or record."""
    records = _raise_on_unreadable_files(
        read_records(read_csv_files(spark, folders), CUSTOMER_FIELDS), "record_no"
    )
    industries = split("specialized_industries", INDUSTRY_SEPARATOR)
    return records.withColumn("specialized_industries", industries).select(
        *CUSTOMER_FIELDS
    )


def read_products(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read products from CSV files, parsing prices as numbers. Fails on an invalid file, record or price."""
    records = _raise_on_unreadable_files(
        read_price_records(read_csv_files(spark, folders)), "record_no"
    )
    return records.withColumn("price", parse_decimal("price")).select(*PRODUCT_FIELDS)


def read_orders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read orders from history files without deduplicating. Fails on an invalid line."""
    return _raise_on_unreadable_files(
        decode_lines(read_history_lines(spark, folders)), "line_no"
    ).select(*ORDER_FIELDS)


def _raise_on_unreadable_files(df: DataFrame, position_column: str) -> DataFrame:
    error_message = concat_ws(
        " ", "reason", lit("in"), "file_path", lit("at"), position_column
    )
    is_valid = assert_true(isnull("reason"), error_message).isNull()
    return df.filter(when(col("reason") == HIDDEN_NAME, False).otherwise(is_valid))


def _decode_landed_files(files: DataFrame) -> DataFrame:
    return files.select(
        col("path").alias("file_path"),
        to_utc_ntz("modificationTime").alias("landed_at"),
        _decompress(col("content")).cast("string").alias("csv_text"),
    )


def _list_skipped_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the hidden and zero-byte files that Spark's readers skip."""
    entries = (entry for folder in folders for entry in Folder(spark, folder).files())
    schema = "path string, encoded_path string, size bigint, modified_millis bigint, is_hidden boolean"
    skipped_files = [
        tuple(entry) for entry in entries if entry.is_hidden or entry.size == 0
    ]
    return (
        spark.createDataFrame(skipped_files, schema)
        if skipped_files
        else create_empty_df(spark, schema)
    )


def _decompress(content: Column) -> Column:
    # Detect gzip, bzip2 and xz by their magic bytes.
    openers = {b"\x1f\x8b": gzip.open, b"BZh": bz2.open, b"\xfd7zXZ\x00": lzma.open}
    max_bytes = MAX_DECOMPRESSED_BYTES

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def decompress_file(compressed: bytes) -> bytes | None:
        opener = next(
            opener for magic, opener in openers.items() if compressed.startswith(magic)
        )
        try:
            with opener(io.BytesIO(compressed)) as stream:
                decompressed = stream.read(max_bytes + 1)
        except (OSError, EOFError, zlib.error, lzma.LZMAError):
            return None
        return decompressed if len(decompressed) <= max_bytes else None

    @arrow_udf("binary")
    def decompress_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                compressed and decompress_file(compressed)
                for compressed in batch.to_pylist()
            ],
            pa.binary(),
        )

    # Only compressed content is sent to the Python UDF.
    compressed = coalesce(
        *(
            when(substring(content, 1, len(magic)) == lit(magic), content)
            for magic in openers
        )
    )
    return coalesce(decompress_batch(compressed), content)
