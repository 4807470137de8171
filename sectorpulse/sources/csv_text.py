"""Parse records from CSV file contents, using each file's own header.

Spark's CSV source applies one column order to all files, cannot distinguish missing fields from empty ones, and
parses a multiline file in a single task. Here the task that reads a file only splits it into records, which are
then repartitioned across the cluster and parsed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    substring,
    transform,
    when,
)

from sectorpulse.functions.columns import ColumnOrName, with_column_evaluated_once
from sectorpulse.functions.numbers import parse_decimal
from sectorpulse.operators.partitioning import repartition_by_hash
from sectorpulse.schemas import PRODUCT_FIELDS, RECORD_POSITION

HIDDEN_NAME = "hidden_name"
EMPTY_FILE = "empty"
NOT_UTF8 = "not_utf8"
BAD_HEADER = "bad_header"
SHORT_RECORD = "short_record"
BAD_PRICE = "bad_price"

# Possessive quantifiers keep matching linear in time and avoid stack growth, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def split_records(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Split `files` into one row per non-empty record. The header is `record_no` 0, emitted even for an empty file.

    Columns: file_path, landed_at, record_no, record_text, fields, header (the field names), and
    file_problem, which is null if the text is valid UTF-8 and its header contains all `required_columns`.
    """
    files_with_header = files.withColumn(
        "header", _split_fields(regexp_extract("csv_text", _RECORD_PATTERN, 1))
    )
    missing_columns = array_except(array(*map(lit, required_columns)), "header")
    file_problem = (
        when(isnull("csv_text"), HIDDEN_NAME)
        .when(col("csv_text") == "", EMPTY_FILE)
        .when(~is_valid_utf8("csv_text"), NOT_UTF8)
        .when(size(missing_columns) > 0, BAD_HEADER)
    )
    record_texts = array_remove(
        regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1), ""
    )
    records = (
        files_with_header.withColumn("file_problem", file_problem)
        .select("*", posexplode_outer(record_texts).alias("record_no", "record_text"))
        .withColumn("record_no", coalesce("record_no", lit(0)).cast("bigint"))
        .drop("csv_text")
    )
    return with_column_evaluated_once(
        repartition_by_hash(records, "file_path", "record_no"),
        "fields",
        _split_fields("record_text"),
    )


def validate_records(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return every header and record with the raw values of `required_columns` and a rejection `reason` if invalid.

    Other columns and extra fields are ignored. For duplicate column names, the last occurrence is used. If `price` is
    required, it must be a finite decimal number.
    """
    column_indexes = {
        name: size("header") - array_position(reverse("header"), name)
        for name in required_columns
    }
    values = [
        get("fields", index.cast("int")).alias(name)
        for name, index in column_indexes.items()
    ]
    has_missing_fields = size("fields") <= array_max(array(*column_indexes.values()))
    reason = coalesce("file_problem", when(has_missing_fields, SHORT_RECORD)).alias(
        "reason"
    )
    records = split_records(files, required_columns).select(
        *RECORD_POSITION, "record_text", *values, "file_problem", reason
    )
    if "price" not in required_columns:
        return records
    return records.withColumn(
        "reason", coalesce("reason", when(parse_decimal("price").isNull(), BAD_PRICE))
    )


def select_records_to_load(validated_records: DataFrame) -> DataFrame:
    """Filter `validate_records` output to the data rows of valid files and the `record_no` 0 row of each invalid file."""
    return validated_records.filter(
        col("file_problem").isNull() == (col("record_no") > 0)
    ).drop("file_problem")


def read_records(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Parse and validate `files`, then filter the result with `select_records_to_load`."""
    return select_records_to_load(validate_records(files, required_columns))


def read_price_records(files: DataFrame) -> DataFrame:
    """Parse price lists with `read_records`, requiring the product columns."""
    return read_records(files, PRODUCT_FIELDS)


def _split_fields(record: ColumnOrName) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
