"""Encode and decode the order JSON used in broker messages and history files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    length,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from sectorpulse import schemas
from sectorpulse.functions.columns import ColumnOrName, with_column_evaluated_once
from sectorpulse.functions.numbers import finite_or_null, parse_decimal, parse_integer
from sectorpulse.functions.orders import has_complete_lines
from sectorpulse.functions.text import is_non_empty, trimmed
from sectorpulse.functions.times import format_iso, parse_iso
from sectorpulse.operators.partitioning import repartition_small_scan

EMPTY_PAYLOAD = "empty_payload"
NOT_UTF8 = "not_utf8"
NOT_AN_OBJECT = "not_one_json_object"
BAD_TIMESTAMP = "bad_timestamp"

# Read values as variants to preserve their JSON type, since validity depends on whether a value was quoted.
_RAW_ORDER_SCHEMA = (
    "array<struct<order_id: variant, customer_id: variant, amount: variant, timestamp: variant, "
    "order_lines: array<struct<product_id: variant, volume: variant, price: variant>>>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENCODED_ORDER_SCHEMA = f"order_id string, customer_id string, order_lines {schemas.ORDER_LINES}, amount double, timestamp string"


def decode_orders(df: DataFrame, json_text: ColumnOrName) -> DataFrame:
    """Parse `json_text` and add the order columns, `timestamp_text`, and a rejection `reason` if invalid.

    Tolerates formatting differences between producers: key order, whitespace, extra keys and quoted numbers.
    Rejects orders with missing or ambiguous values; see `order_rejection_reason`. Supports both batch and
    streaming DataFrames.
    """
    raw_order = col("_written")
    order_lines = transform(
        raw_order["order_lines"],
        lambda line: struct(
            _parse_string(line["product_id"]).alias("product_id"),
            _parse_volume(line["volume"]).alias("volume"),
            _parse_number(line["price"]).alias("price"),
        ),
    )
    order = struct(
        _parse_string(raw_order["order_id"]).alias("order_id"),
        _parse_string(raw_order["customer_id"]).alias("customer_id"),
        order_lines.alias("order_lines"),
        _parse_number(raw_order["amount"]).alias("amount"),
        parse_iso(_parse_string(raw_order["timestamp"])).alias("ordered_at"),
        _parse_string(raw_order["timestamp"]).alias("timestamp_text"),
    )
    return (
        with_column_evaluated_once(df, "_written", _parse_single_object(json_text))
        .select("*", inline(array(order)))
        .withColumn(
            "reason",
            when(raw_order.isNull(), NOT_AN_OBJECT).otherwise(order_rejection_reason()),
        )
        .drop("_written")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Apply `decode_orders` to the binary payloads of broker messages."""
    payload_error = when(payload_size() == 0, EMPTY_PAYLOAD).when(
        payload_text().isNull(), NOT_UTF8
    )
    decoded = decode_orders(repartition_small_scan(messages), payload_text())
    return decoded.withColumn("reason", coalesce(payload_error, "reason"))


def extract_order_id_and_time(messages: DataFrame) -> DataFrame:
    """Extract only order_id and ordered_at. Matches `decode_messages` for valid messages at a fraction of the cost."""
    raw_order = from_json(
        payload_text(), "order_id string, timestamp string", _STRICT_JSON_OPTIONS
    )
    return messages.select(inline(array(raw_order))).select(
        "order_id", parse_iso("timestamp").alias("ordered_at")
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Apply `decode_orders` to history file lines, skipping blank lines."""
    return decode_orders(
        repartition_small_scan(lines).filter(trimmed("line_text") != ""), "line_text"
    )


def order_rejection_reason() -> Column:
    """Return a parsed order's first validation failure, or null if it is valid. The timestamp is checked last."""
    return (
        when(~is_non_empty("order_id"), "bad_order_id")
        .when(~is_non_empty("customer_id"), "bad_customer_id")
        .when(finite_or_null("amount").isNull(), "bad_amount")
        .when(~has_complete_lines(), "bad_order_lines")
        .when(col("ordered_at").isNull(), BAD_TIMESTAMP)
    )


def payload_size() -> Column:
    return coalesce(length("payload"), lit(0)).cast("bigint")


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def payload_object() -> Column:
    """Return the payload as a variant, or null unless it is exactly one JSON object with no duplicate keys."""
    json_text = payload_text()

    def unwrap_object(entries: Column) -> Column:
        checksum_matches = try_variant_get(
            get(entries, 1), "$.amount", "int"
        ) == F.hash(json_text)
        return when(checksum_matches & (size(entries) == 2), get(entries, 0))

    entries = try_parse_json(_wrap_with_checksum(json_text)).try_cast("array<variant>")
    return when(
        trimmed(json_text).startswith("{"),
        get(transform(array(entries), unwrap_object), 0),
    )


def encode_order(time_suffix: str = "") -> Column:
    """Serialize the order columns as single-line JSON. Missing and non-finite values become JSON null."""
    order_lines = transform(
        "order_lines",
        lambda line: line.withField("price", finite_or_null(line["price"])),
    )
    order = struct(
        "order_id",
        "customer_id",
        order_lines.alias("order_lines"),
        finite_or_null("amount").alias("amount"),
        format_iso("ordered_at", time_suffix).alias("timestamp"),
    )
    return to_json(order, {"ignoreNullFields": "false"})


def parse_encoded_orders(df: DataFrame, json_text: ColumnOrName) -> DataFrame:
    """Deserialize `encode_order` output, adding the order columns and `timestamp_text`. Nulls are preserved."""
    return (
        df.select("*", inline(array(from_json(json_text, _ENCODED_ORDER_SCHEMA))))
        .withColumnRenamed("timestamp", "timestamp_text")
        .withColumn("ordered_at", parse_iso("timestamp_text"))
    )


def _wrap_with_checksum(json_text: ColumnOrName) -> Column:
    """Wrap `json_text` in a JSON array, followed by a sentinel element containing its checksum.

    Spark's JSON parsers stop after the first value and ignore trailing content. Wrapping forces them to read it all.
    """
    return concat(
        lit("["),
        json_text,
        lit(',{"amount":'),
        F.hash(json_text).cast("string"),
        lit("}]"),
    )


def _parse_single_object(json_text: ColumnOrName) -> Column:
    """Parse `json_text`, returning null unless it is exactly one JSON object."""
    checksum = F.hash(json_text)
    wrapped_json = _wrap_with_checksum(json_text)

    def unwrap_object(entries: Column) -> Column:
        is_single_object = (size(entries) == 2) & (
            get(entries, 1)["amount"].try_cast("int") == checksum
        )
        return when(is_single_object, get(entries, 0))

    return get(
        transform(
            array(from_json(wrapped_json, _RAW_ORDER_SCHEMA, _STRICT_JSON_OPTIONS)),
            unwrap_object,
        ),
        0,
    )


def _parse_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse_number(value: Column) -> Column:
    return _coerce_numeric(
        value, parse_decimal(value.try_cast("string")), value.try_cast("double")
    )


def _parse_volume(value: Column) -> Column:
    """Parse a volume as an integer. Fractional values are truncated if unquoted and invalid if quoted."""
    return _coerce_numeric(
        value, parse_integer(value.try_cast("string")), value.try_cast("int")
    )


def _coerce_numeric(value: Column, if_quoted: Column, if_unquoted: Column) -> Column:
    variant_type = schema_of_variant(value)
    return when(variant_type == "STRING", if_quoted).when(
        variant_type != "BOOLEAN", if_unquoted
    )
