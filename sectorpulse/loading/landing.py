"""Ingest landing files into the raw zone as Parquet, preserving source values and skipping duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from sectorpulse.functions.columns import ColumnOrName
from sectorpulse.functions.text import null_to_empty
from sectorpulse.loading.rejects import (
    filter_accepted,
    clear_raw_if_valid,
    quarantine_rejected_rows,
)
from sectorpulse.operators.dedup import first_per_key
from sectorpulse.schemas import (
    CUSTOMER_FIELDS,
    LINE_POSITION,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    RECORD_POSITION,
)
from sectorpulse.sources.csv_text import read_price_records, read_records
from sectorpulse.sources.order_json import decode_lines
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.tables import FolderTable
from sectorpulse.storage.warehouse import Warehouse

# Ids at or above this value can only have been imported from elsewhere. Incrementing from them could overflow.
_FOREIGN_ID_OFFSET = 2**62


def land_customer_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Append customer records from CSV `files` that are not yet in the raw zone."""
    records = read_records(files, CUSTOMER_FIELDS)
    _land_csv_records(
        records,
        CUSTOMER_FIELDS,
        warehouse.raw_customers,
        warehouse.rejected_customer_files,
    )


def land_product_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Append price list records from CSV `files` that have a valid price and are not yet in the raw zone."""
    _land_csv_records(
        read_price_records(files),
        PRODUCT_FIELDS,
        warehouse.raw_products,
        warehouse.rejected_product_files,
    )


def land_order_history(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load orders from history file `lines` into the raw zone, keeping the first valid line per order."""
    with staged(clear_raw_if_valid(decode_lines(lines), "line_text")) as decoded:
        land_decoded_lines(warehouse, decoded)


def land_decoded_lines(warehouse: Warehouse, decoded: DataFrame) -> None:
    """Like `land_order_history`, but for already decoded lines. `decoded` should be cheap to scan repeatedly."""
    valid_orders = quarantine_rejected_rows(decoded, warehouse.rejected_lines).select(
        *ORDER_FIELDS, *LINE_POSITION
    )
    warehouse.raw_orders.add_missing(
        first_per_key(valid_orders, ["order_id"], LINE_POSITION)
    )


def parse_history_orders(lines: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `order_id` and `columns` for the orders that `land_order_history` would load, without writing them."""
    valid_orders = filter_accepted(decode_lines(lines)).select(
        "order_id", *LINE_POSITION, *columns
    )
    return first_per_key(valid_orders, ["order_id"], LINE_POSITION).drop(*LINE_POSITION)


def land_parsed_records(
    parsed: DataFrame,
    fields: Sequence[str],
    raw_table: FolderTable,
    rejects_table: FolderTable,
) -> None:
    """Quarantine invalid CSV records and append the new valid ones. `parsed` should be cheap to scan repeatedly."""
    existing = raw_table.read()
    existing_keys = existing.select(
        *(null_to_empty(name).alias(name) for name in fields)
    ).distinct()
    max_id = (
        existing.filter(col("record_id") < _FOREIGN_ID_OFFSET)
        .agg(F.max("record_id"))
        .first()[0]
        or 0
    )
    valid_records = quarantine_rejected_rows(parsed, rejects_table).select(
        *fields, *RECORD_POSITION
    )
    new_records = first_per_key(valid_records, fields, RECORD_POSITION).join(
        existing_keys, list(fields), "left_anti"
    )
    # Ids increase with source position, so downstream loads can recover the original record order.
    record_id = monotonically_increasing_id() + (max_id + 1)
    with_ids = new_records.orderBy(*RECORD_POSITION).withColumn("record_id", record_id)
    raw_table.append(with_ids.withColumnRenamed("file_path", "source_file"))


def _land_csv_records(
    records: DataFrame,
    fields: Sequence[str],
    raw_table: FolderTable,
    rejects_table: FolderTable,
) -> None:
    with staged(clear_raw_if_valid(records, "record_text")) as parsed:
        land_parsed_records(parsed, fields, raw_table, rejects_table)
