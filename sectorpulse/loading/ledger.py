"""Land source files and record each file's added, duplicate and rejected record counts in the audit ledger.

Added counts are computed from the raw zone after landing, so the ledger stays consistent with it across interrupted
or repeated runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from sectorpulse.loading.landing import land_decoded_lines, land_parsed_records
from sectorpulse.loading.rejects import (
    clear_raw_if_valid,
    reject_where,
    quarantine_rejected_rows,
)
from sectorpulse.schemas import (
    CUSTOMER_FIELDS,
    LINE_POSITION,
    PRODUCT_FIELDS,
    RECORD_POSITION,
)
from sectorpulse.sources.csv_text import (
    EMPTY_FILE,
    HIDDEN_NAME,
    validate_records,
    select_records_to_load,
)
from sectorpulse.sources.order_json import decode_lines
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.tables import FolderTable
from sectorpulse.storage.warehouse import Warehouse


def land_and_audit_customer_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Land customer files as `land_customer_files` does, and write a ledger entry for each file."""
    raw_table = warehouse.raw_customers
    rejects_table = warehouse.rejected_customer_files
    _land_and_audit_csv(
        warehouse, "customers", files, CUSTOMER_FIELDS, raw_table, rejects_table
    )


def land_and_audit_product_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Land product files as `land_product_files` does, and write a ledger entry for each file."""
    raw_table = warehouse.raw_products
    rejects_table = warehouse.rejected_product_files
    _land_and_audit_csv(
        warehouse, "products", files, PRODUCT_FIELDS, raw_table, rejects_table
    )


def land_and_audit_order_history(warehouse: Warehouse, lines: DataFrame) -> None:
    """Land orders as `land_order_history` does, and write a ledger entry for each file. Blank lines are not counted."""
    is_hidden = isnull("line_text")
    quarantine_rejected_rows(
        reject_where(lines.filter(is_hidden), is_hidden, HIDDEN_NAME),
        warehouse.rejected_lines,
    )
    files = lines.select(
        "file_path", when(is_hidden, HIDDEN_NAME).alias("file_problem")
    ).distinct()
    with staged(clear_raw_if_valid(decode_lines(lines), "line_text")) as decoded:
        land_decoded_lines(warehouse, decoded)
        _write_ledger_entries(
            warehouse,
            "orders",
            files,
            decoded,
            warehouse.raw_orders.read().select(*LINE_POSITION, "order_id"),
        )


def _land_and_audit_csv(
    warehouse: Warehouse,
    dataset: str,
    files: DataFrame,
    fields: Sequence[str],
    raw_table: FolderTable,
    rejects_table: FolderTable,
) -> None:
    with staged(
        clear_raw_if_valid(validate_records(files, fields), "record_text")
    ) as validated:
        land_parsed_records(
            select_records_to_load(validated), fields, raw_table, rejects_table
        )
        landed_keys = (
            raw_table.read()
            .withColumnRenamed("source_file", "file_path")
            .select(*RECORD_POSITION)
        )
        is_header = col("record_no") == 0
        _write_ledger_entries(
            warehouse,
            dataset,
            validated.filter(is_header),
            validated.filter(~is_header),
            landed_keys,
        )


def _write_ledger_entries(
    warehouse: Warehouse,
    dataset: str,
    files: DataFrame,
    records: DataFrame,
    landed_keys: DataFrame,
) -> None:
    """Upsert each file's status and record counts. `landed_keys` identifies the records present in the raw zone."""
    is_rejected = isnotnull("reason")
    is_landed = isnotnull("is_landed")
    count_conditions: dict[str, Column] = {
        "record_count": lit(True),
        "added_count": ~is_rejected & is_landed,
        "duplicate_count": ~is_rejected & ~is_landed,
        "rejected_count": is_rejected,
    }
    counts = (
        records.join(
            landed_keys.distinct().withColumn("is_landed", lit(True)),
            landed_keys.columns,
            "left",
        )
        .groupBy("file_path")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    status = coalesce(
        "file_problem", when(isnull("record_count"), EMPTY_FILE), lit("read")
    )
    entries = files.select("file_path", "file_problem").join(
        counts, "file_path", "left"
    )
    warehouse.ledger.merge(
        entries.select(
            lit(dataset).alias("dataset"),
            "file_path",
            status.alias("status"),
            *count_conditions
        ).fillna(0)
    )
