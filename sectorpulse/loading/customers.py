"""Load raw customer records into the cleansed customer table and its history table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sort_array, struct, when

from sectorpulse.functions.text import (
    is_non_empty,
    concat_industries,
    null_to_empty,
    split_industries,
    trimmed,
)
from sectorpulse.loading.rejects import (
    filter_accepted,
    reject_where,
    quarantine_rejected_rows,
)
from sectorpulse.operators.dedup import first_per_key, last_per_key
from sectorpulse.operators.ordered import build_version_history
from sectorpulse.schemas import CUSTOMER_FIELDS, INDUSTRY_VERSION, RAW_POSITION
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.warehouse import Warehouse


def validate_ids(records: DataFrame) -> DataFrame:
    """Reject records whose `customer_id` is null or empty after trimming."""
    return reject_where(
        records, ~is_non_empty(trimmed("customer_id")), "no_customer_id"
    )


def cleanse(records: DataFrame) -> DataFrame:
    """Trim the id and name, and split industries into an array of distinct, non-empty values. Case is preserved."""
    return records.withColumns(
        {
            "customer_id": trimmed("customer_id"),
            "company_name": trimmed(null_to_empty("company_name")),
            "specialized_industries": split_industries("specialized_industries"),
        }
    )


def load_new_customers(warehouse: Warehouse, raw: DataFrame) -> None:
    """Insert the earliest raw record of each customer missing from cleansed.customer. Existing rows are unchanged."""
    earliest = first_per_key(
        _validate_and_cleanse(warehouse, raw), ["customer_id"], RAW_POSITION
    )
    warehouse.customers.add_missing(earliest.select(*CUSTOMER_FIELDS))


def upsert_customers(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert each customer with the name and industries from its latest raw record."""
    latest = last_per_key(
        _validate_and_cleanse(warehouse, raw), ["customer_id"], RAW_POSITION
    )
    warehouse.customers.merge(latest.select(*CUSTOMER_FIELDS))


def upsert_customers_if_newer(warehouse: Warehouse, raw: DataFrame) -> None:
    """Like `upsert_customers`, but for out-of-order records: only a newer record overwrites an existing row."""
    table = warehouse.customers
    latest = last_per_key(
        _validate_and_cleanse(warehouse, raw), ["customer_id"], RAW_POSITION
    )
    stored_positions = (
        table.read()
        .dropna(subset="record_id")
        .select("customer_id", struct(*RAW_POSITION).alias("held"))
    )
    is_newer = col("held").isNull() | (struct(*RAW_POSITION) > col("held"))
    with staged(
        latest.join(stored_positions, "customer_id", "left")
        .filter(is_newer)
        .drop("held")
    ) as updates:
        if not updates.isEmpty():
            table.upsert(updates)


def detect_customer_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each customer in `after` with an `outcome` of inserted, updated or unchanged relative to `before`."""
    industries = concat_industries("specialized_industries").alias("industries")
    previous = before.select(
        "customer_id", struct("company_name", industries).alias("old")
    )
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct("company_name", "industries"), "unchanged")
        .otherwise("updated")
    )
    current = after.select("customer_id", "company_name", industries)
    return current.join(previous, "customer_id", "left").select(
        *current.columns, outcome.alias("outcome")
    )


def industry_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's industries. The current version has a null `valid_to`.

    Reverting to an earlier set of industries starts a new version. Reordering or repeating industries does not.
    """
    industries = concat_industries(sort_array("specialized_industries"))
    records = cleanse(filter_accepted(validate_ids(raw))).withColumn(
        "industries", industries
    )
    return build_version_history(
        records,
        "industries",
        key="customer_id",
        since="landed_at",
        tie_break="record_id",
    )


def rebuild_industry_history(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the cleansed history table with the result of `industry_history` and return its contents."""
    table = PartitionedTable(
        warehouse.cleansed / "customer_industry_history", INDUSTRY_VERSION
    )
    table.replace(industry_history(raw))
    return table.read()


def _validate_and_cleanse(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    return cleanse(
        quarantine_rejected_rows(validate_ids(raw), warehouse.rejected_customers)
    ).select(*CUSTOMER_FIELDS, *RAW_POSITION)
