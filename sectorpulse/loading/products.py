"""Load raw price list records into the product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from sectorpulse.functions.numbers import parse_decimal
from sectorpulse.functions.text import is_non_empty
from sectorpulse.loading.rejects import (
    filter_accepted,
    reject_where,
    quarantine_rejected_rows,
)
from sectorpulse.operators.dedup import last_per_key
from sectorpulse.operators.ordered import build_version_history
from sectorpulse.schemas import PRODUCT_FIELDS, RAW_POSITION
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.warehouse import Warehouse


def get_valid_prices(raw_products: DataFrame) -> DataFrame:
    """Return records with a product ID and a valid price, parsed as a number. Zero and negative prices are allowed."""
    return filter_accepted(_validate_products(raw_products)).withColumn(
        "price", parse_decimal("price")
    )


def upsert_products(warehouse: Warehouse, raw_products: DataFrame) -> None:
    """Upsert each product's name and price from its latest valid raw record, and quarantine invalid records."""
    quarantine_rejected_rows(
        _validate_products(raw_products), warehouse.rejected_products
    )
    latest = last_per_key(
        get_valid_prices(raw_products).drop("source_file"), ["product_id"], RAW_POSITION
    )
    warehouse.products.merge(latest.select(*PRODUCT_FIELDS))


def detect_product_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each product in `after` with its old price and an `outcome` of inserted, updated or unchanged."""
    attributes = struct("product_name", "price")
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == attributes, "unchanged")
        .otherwise("updated")
    )
    return after.join(
        before.select("product_id", attributes.alias("old")), "product_id", "left"
    ).select(
        *PRODUCT_FIELDS, col("old.price").alias("old_price"), outcome.alias("outcome")
    )


def rebuild_price_history(warehouse: Warehouse, raw_products: DataFrame) -> DataFrame:
    """Rebuild and return the list price history (SCD Type 2), with one row per product and validity period."""
    schema = "product_id string, version_no int, price double, valid_from timestamp_ntz, valid_to timestamp_ntz"
    table = PartitionedTable(warehouse.cleansed / "product_price_history", schema)
    prices = get_valid_prices(raw_products)
    table.replace(
        build_version_history(
            prices, "price", key="product_id", since="landed_at", tie_break="record_id"
        )
    )
    return table.read()


def _validate_products(raw_products: DataFrame) -> DataFrame:
    id_validated = reject_where(
        raw_products, ~is_non_empty("product_id"), "no_product_id"
    )
    return reject_where(id_validated, parse_decimal("price").isNull(), "bad_price")
