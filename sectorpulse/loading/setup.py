"""Create and profile the customer and order tables used for analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull, lit

from sectorpulse.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from sectorpulse.storage.warehouse import Warehouse


def set_up_tables(
    warehouse: Warehouse,
    customers: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> None:
    """Create cleansed.customer and curated.live_orders if absent, and take over the given rows once."""
    for table, seed_df in (
        (warehouse.customers, customers),
        (warehouse.orders, orders),
    ):
        table.create()
        if seed_df is not None:
            table.take_over(seed_df)


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return row and null counts for each business column of the customer and order tables."""
    customer_stats = _count_nulls(
        "cleansed.customer", warehouse.customers.read(), CUSTOMER_FIELDS
    )
    order_stats = _count_nulls(
        "curated.live_orders", warehouse.orders.read(), (*ORDER_FIELDS, "enqueued_at")
    )
    return customer_stats.unionByName(order_stats)


def _count_nulls(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.agg(
            count("*").alias("row_count"),
            *(count_if(isnull(name)).alias(name) for name in columns)
        )
        .unpivot("row_count", list(columns), "column_name", "null_count")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
        )
    )
