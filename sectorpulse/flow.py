"""End-to-end pipeline from landing files and order messages to the industry ranking."""

from datetime import datetime

from pyspark.sql import DataFrame

from sectorpulse.analytics.change import top_industries
from sectorpulse.loading.customers import load_new_customers
from sectorpulse.loading.landing import land_customer_files
from sectorpulse.loading.setup import set_up_tables
from sectorpulse.storage.warehouse import Warehouse
from sectorpulse.streaming.ingest import LiveOrders


def run_pipeline(
    warehouse: Warehouse,
    customer_files: DataFrame,
    messages: DataFrame,
    initial_customers: DataFrame | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run every stage in order, then rank industries from the resulting order and customer tables.

    `messages` is a streaming DataFrame. Each stage resumes where it left off, so an interrupted run is safe to rerun.
    `as_of` defaults to the arrival time of the latest message, valid or not.
    """
    set_up_tables(warehouse, customers=initial_customers)
    land_customer_files(warehouse, customer_files)
    load_new_customers(warehouse, warehouse.raw_customers.read())
    loader = LiveOrders(warehouse)
    orders = loader.catch_up(messages)
    return top_industries(
        orders, warehouse.customers.read(), as_of or loader.clock.now()
    )
