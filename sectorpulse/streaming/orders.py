"""Streaming jobs that deduplicate orders and join them to customers."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    current_timestamp,
    explode,
    explode_outer,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from sectorpulse import schemas
from sectorpulse.functions.numbers import finite_or_null
from sectorpulse.functions.text import (
    distinct_industries,
    is_non_empty,
    concat_industries,
    trimmed,
)
from sectorpulse.functions.times import day_partition, micros_between
from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.tables import FolderTable
from sectorpulse.streaming.job import (
    MicroBatchJob,
    PublishedJob,
    StreamJob,
    deduplicate_order_stream,
)


class DistinctOrders(StreamJob):
    """Deduplicates the order stream and appends each order to a table exactly once, with all its columns."""

    name = "distinct_orders"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        orders = deduplicate_order_stream(
            stream,
            [name for name in stream.columns if name != "order_id"],
            self.remember,
        )
        return orders.writeStream.format("parquet").option("path", self.folder.path)

    def read(self) -> DataFrame:
        return FolderTable(self.folder, schemas.LIVE_ORDER, ["order_id"]).read()


class EnrichedOrders(MicroBatchJob):
    """Appends orders from known customers to a table, enriched with the company name and sorted industries."""

    name = "enriched_orders"

    @cached_property
    def table(self) -> FolderTable:
        schema = (
            "order_id string, customer_id string, ordered_at timestamp_ntz, amount double, "
            "company_name string, industries string"
        )
        return FolderTable(self.folder, schema, ["order_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_order_stream(
            stream, ["customer_id", "ordered_at", "amount"], self.remember
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        industries = concat_industries(
            sort_array(distinct_industries("specialized_industries"))
        )
        customers = self.customers().select(
            "customer_id", "company_name", industries.alias("industries")
        )
        enriched = batch.withColumn("amount", finite_or_null("amount")).join(
            customers, "customer_id"
        )
        self.table.append_batch(enriched, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def union_orders_and_customer_records(
    orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Union the order and raw customer streams into the input for `PendingOrders`."""
    record = struct(*schemas.RAW_POSITION).alias("record")
    records = raw_customers.select(trimmed("customer_id").alias("customer_id"), record)
    return orders.select("customer_id", "order_id", "enqueued_at").unionByName(
        records, allowMissingColumns=True
    )


class PendingOrders(PublishedJob):
    """Buffers orders from unknown customers and matches them if a raw customer record arrives within `patience`.

    Only a customer's earliest record can be an order's first match, so the state holds just that record and the
    arrival days of the customer's orders. A batch touches the day partitions of its own orders, plus those of any
    customer whose earliest record it contains. A stream-stream join would pair every order with every record.
    """

    name = "waiting_orders"
    patience = timedelta(days=7)

    @cached_property
    def table(self) -> PartitionedTable:
        schema = "order_id string, customer_id string, enqueued_at timestamp_ntz, record_id bigint, wait_micros bigint"
        return PartitionedTable(self.folder, schema, day_partition("enqueued_at"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit one row per order in the batch, plus one state row with a null `order` per customer in the batch."""
        is_order = col("record").isNull()
        batch_time = current_timestamp()
        grouping_keys = when(
            is_order, array(lit(None), struct("order_id", "enqueued_at"))
        )
        arrival_day = when(
            is_order & col("order").isNull(), day_partition("enqueued_at")
        )
        return (
            stream.filter(is_non_empty("customer_id"))
            .withColumn("record", col("record").withField("batch_time", batch_time))
            .withColumn("order", explode_outer(grouping_keys))
            .groupBy("customer_id", "order")
            .agg(
                F.min("record").alias("record"), collect_set(arrival_day).alias("days")
            )
            .withColumn(
                "days", when(col("record.batch_time") == batch_time, col("days"))
            )
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        customer_state = batch.filter(col("order").isNull()).drop("order")
        orders = batch.dropna(subset="order").select("customer_id", "order.*")
        with staged(
            skew_safe_join(orders, self.customers(), ["customer_id"], "left_anti")
        ) as unmatched:
            affected_days = unmatched.select(day_partition("enqueued_at")).union(
                customer_state.select(explode("days"))
            )
            existing = self.table.read(
                [day for (day,) in affected_days.distinct().collect()], before=batch_id
            )
            pending = existing.unionByName(
                unmatched.join(existing, "order_id", "left_anti"),
                allowMissingColumns=True,
            )

            # The earliest record can only be replaced by an even earlier one, so a match is never retracted.
            within_timeout = (
                col("record.landed_at") <= col("enqueued_at") + self.patience
            )
            wait_micros = greatest(
                micros_between("enqueued_at", "record.landed_at"), lit(0)
            )
            match_columns = {
                "record_id": col("record.record_id"),
                "wait_micros": wait_micros,
            }
            updated = skew_safe_join(
                pending, customer_state, ["customer_id"], "left"
            ).withColumns(
                {
                    name: when(within_timeout, value).otherwise(col(name))
                    for name, value in match_columns.items()
                }
            )
            self.table.replace(updated, batch_id)
