"""Maintenance of the curated order table: historical backfill, compaction of streaming output, and archiving."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
)

from sectorpulse.analytics.periods import Periods
from sectorpulse.functions.numbers import finite_or_null, sum_or_zero
from sectorpulse.functions.orders import line_count
from sectorpulse.functions.times import NULL_DAY_PARTITION, day_partition
from sectorpulse.loading.landing import land_order_history
from sectorpulse.operators.dedup import (
    deduplicate_orders,
    deduplicate_orders_low_shuffle,
)
from sectorpulse.schemas import ORDER_FIELDS
from sectorpulse.storage.scratch import scratch_scope
from sectorpulse.storage.warehouse import Warehouse

SMALL_FILE_BYTES = 8 * 1024 * 1024


def backfill_orders(warehouse: Warehouse, lines: DataFrame) -> None:
    """Land history `lines` and insert orders missing from the curated table. Live rows are never overwritten.

    Historical orders bypass the message broker, so they can be identified by a null `enqueued_at`.
    """
    land_order_history(warehouse, lines)
    load_raw_orders(warehouse)


def load_raw_orders(warehouse: Warehouse) -> None:
    """Insert raw zone orders that are not already in the curated table or its archive."""
    warehouse.orders.add_missing(warehouse.raw_orders.read().select(*ORDER_FIELDS))


def compact_orders(
    warehouse: Warehouse,
    days: Sequence[str] | None = None,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> list[str]:
    """Rewrite day partitions that contain duplicate orders or multiple small files, and return the affected days.

    If `days` is given, only those partitions are checked. Do not run this while another job writes to the table.
    """
    orders = warehouse.orders.read()
    if days is not None:
        orders = orders.filter(col("order_day").isin(list(days)))
    duplicates = (
        orders.groupBy("order_day", "order_id").count().filter(col("count") > 1)
    )
    fragmented_partitions = (
        orders.select("order_day", "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy("order_day")
        .agg(count("*").alias("file_count"), avg("file_size").alias("mean_size"))
        .filter((col("file_count") > 1) & (col("mean_size") < small_file_bytes))
    )
    partitions_to_compact = (
        duplicates.select("order_day")
        .union(fragmented_partitions.select("order_day"))
        .distinct()
    )
    days_to_compact = sorted(day for (day,) in partitions_to_compact.collect())
    if days_to_compact:
        warehouse.orders.rewrite(
            deduplicate_orders(orders.filter(col("order_day").isin(days_to_compact))),
            days_to_compact,
        )
    return days_to_compact


def archive_orders(warehouse: Warehouse, as_of: datetime | None = None) -> list[str]:
    """Archive orders dated before the first day of the baseline period, and return the affected day partitions.

    Orders with a null `ordered_at` are dated by `enqueued_at`. `as_of` defaults to the latest arrival time. Orders are
    copied before their partitions are cleared, so an interrupted run can leave some in both tables until the next run.
    Do not run this while another job writes to the table.
    """
    table = warehouse.orders
    cutoff_day = day_partition(
        Periods.of(read_stored_orders(warehouse), as_of).bounds[0]
    )
    is_expired = day_partition(coalesce("ordered_at", "enqueued_at")) < cutoff_day
    expired_orders = table.read().filter(
        ((col("order_day") < cutoff_day) | (col("order_day") == NULL_DAY_PARTITION))
        & is_expired
    )
    days = sorted(
        expired_orders.filter(cutoff_day != NULL_DAY_PARTITION)
        .agg(collect_set("order_day"))
        .first()[0]
    )
    if days:
        # The input is already partitioned by day, so writing it by day needs no shuffle.
        with scratch_scope():
            table.archive.add_missing(
                deduplicate_orders_low_shuffle(expired_orders), days, shuffle=False
            )
        table.rewrite(
            table.read_days({NULL_DAY_PARTITION}.intersection(days)).filter(
                ~is_expired
            ),
            days,
        )
    return days


def read_stored_orders(warehouse: Warehouse) -> DataFrame:
    """Return the union of curated and archived orders, with `stored_in` set to live or archive."""
    live = warehouse.orders.read().withColumn("stored_in", lit("live"))
    archived = warehouse.orders.archived().withColumn("stored_in", lit("archive"))
    return live.unionByName(archived, allowMissingColumns=True)


def compute_partition_stats(warehouse: Warehouse) -> DataFrame:
    """Return row, line and file counts and the sum of finite amounts for each day partition of the curated table."""
    return (
        warehouse.orders.read()
        .select("order_day", "order_lines", "amount", "_metadata.file_path")
        .groupBy("order_day")
        .agg(
            count("*").alias("row_count"),
            sum_or_zero(line_count()).alias("line_count"),
            sum_or_zero(finite_or_null("amount")).alias("total_amount"),
            count_distinct("file_path").alias("file_count"),
        )
    )
