"""Per-customer metrics maintained from the order stream. Customers do not have to exist in the customer table."""

from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from sectorpulse import schemas
from sectorpulse.functions.numbers import finite_or_null, is_finite
from sectorpulse.functions.orders import is_measurable
from sectorpulse.functions.text import trimmed
from sectorpulse.functions.times import (
    DAY,
    day_partition,
    floor_to_period,
    shift_day_partitions,
    date_range_partition,
    find_overlapping_partitions,
)
from sectorpulse.loading.customers import industry_history
from sectorpulse.operators.joins import KeyFilter, skew_safe_join
from sectorpulse.operators.spans import merge_spans
from sectorpulse.operators.trailing import trailing_totals
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.scratch import materialize, scratch_scope
from sectorpulse.storage.tables import DailyPartitioning, FolderTable
from sectorpulse.streaming.job import PublishedJob, StreamJob, deduplicate_order_stream


class CustomerTotals(StreamJob):
    """Maintains running totals and the latest order per customer. A late order never overwrites a newer one.

    Each batch rewrites the hash buckets of its customers. `buckets` must not change once the table has data.
    """

    name = "customer_totals"
    buckets = 64

    @cached_property
    def totals(self) -> PartitionedTable:
        schema = (
            "customer_id string, order_count bigint, total_amount double, first_ordered_at timestamp_ntz, "
            "last_order_id string, last_ordered_at timestamp_ntz, last_amount double"
        )
        bucket = pmod(xxhash64("customer_id"), lit(self.buckets)).cast("string")
        return PartitionedTable(self.folder, schema, bucket)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_orders = stream.filter(col("customer_id").isNotNull() & is_measurable())
        latest_order = F.max(struct("ordered_at", "order_id", "amount"))
        updated_totals = (
            deduplicate_order_stream(
                valid_orders, ["customer_id", "ordered_at", "amount"], self.remember
            )
            .groupBy("customer_id")
            .agg(
                count("*").alias("order_count"),
                F.sum("amount").alias("total_amount"),
                F.min("ordered_at").alias("first_ordered_at"),
                *(
                    latest_order[name].alias(f"last_{name}")
                    for name in ("order_id", "ordered_at", "amount")
                ),
            )
        )
        return updated_totals.writeStream.outputMode("update").foreachBatch(
            partial(self.totals.upsert, keys=["customer_id"])
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class CustomerSessions(PublishedJob):
    """Sessionizes each customer's orders, using `gap` as the inactivity timeout.

    New orders are merged with the stored sessions they could extend. An arbitrarily late order can therefore merge
    two sessions, which `session_window` only allows within its watermark. Sessions are partitioned by start and end
    date, so a batch reads and writes only the partitions that overlap its days.
    """

    name = "customer_sessions"
    gap = timedelta(minutes=30)

    @cached_property
    def table(self) -> PartitionedTable:
        schema = (
            "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, order_count bigint, "
            "total_amount double"
        )
        return PartitionedTable(
            self.folder, schema, date_range_partition("session_start", "session_end")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_orders = stream.dropna(subset=["customer_id", "ordered_at"])
        return self.pick(
            deduplicate_order_stream(
                valid_orders, ["customer_id", "ordered_at", "amount"], self.remember
            )
        )

    def pick(self, orders: DataFrame) -> DataFrame:
        return orders.dropna(subset=["customer_id", "ordered_at"]).select(
            "customer_id",
            col("ordered_at").alias("session_start"),
            col("ordered_at").alias("session_end"),
            lit(1).alias("order_count"),
            zeroifnull(finite_or_null("amount")).alias("total_amount"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        dates_within_gap = sequence(
            *((col("session_start") + sign * self.gap).cast("date") for sign in (-1, 1))
        )
        days = (
            batch_df.select(explode(dates_within_gap).alias("day"))
            .agg(collect_set(day_partition("day")))
            .first()[0]
        )
        partitions = find_overlapping_partitions(
            self.table.labels(before=batch_id), set(days)
        )
        candidate_sessions, unchanged_sessions = _split_by_customers(
            self.table.read(partitions, before=batch_id), batch_df
        )
        merged_sessions = merge_spans(
            candidate_sessions.unionByName(batch_df),
            key="customer_id",
            start="session_start",
            end="session_end",
            gap=self.gap,
            sums=["order_count", "total_amount"],
        )
        self.table.replace(
            unchanged_sessions.unionByName(merged_sessions), batch_id, partitions
        )


class AmountAlerts(PublishedJob):
    """Flags orders exceeding `factor` times the customer's mean order amount over the preceding `lookback_days`.

    Individual orders are read from the journal only for the days being evaluated and the days on which their lookback
    windows start. The days in between use daily aggregates per customer. If a batch contains orders from earlier days,
    those customers' later orders are re-evaluated, since their history has changed.
    """

    name = "amount_alerts"
    lookback_days = 30
    min_history = 5
    factor = 5
    short_history = 500

    @cached_property
    def journal(self) -> FolderTable:
        schema = "order_id string, customer_id string, enqueued_at timestamp_ntz, amount double"
        return FolderTable(
            self.folder / "journal",
            schema,
            ["order_id"],
            DailyPartitioning("arrival_day", time="enqueued_at"),
        )

    @cached_property
    def daily_sums(self) -> PartitionedTable:
        """Daily aggregates per customer, timestamped at midnight, with the order count in `orders`."""
        schema = "customer_id string, enqueued_at timestamp_ntz, amount double, orders bigint"
        return PartitionedTable(
            self.folder / "daily_sums", schema, day_partition("enqueued_at")
        )

    @cached_property
    def table(self) -> PartitionedTable:
        schema = f"{self.journal.schema}, history_orders bigint, history_avg double"
        return PartitionedTable(
            self.folder / "alerts", schema, day_partition("enqueued_at")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_order_stream(
            self.pick(stream), ["customer_id", "enqueued_at", "amount"], self.remember
        )

    def pick(self, orders: DataFrame) -> DataFrame:
        valid_orders = orders.filter(
            col("customer_id").isNotNull() & is_finite("amount")
        )
        return valid_orders.select("order_id", "customer_id", "enqueued_at", "amount")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = self.take_stock(batch_df, day_partition("enqueued_at"))
        self.journal.append_batch(batch_df, batch_id, batch_days)
        updated_sums = (
            self.daily_sums.read(batch_days, before=batch_id)
            .unionByName(_with_unit_order_count(batch_df))
            .groupBy(
                "customer_id", floor_to_period("enqueued_at", DAY).alias("enqueued_at")
            )
            .agg(F.sum("amount").alias("amount"), F.sum("orders").alias("orders"))
        )
        self.daily_sums.replace(updated_sums, batch_id)

        affected_days = shift_day_partitions(
            batch_days, range(self.lookback_days + 1)
        ).intersection(self.daily_sums.labels())
        _, unchanged_alerts = _split_by_customers(
            self.table.read(affected_days, before=batch_id), batch_df
        )
        with scratch_scope():
            outliers = materialize(
                self._suspects(
                    materialize(self._history(batch_df, affected_days)), affected_days
                )
            )
            join_keys = ["customer_id", "enqueued_at"]
            candidates = skew_safe_join(
                KeyFilter(outliers, join_keys)(self.journal.read_days(affected_days)),
                outliers,
                join_keys,
            )
            alerts = candidates.filter(col("amount") > self.factor * col("history_avg"))
            self.table.replace(
                unchanged_alerts.unionByName(alerts), batch_id, affected_days
            )

    def _history(self, batch_df: DataFrame, days: set[str]) -> DataFrame:
        """Return the order history of the batch's customers for `days` and their lookback windows."""
        boundary_days = shift_day_partitions(days, (-self.lookback_days, 0))
        interior_sums = self.daily_sums.read(
            shift_day_partitions(days, range(-self.lookback_days, 0)) - boundary_days
        )
        return _split_by_customers(
            interior_sums.unionByName(
                _with_unit_order_count(self.journal.read_days(boundary_days))
            ),
            batch_df,
        )[0]

    def _suspects(self, history: DataFrame, days: set[str]) -> DataFrame:
        """Return each customer and timestamp in `days` with an order above the threshold, plus its trailing count and mean."""
        window_args = {
            "key": "customer_id",
            "time": "enqueued_at",
            "length": self.lookback_days * DAY,
        }
        totals = trailing_totals(
            history, "amount", **window_args, count="orders", short=self.short_history
        )
        order_count = col("trailing_count")
        mean = try_divide("trailing_sum", "trailing_count")
        return (
            totals.filter(day_partition("enqueued_at").isin(days))
            .filter(
                (order_count >= self.min_history)
                & (mean > 0)
                & (col("greatest") > self.factor * mean)
            )
            .select(
                "customer_id",
                "enqueued_at",
                order_count.alias("history_orders"),
                mean.alias("history_avg"),
            )
        )


class IndustryHistory(PublishedJob):
    """Maintains an SCD Type 2 history of each customer's industries from the stream of raw customer records.

    Records can arrive out of order, so each customer in the batch has its history rebuilt from all of its records.
    """

    name = "industry_history"

    @cached_property
    def records(self) -> FolderTable:
        return FolderTable(self.folder / "records", schemas.RAW_CUSTOMER, ["record_id"])

    @cached_property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "history", schemas.INDUSTRY_VERSION)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("customer_id", trimmed("customer_id"))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append_batch(batch_df, batch_id)
        records, _ = _split_by_customers(self.records.read(), batch_df)
        _, unchanged_history = _split_by_customers(
            self.table.read(before=batch_id), batch_df
        )
        with scratch_scope():
            self.table.replace(
                unchanged_history.unionByName(industry_history(records)), batch_id
            )


def _with_unit_order_count(orders: DataFrame) -> DataFrame:
    return orders.drop("order_id").withColumn("orders", lit(1))


def _split_by_customers(
    df: DataFrame, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose customer appears in `batch_df` and all remaining rows."""
    customer_ids = batch_df.select("customer_id").distinct()
    matched_df, unmatched_df = (
        skew_safe_join(df, customer_ids, ["customer_id"], how)
        for how in ("left_semi", "left_anti")
    )
    return matched_df, unmatched_df
