"""Streaming ingestion of order messages and customer files into the warehouse."""

from abc import abstractmethod
from datetime import timedelta
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode,
    lit,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sectorpulse.functions.times import day_partition
from sectorpulse.loading.customers import validate_ids, cleanse
from sectorpulse.loading.orders import compact_orders
from sectorpulse.loading.rejects import (
    filter_accepted,
    clear_raw_if_valid,
    rejected,
    quarantine_rejected_rows,
)
from sectorpulse.operators.dedup import first_per_key
from sectorpulse.operators.joins import KeyFilter, skew_safe_join
from sectorpulse.schemas import (
    CUSTOMER_FIELDS,
    MESSAGE_POSITION,
    ORDER_FIELDS,
    RECORD_POSITION,
)
from sectorpulse.sources.csv_text import read_records
from sectorpulse.sources.file_stream import create_file_stream_reader
from sectorpulse.sources.order_json import decode_messages, extract_order_id_and_time
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.tables import ArchivingTable, CatalogTable, FolderTable
from sectorpulse.streaming.job import MicroBatchJob


def order_stream(messages: DataFrame) -> DataFrame:
    """Decode a message stream and return the valid orders in the schema the live metrics jobs expect."""
    return filter_accepted(decode_messages(messages)).select(
        *ORDER_FIELDS, "enqueued_at"
    )


class StreamLoader(MicroBatchJob):
    """Loads a stream into a catalog table, keeping the earliest row per key by `position`.

    If a lagging source delivers an earlier row out of order, that batch upserts it over the existing row.
    """

    position: tuple[str, ...]

    @property
    @abstractmethod
    def table(self) -> CatalogTable:
        """The target table. Rows with a null position were loaded by other jobs and are never overwritten."""

    def load(self, valid_rows: DataFrame, days: list[str] | None = None) -> None:
        """Deduplicate and write a batch, checking for existing keys in the `days` partitions, or in all if None."""
        keys = self.table.keys
        deduplicated = first_per_key(valid_rows, keys, self.position)
        if days == []:
            self.table.append(deduplicated)
            return
        with staged(
            self._known_keys(valid_rows, self.table.taken(days))
        ) as existing_keys:
            self.table.append(deduplicated.join(existing_keys, keys, "left_anti"))
            if not (keys_to_update := existing_keys.filter("is_earlier")).isEmpty():
                self.table.upsert(
                    deduplicated.join(keys_to_update, keys, "left_semi"), days
                )

    def read(self) -> DataFrame:
        return self.table.read()

    def _known_keys(self, source: DataFrame, target: DataFrame) -> DataFrame:
        """Return the keys present in both inputs, with `is_earlier` set if a source row precedes the target row."""
        keys = self.table.keys
        position = struct(*self.position)
        incoming = source.groupBy(*keys).agg(F.min(position).alias("offered"))
        existing = KeyFilter(source, keys)(target).select(*keys, position.alias("held"))
        is_earlier = col("held")[self.position[-1]].isNotNull() & (
            col("offered") < col("held")
        )
        return (
            skew_safe_join(incoming, existing, keys)
            .select(*keys, is_earlier.alias("is_earlier"))
            .distinct()
        )


class LiveOrders(StreamLoader):
    """Decodes order messages into curated.live_orders, each order from its first valid message.

    Invalid messages go to the quarantine. The stream's state knows every order id and the dates that it came with, so
    a batch reads the table only if it repeats an id, and then only those days. What other jobs have loaded in the
    meantime enters the state when the stream starts. Every `compact_every` batches, the days written are compacted.
    """

    name = "live_orders"
    position = MESSAGE_POSITION
    compact_every = 100

    @property
    def table(self) -> ArchivingTable:
        return self.warehouse.orders

    @cached_property
    def announced(self) -> FolderTable:
        """Orders loaded outside this stream, read as a second source to seed the deduplication state."""
        schema = "order_id string, ordered_at timestamp_ntz"
        return FolderTable(self.checkpoint / "announced", schema, ["order_id"])

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        planned_batch_ids = [
            int(name)
            for name in (self.checkpoint / "offsets").names()
            if name.isdecimal()
        ]
        self._last_planned, self._written_days = (
            max(planned_batch_ids, default=-1),
            set(),
        )
        self._announce_stored_orders(is_first_start=not planned_batch_ids)
        return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the messages with a `repeat_days` row for each id already seen in an earlier batch or another job."""
        seed = create_file_stream_reader(
            stream.sparkSession,
            self.announced.schema,
            maxFilesPerTrigger=str(2**31 - 1),
        )
        seed = seed.parquet(self.announced.folder.path).withColumn(
            "batch_time", timestamp_micros(lit(0))
        )
        occurrences = (
            extract_order_id_and_time(stream)
            .dropna()
            .withColumn("batch_time", current_timestamp())
            .union(seed)
        )
        is_duplicate = F.min("batch_time") < F.max("batch_time")
        duplicate_days = when(
            is_duplicate, collect_set(day_partition("ordered_at"))
        ).alias("repeat_days")
        duplicates = (
            occurrences.groupBy("order_id")
            .agg(duplicate_days)
            .select("repeat_days")
            .dropna()
        )
        return stream.unionByName(duplicates, allowMissingColumns=True)

    def parse(self, batch: DataFrame) -> DataFrame:
        return clear_raw_if_valid(decode_messages(batch), "payload")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        messages = batch.filter(col("repeat_days").isNull())
        self._written_days |= self.take_stock(messages, day_partition("ordered_at"))
        valid_rows = quarantine_rejected_rows(
            messages, self.warehouse.quarantine
        ).select(*ORDER_FIELDS, *self.position)
        if batch_id <= self._last_planned:
            # Replayed batch: the state lacks the previous attempt's writes and any later loads, so check all partitions.
            self.load(valid_rows)
        else:
            self.load(
                valid_rows,
                batch.select(explode("repeat_days").alias("day"))
                .agg(collect_set("day"))
                .first()[0],
            )
        if (batch_id + 1) % self.compact_every == 0:
            compact_orders(self.warehouse, sorted(self._written_days))
            self._written_days.clear()

    def _announce_stored_orders(self, is_first_start: bool) -> None:
        """Append orders loaded outside this stream to the seed table.

        Each table and archive file is scanned once. Parquet statistics let the scan skip rows written by this stream.
        """
        spark = self.warehouse.spark
        file_log = FolderTable(
            self.checkpoint / "announced_files", "path string", ["path"]
        )
        self.announced.folder.make()
        files = set(self.table.taken().inputFiles())
        if files and (
            new_files := files.difference(path for (path,) in file_log.read().collect())
        ):
            orders = spark.read.schema(self.table.schema).parquet(
                *map(unquote, new_files)
            )
            orders = (
                orders if is_first_start else orders.filter(col("offset_no").isNull())
            )
            if not orders.isEmpty():
                self.announced.append(orders)
            file_log.append(
                spark.createDataFrame(pa.table({"path": sorted(new_files)}))
            )


class NewCustomerLoader(StreamLoader):
    """Loads new customers from incoming CSV files into cleansed.customer, keeping the first record per customer."""

    name = "new_customers"
    position = RECORD_POSITION

    @property
    def table(self) -> CatalogTable:
        return self.warehouse.customers

    def parse(self, batch: DataFrame) -> DataFrame:
        return clear_raw_if_valid(
            validate_ids(read_records(batch, CUSTOMER_FIELDS)), "record_text"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_rows = quarantine_rejected_rows(
            batch, self.warehouse.rejected_customer_files
        )
        self.load(cleanse(valid_rows).select(*CUSTOMER_FIELDS, *self.position))


class Quarantine(MicroBatchJob):
    """Quarantines undecodable messages with their position, payload and rejection reason. Does not load orders."""

    name = "quarantine"

    def parse(self, batch: DataFrame) -> DataFrame:
        return rejected(decode_messages(batch)).select(*batch.columns, "reason")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        quarantine_rejected_rows(batch, self.warehouse.quarantine)

    def read(self) -> DataFrame:
        return self.warehouse.quarantine.read()
