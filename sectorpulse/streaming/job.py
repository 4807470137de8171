"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sectorpulse.session import PARTITION_SETTINGS, STREAM_SETTINGS, default_settings
from sectorpulse.storage.files import Folder, OwnFolder
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.warehouse import Warehouse


class EventTimeClock:
    """Tracks the maximum `enqueued_at` a job has seen. Unlike a watermark, it never causes late rows to be dropped.

    The value is stored as the name of an empty directory, so reading or updating it does not trigger a Spark job.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own: OwnFolder | None = None

    def now(self) -> datetime | None:
        timestamps = (
            name.removeprefix("at-")
            for name in self._folder.names()
            if name.startswith("at-")
        )
        return max(
            (datetime.fromisoformat(ts.replace("_", ":")) for ts in timestamps),
            default=None,
        )

    def as_sql(self) -> str:
        now = self.now()
        return f"TIMESTAMP_NTZ '{now}'" if now else "CAST(NULL AS TIMESTAMP_NTZ)"

    def advance(self, event_time: datetime | None) -> None:
        now = self.now()
        if event_time is not None and (now is None or event_time > now):
            old_marker, self._own = self._own, self._folder.new_child(
                f"at-{event_time.isoformat().replace(':', '_')}"
            )
            if old_marker:
                old_marker.remove()


class StreamJob(ABC):
    """A streaming query whose checkpoint and result table locations in the warehouse are derived from `name`.

    `customers` reads the customer table and defaults to the warehouse's. It is called for every batch, so a running
    job sees newly loaded customers. `remember` is the state TTL for order ids; see `deduplicate_order_stream`.
    """

    name: str

    def __init__(
        self,
        warehouse: Warehouse,
        *,
        customers: Callable[[], DataFrame] | None = None,
        remember: timedelta | None = None,
    ):
        self.warehouse = warehouse
        self.customers = customers or (lambda: warehouse.customers.read())
        self.remember = remember
        self.folder = warehouse.curated / self.name
        self.checkpoint = warehouse.checkpoints / self.name
        self.clock = EventTimeClock(warehouse.checkpoints / f"{self.name}_clock")

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result table. Safe to call while the job is running."""

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval `every`, or with an available-now trigger if None."""
        writer = self.writer(stream).option("checkpointLocation", self.checkpoint.path)
        with default_settings(stream.sparkSession, STREAM_SETTINGS):
            return with_processing_time_trigger(writer, every).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result table."""
        self.start(stream).awaitTermination()
        return self.read()


class MicroBatchJob(StreamJob):
    """A job that writes each micro-batch to its target tables using `foreachBatch`.

    The batch is first staged in shared scratch space, so its source and state are evaluated exactly once and `apply`
    benefits from adaptive query execution and its skew handling, which stateful streams otherwise lack.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `apply`."""
        return stream

    def parse(self, batch: DataFrame) -> DataFrame:
        """Transform the batch before it is staged for `apply`. Use for expensive work that should run only once."""
        return batch

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's results. Must be idempotent, because the last batch can be replayed after a restart."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with staged(self.parse(batch), self.warehouse.spark) as staged_batch:
                self.apply(staged_batch, batch_id)

        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    def take_stock(self, batch: DataFrame, partition_expr: Column) -> set[str]:
        """Advance the clock to the batch's latest `enqueued_at` and return its distinct `partition_expr` values."""
        max_enqueued_at, partitions = batch.agg(
            F.max("enqueued_at"), collect_set(partition_expr)
        ).first()
        self.clock.advance(max_enqueued_at)
        return set(partitions)


class PublishedJob(MicroBatchJob):
    """A job whose result is queryable as `curated.<name>`. The catalog entry is updated after each completed batch."""

    @property
    @abstractmethod
    def table(self) -> PartitionedTable:
        """The table that stores the result."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's results. Must be idempotent, like `apply`."""

    def pick(self, orders: DataFrame) -> DataFrame:
        """Transform already deduplicated `orders` to match the output of `prepare`."""
        return orders

    def result_sql(self) -> str:
        return self.table.as_sql()

    def publish(self) -> None:
        """Register the current result in the catalog. A new session needs no other setup to query it."""
        self.warehouse.publish(self.name, self.result_sql())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.update(batch, batch_id)
        self.publish()

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        if self.warehouse.checkpoints.is_marked(_shared_marker(self)):
            raise ValueError(
                f"{self.name} shares its stream with other live tables here. Resume them together."
            )
        self.publish()
        return super().start(stream, every)

    def read(self) -> DataFrame:
        with default_settings(self.warehouse.spark, PARTITION_SETTINGS):
            return self.warehouse.spark.sql(self.result_sql())


class SharedOrderStream(MicroBatchJob):
    """Fans one stream out to several `jobs`, so each order is read, shuffled, stored in state and staged only once.

    The jobs process each batch concurrently. If one fails, the batch is replayed for all of them. They share a
    checkpoint, so they cannot be resumed individually.
    """

    name = "shared_orders"

    def __init__(self, warehouse: Warehouse, jobs: Sequence[PublishedJob]):
        state_ttls = [job.remember for job in jobs]
        super().__init__(
            warehouse, remember=None if None in state_ttls else max(state_ttls)
        )
        self.jobs = jobs

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        for job in self.jobs:
            self.warehouse.checkpoints.mark(_shared_marker(job))
            job.publish()
        return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_order_stream(
            stream,
            ["customer_id", "ordered_at", "amount", "enqueued_at"],
            self.remember,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with ThreadPoolExecutor(len(self.jobs)) as pool:
            # The threads inherit the stream's job group, so that stopping the stream cancels their work too.
            futures = [
                pool.submit(
                    inheritable_thread_target(self.warehouse.spark)(job.apply),
                    job.pick(batch),
                    batch_id,
                )
                for job in self.jobs
            ]
        for future in futures:
            future.result()

    def read(self) -> DataFrame:
        raise TypeError("A shared stream has no result table. Read those of its jobs.")


def _shared_marker(job: StreamJob) -> str:
    return f"{job.name}_is_shared"


def with_processing_time_trigger(
    writer: DataStreamWriter, every: timedelta | None
) -> DataStreamWriter:
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every.total_seconds()} seconds")


def deduplicate_order_stream(
    stream: DataFrame, columns: Sequence[str], remember: timedelta | None = None
) -> DataFrame:
    """Deduplicate `stream` by order_id, returning order_id and `columns` from the first occurrence.

    Ids stay in the state store indefinitely, or for `remember` after they are first seen. The TTL is measured in
    processing time, so late orders are never dropped; at worst, a very late duplicate is emitted again.
    """
    projected = stream.select("order_id", *columns)
    if remember is None:
        return projected.dropDuplicates(["order_id"])
    timestamped = projected.withColumn("_seen_at", current_timestamp())
    watermarked = timestamped.withWatermark(
        "_seen_at", f"{remember.total_seconds()} seconds"
    )
    return watermarked.dropDuplicatesWithinWatermark(["order_id"]).drop("_seen_at")
