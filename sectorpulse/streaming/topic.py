"""Monitoring jobs for the order topic that do not depend on the payload schema."""

from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from sectorpulse.functions.numbers import sum_or_zero
from sectorpulse.functions.times import (
    MINUTE,
    SECOND,
    day_partition,
    floor_to_period,
    period_index,
    date_range_partition,
    find_overlapping_partitions,
)
from sectorpulse.operators.spans import merge_spans
from sectorpulse.quality.feed import TARGET_PER_MINUTE
from sectorpulse.sources.order_json import payload_size, payload_text
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.tables import FolderTable
from sectorpulse.streaming.job import PublishedJob, StreamJob

_OPEN_ENDED = "open"
CAPACITY_BYTES_PER_SECOND = 1_000_000


def describe_messages(messages: DataFrame) -> DataFrame:
    """Return each message's position, size, text and status: received, empty, or error for invalid UTF-8."""
    status = (
        when(payload_size() == 0, "empty")
        .when(payload_text().isNull(), "error")
        .otherwise("received")
    )
    return messages.select(
        "partition_id",
        "offset_no",
        status.alias("status"),
        when(payload_size() > 0, payload_text()).alias("message_text"),
        payload_size().alias("byte_count"),
    )


class TopicLog(StreamJob):
    """Logs every message exactly once and reports the decoding error count in each batch's progress metrics."""

    name = "topic_log"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        log = describe_messages(stream).observe(
            "messages", count_if(col("status") == "error").alias("errors")
        )
        return log.writeStream.format("parquet").option("path", self.folder.path)

    def read(self) -> DataFrame:
        schema = "partition_id bigint, offset_no bigint, status string, message_text string, byte_count bigint"
        return FolderTable(self.folder, schema, ["partition_id", "offset_no"]).read()


class TopicThroughput(StreamJob):
    """Aggregates message and byte counts per minute and compares them with the target rate and topic capacity."""

    name = "topic_throughput"

    @cached_property
    def minutes(self) -> PartitionedTable:
        schema = (
            "minute_start timestamp_ntz, message_count bigint, byte_count bigint, peak_second_bytes bigint, "
            "capacity_share double, over_target boolean"
        )
        return PartitionedTable(self.folder, schema, day_partition("minute_start"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Keep one sum per second in each minute's state, so that a late message can still raise the peak.
        peak_bytes = greatest(
            *(sum_or_zero("bytes", col("second") == second) for second in range(60))
        )
        updates = (
            stream.withColumns(
                {
                    "bytes": payload_size(),
                    "second": period_index("enqueued_at", SECOND) % 60,
                }
            )
            .groupBy(floor_to_period("enqueued_at", MINUTE).alias("minute_start"))
            .agg(
                count("*").alias("message_count"),
                F.sum("bytes").alias("byte_count"),
                peak_bytes.alias("peak_second_bytes"),
            )
            .withColumn(
                "capacity_share", col("peak_second_bytes") / CAPACITY_BYTES_PER_SECOND
            )
            .withColumn("over_target", col("message_count") > TARGET_PER_MINUTE)
        )
        upsert_batch = partial(self.minutes.upsert, keys=["minute_start"])
        return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self.minutes.read()


class FeedGaps(PublishedJob):
    """Tracks gaps in which a topic partition received no messages for longer than `patience`.

    A message can only split the gap it falls into, so gaps are the only state needed. The table is partitioned by
    start and end date, and a batch reads only the gaps that overlap its own days. The open-ended gaps before a topic
    partition's first message and after its last have a null bound and are stored in a separate table partition.
    """

    name = "feed_silences"
    patience = timedelta(minutes=15)

    @cached_property
    def table(self) -> PartitionedTable:
        partition_expr = when(_is_open_ended(), _OPEN_ENDED).otherwise(
            date_range_partition("silent_from", "silent_to")
        )
        schema = (
            "partition_id bigint, silent_from timestamp_ntz, silent_to timestamp_ntz"
        )
        return PartitionedTable(self.folder, schema, partition_expr)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("partition_id", "enqueued_at")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        days = self.take_stock(batch, day_partition("enqueued_at"))
        table_partitions = [
            _OPEN_ENDED,
            *find_overlapping_partitions(self.table.labels(before=batch_id), days),
        ]
        existing_gaps = self.table.read(table_partitions, before=batch_id)
        arrivals = batch.select("partition_id", "enqueued_at", "enqueued_at").toDF(
            "partition_id", "first", "last"
        )
        active_spans = merge_spans(
            arrivals, key="partition_id", start="first", end="last", gap=self.patience
        )
        new_partition_ids = (
            active_spans.select("partition_id")
            .distinct()
            .join(existing_gaps, "partition_id", "left_anti")
        )

        # Sweep line per topic partition: subtract the batch's active spans from the existing gaps.
        def to_endpoints(
            spans: DataFrame, start_col: str, end_col: str, sign: int
        ) -> DataFrame:
            start = struct(
                lit(False).alias("is_last"),
                col(start_col).alias("at"),
                lit(sign).alias("step"),
            )
            end = struct(
                isnull(end_col).alias("is_last"),
                col(end_col).alias("at"),
                lit(-sign).alias("step"),
            )
            return spans.select("partition_id", inline(array(start, end)))

        sweep_window = Window.partitionBy("partition_id").orderBy(
            "is_last", "at", "step"
        )
        gaps = (
            to_endpoints(
                existing_gaps.unionByName(new_partition_ids, allowMissingColumns=True),
                "silent_from",
                "silent_to",
                1,
            )
            .union(to_endpoints(active_spans, "first", "last", -1))
            .withColumn(
                "level",
                F.sum("step").over(
                    sweep_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .withColumns(
                {"silent_from": col("at"), "silent_to": lead("at").over(sweep_window)}
            )
            .filter(col("level") == 1)
            .filter(
                _is_open_ended()
                | (col("silent_to") > col("silent_from") + self.patience)
            )
        )
        self.table.replace(gaps, batch_id, table_partitions)

    def result_sql(self) -> str:
        """Build the result query, ending each topic partition's trailing gap at the topic's latest message time."""
        return f"""
            SELECT partition_id, silent_from, ends_at AS silent_to,
                   (ends_at - silent_from) DIV INTERVAL '0.000001' SECOND AS silent_micros, silent_to IS NULL AS is_open
            FROM (SELECT *, coalesce(silent_to, {self.clock.as_sql()}) AS ends_at FROM ({self.table.as_sql()}))
            WHERE ends_at - silent_from > INTERVAL '{self.patience.total_seconds()}' SECOND
        """


def _is_open_ended() -> Column:
    return isnull("silent_from") | isnull("silent_to")
