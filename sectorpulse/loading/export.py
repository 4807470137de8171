"""Export orders as history files and publish them as events to the message broker."""

import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from sectorpulse import schemas
from sectorpulse.functions.times import to_utc_ntz
from sectorpulse.loading.rejects import filter_accepted, rejected
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.sources.broker import Topic
from sectorpulse.sources.order_json import (
    encode_order,
    order_rejection_reason,
    parse_encoded_orders,
)
from sectorpulse.storage.files import Folder
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.tables import FolderTable

_FILE_PREFIX = "part-orders-"
_COMPLETION_MARKER = "_EXPORT_COMPLETE"


def export_orders(orders: DataFrame, path: str) -> str:
    """Write deduplicated orders to `path` as JSON Lines, replacing the previous export, and return the output path.

    Files are written to a hidden staging directory and moved into place once all are complete, so a failed job leaves
    the previous export intact. Replaced files are archived under `_replaced`, which Spark readers ignore.
    Other files in the directory are left untouched.
    """
    target_dir = Folder(orders.sparkSession, path)
    run_id = str(time.time_ns())
    staging_dir = target_dir.new_child(f"_pending-{run_id}")
    try:
        lines = deduplicate_orders(orders.select(*schemas.ORDER_FIELDS)).select(
            encode_order(time_suffix="+00:00")
        )
        lines.write.mode("append").text(staging_dir.path)
        # The completion marker sorts first, so it is moved out before any data file. It is recreated last.
        if previous_files := [
            name
            for name in target_dir.names()
            if name == _COMPLETION_MARKER or name.startswith(_FILE_PREFIX)
        ]:
            archive_dir = (target_dir / "_replaced").new_child(run_id)
            for name in previous_files:
                (target_dir / name).move_to(archive_dir / name)
        for index, name in enumerate(
            name for name in staging_dir.names() if name.startswith("part-")
        ):
            (staging_dir / name).move_to(target_dir / f"{_FILE_PREFIX}{index:05d}.json")
        target_dir.mark(_COMPLETION_MARKER)
    finally:
        staging_dir.remove()
    return target_dir.path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported orders from `path`, each with its original `json_line`."""
    if not Folder(spark, path).is_marked(_COMPLETION_MARKER):
        raise FileNotFoundError(f"There is no complete export in {path}.")
    return parse_encoded_orders(
        spark.read.text(path, pathGlobFilter=f"{_FILE_PREFIX}*").toDF("json_line"),
        "json_line",
    )


class SendError(RuntimeError):
    """Raised when the broker does not acknowledge a batch of events. The events remain pending in the outbox."""


class Outbox:
    """Queues order events for the broker and tracks successful and failed sends.

    Delivery is at-least-once: events from an interrupted send are resent. Each event is keyed by order id, and
    consumers deduplicate the orders.
    """

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, path)
        self.events = FolderTable(root / "events", "key string, value binary", ["key"])
        self.incomplete = FolderTable(
            root / "incomplete", f"{schemas.ORDER}, reason string", ["order_id"]
        )
        self.sent = FolderTable(root / "sent", "key string", ["key"])
        self.failed = FolderTable(
            root / "failed",
            "key string, failed_at timestamp_ntz, error string",
            ["key"],
        )

    def add(self, orders: DataFrame) -> None:
        """Deduplicate and enqueue complete orders as UTF-8 JSON, and quarantine incomplete ones."""
        validated = orders.select(
            *schemas.ORDER_FIELDS, order_rejection_reason().alias("reason")
        )
        self.incomplete.add_missing(deduplicate_orders(rejected(validated)))
        key = col("order_id").alias("key")
        value = encode_order().cast("binary").alias("value")
        self.events.add_missing(
            deduplicate_orders(filter_accepted(validated)).select(key, value)
        )

    def pending(self) -> DataFrame:
        return self.events.read().join(self.sent.read(), "key", "left_anti")

    def send(self, topic: Topic) -> None:
        """Send pending events, one per message. On failure, record the error for each event and raise `SendError`."""
        with staged(self.pending()) as events:
            try:
                topic.send(events)
            except (PySparkException, Py4JJavaError) as error:
                error_message = " ".join(str(error).splitlines()[:2])
                self.failed.append(
                    events.withColumns(
                        {
                            "failed_at": to_utc_ntz(current_timestamp()),
                            "error": lit(error_message),
                        }
                    )
                )
                raise SendError(
                    f"{events.count()} events for {topic.name} were not confirmed."
                ) from error
            self.sent.append(events)

    def decoded(self) -> DataFrame:
        """Return the decoded order and `message_text` of each event."""
        messages = self.events.read().select(
            col("value").cast("string").alias("message_text")
        )
        return parse_encoded_orders(messages, "message_text")
