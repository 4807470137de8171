"""Load quarantined messages after an operator has corrected them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, zeroifnull

from sectorpulse import schemas
from sectorpulse.functions.orders import line_count
from sectorpulse.loading.rejects import clear_raw_if_valid, quarantine_rejected_rows
from sectorpulse.operators.dedup import first_per_key, deduplicate_orders
from sectorpulse.operators.joins import KeyFilter, skew_safe_join
from sectorpulse.sources.order_json import decode_messages
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.tables import FolderTable
from sectorpulse.storage.warehouse import Warehouse

NOT_QUARANTINED = "no_quarantined_message"

_MESSAGE_KEYS = ["partition_id", "offset_no"]
_REPAIR_ORDER = ["repaired_at", "repair_id"]


class RepairLoader:
    """Permanently resolves each quarantined message with its first valid repair.

    Stored orders and messages are never modified. Resolution markers (`marks`) are stored in the quarantine directory
    alongside the original messages. Each marker contains the repaired order and is written before the order is loaded,
    so the next run can complete an interrupted one.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        quarantine_dir = warehouse.quarantine.folder
        key_schema = "repair_id bigint, partition_id bigint, offset_no bigint"
        self.received = FolderTable(
            quarantine_dir / "_repairs", key_schema, ["repair_id"]
        )
        self.marks = FolderTable(
            quarantine_dir / "_resolved",
            f"{key_schema}, status string, {schemas.LIVE_ORDER}",
            _MESSAGE_KEYS,
        )
        self.rejected = FolderTable(
            warehouse.rejected / "repairs",
            f"{schemas.REPAIR}, reason string",
            ["repair_id"],
        )

    def replay(self, repairs: DataFrame) -> None:
        """Apply `repairs` idempotently, in submission order."""
        self._load_marked_orders()
        quarantined = self.warehouse.quarantine.read().select(
            *_MESSAGE_KEYS, "enqueued_at"
        )
        validated = skew_safe_join(
            decode_messages(repairs), quarantined, _MESSAGE_KEYS, "left"
        ).withColumn(
            "reason",
            when(isnull("enqueued_at"), NOT_QUARANTINED).otherwise(col("reason")),
        )
        self.received.add_missing(repairs)
        with staged(clear_raw_if_valid(validated, "payload")) as decoded:
            first_valid = first_per_key(
                quarantine_rejected_rows(decoded, self.rejected),
                _MESSAGE_KEYS,
                _REPAIR_ORDER,
            )
            with staged(
                first_valid.join(self.marks.read(), _MESSAGE_KEYS, "left_anti")
            ) as pending_repairs:
                self.marks.append(self._with_status(pending_repairs))
        self._load_marked_orders()

    def quarantine(self) -> DataFrame:
        """Return each original quarantined message with its `repair_count`, `status` and resolving repair and order IDs.

        The status is loaded, duplicate, still_invalid or waiting.
        """
        repair_counts = (
            self.received.read()
            .groupBy(*_MESSAGE_KEYS)
            .agg(count("*").alias("repair_count"))
        )
        unresolved_status = when(isnull("repair_count"), "waiting").otherwise(
            "still_invalid"
        )
        return (
            self.warehouse.quarantine.read()
            .join(repair_counts, _MESSAGE_KEYS, "left")
            .join(
                self.marks.read().select(
                    *_MESSAGE_KEYS, "status", "repair_id", "order_id"
                ),
                _MESSAGE_KEYS,
                "left",
            )
            .withColumns(
                {
                    "status": coalesce("status", unresolved_status),
                    "repair_count": zeroifnull("repair_count"),
                }
            )
        )

    def outcomes(self) -> DataFrame:
        """Return the repair status of each quarantined message, with the stored order if it is resolved."""
        messages = self.quarantine().select(
            *_MESSAGE_KEYS, "repair_count", "status", "repair_id", "order_id"
        )
        order_columns = [
            "customer_id",
            "ordered_at",
            "amount",
            line_count().alias("line_count"),
            "enqueued_at",
        ]
        stored_orders = self.warehouse.orders.read().unionByName(
            self.warehouse.orders.archived(), allowMissingColumns=True
        )
        orders = deduplicate_orders(
            KeyFilter(self.marks.read(), ["order_id"])(stored_orders), *order_columns
        )
        return skew_safe_join(messages, orders, ["order_id"], "left")

    def _with_status(self, repairs: DataFrame) -> DataFrame:
        """Set `status` to loaded for the first repair of each order ID not yet stored, and to duplicate otherwise."""
        existing_ids = KeyFilter(repairs, ["order_id"])(self.warehouse.orders.taken())
        first_repairs = first_per_key(
            repairs.select("order_id", *_REPAIR_ORDER), ["order_id"], _REPAIR_ORDER
        )
        repairs_to_load = first_repairs.join(
            existing_ids, "order_id", "left_anti"
        ).select("repair_id", lit("loaded").alias("status"))
        return repairs.join(repairs_to_load, "repair_id", "left").fillna(
            "duplicate", "status"
        )

    def _load_marked_orders(self) -> None:
        """Insert orders marked as loaded, omitting partition and offset so that later messages cannot supersede them."""
        repaired_orders = (
            self.marks.read().filter(col("status") == "loaded").drop(*_MESSAGE_KEYS)
        )
        if not repaired_orders.isEmpty():
            self.warehouse.orders.add_missing(repaired_orders)
