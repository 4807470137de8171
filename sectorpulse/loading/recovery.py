"""Recover orders that were rejected only because their timestamp is not in ISO format."""

from datetime import datetime, timezone

import pyarrow as pa
from dateutil import parser
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, lit, when

from sectorpulse import schemas
from sectorpulse.operators.dedup import first_per_key
from sectorpulse.sources.order_json import BAD_TIMESTAMP, decode_lines, decode_messages
from sectorpulse.storage.scratch import materialize
from sectorpulse.storage.tables import FolderTable
from sectorpulse.storage.warehouse import Warehouse

_SOURCE_POSITION_COLUMNS = ["source", "container", "position"]
_RECOVERED_SCHEMA = (
    f"{schemas.LIVE_ORDER}, source string, container string, position bigint"
)


def parse_free_text_time(text: str) -> Column:
    """A time such as `19 Apr 2024 20:54:45 GMT` or `04/22/2024 10:07` (month first) in UTC, else null.

    A missing time of day is midnight and a missing zone is UTC. Nothing else is guessed: a text without a
    full date, or with a zone abbreviation such as CST, stays unreadable.
    """

    # Nest the helpers so they are serialized with the task and executors do not need this package installed.
    def resolve_utc_offset(zone_name: str | None, offset_seconds: int | None) -> int:
        if zone_name and offset_seconds is None:
            raise ValueError(zone_name)
        return offset_seconds or 0

    def parse_timestamp(value: str | None) -> datetime | None:
        try:
            parsed, parsed_alt = (
                parser.parse(
                    value or "", default=default_date, tzinfos=resolve_utc_offset
                )
                for default_date in (datetime(2000, 1, 1), datetime(2004, 3, 15))
            )
            return (
                parsed.astimezone(timezone.utc).replace(tzinfo=None)
                if parsed == parsed_alt
                else None
            )
        except (ValueError, ArithmeticError):
            return None

    @arrow_udf("timestamp_ntz")
    def parse_all(texts: pa.Array) -> pa.Array:
        return pa.array(map(parse_timestamp, texts.to_pylist()), pa.timestamp("us"))

    return parse_all(text)


def recover_orders(warehouse: Warehouse) -> DataFrame:
    """Insert rejected orders with a parseable free-text timestamp into the curated table.

    Returns every message and history line rejected for its timestamp, with an `outcome` of recovered, unreadable,
    or duplicate (the order was loaded from another record). `container` is the partition ID or file path, and
    `position` is the offset or line number. Messages take precedence over history lines.
    """
    candidates = materialize(
        _read_timestamp_rejects(warehouse).withColumn(
            "ordered_at", parse_free_text_time("timestamp_text")
        )
    )
    parsed = candidates.filter(col("ordered_at").isNotNull()).withColumn(
        "is_line", isnull("enqueued_at")
    )
    deduplicated = first_per_key(
        parsed, ["order_id"], ["is_line", "enqueued_at", "container", "position"]
    )
    existing_ids = (
        warehouse.orders.read()
        .select("order_id")
        .join(candidates, "order_id", "left_semi")
    )

    # Write the log first so that a retry after an interruption still knows which orders were recovered.
    recovery_log = FolderTable(
        warehouse.curated / "recovered_orders", _RECOVERED_SCHEMA, ["order_id"]
    )
    recovery_log.add_missing(deduplicated.join(existing_ids, "order_id", "left_anti"))
    warehouse.orders.add_missing(recovery_log.read())

    outcome = (
        when(col("is_logged"), "recovered")
        .when(isnull("ordered_at"), "unreadable")
        .otherwise("duplicate")
    )
    return candidates.join(
        recovery_log.read().select(
            *_SOURCE_POSITION_COLUMNS, lit(True).alias("is_logged")
        ),
        _SOURCE_POSITION_COLUMNS,
        "left",
    ).select(
        *_SOURCE_POSITION_COLUMNS,
        "order_id",
        "customer_id",
        "amount",
        "timestamp_text",
        "ordered_at",
        outcome.alias("outcome"),
    )


def _read_timestamp_rejects(warehouse: Warehouse) -> DataFrame:
    has_bad_timestamp = col("reason") == BAD_TIMESTAMP
    messages = decode_messages(
        warehouse.quarantine.read().filter(has_bad_timestamp)
    ).withColumns(
        {
            "source": lit("message"),
            "container": col("partition_id").cast("string"),
            "position": col("offset_no"),
        }
    )
    lines = decode_lines(
        warehouse.rejected_lines.read().filter(has_bad_timestamp)
    ).withColumns(
        {
            "source": lit("history"),
            "container": col("file_path"),
            "position": col("line_no"),
        }
    )
    rejects = messages.unionByName(lines, allowMissingColumns=True)
    return rejects.select(
        *_SOURCE_POSITION_COLUMNS,
        *schemas.ORDER_FIELDS,
        "enqueued_at",
        "timestamp_text",
    )
