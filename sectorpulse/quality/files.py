"""Data quality checks for landing files and history files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    nullif,
    sha2,
    size,
    struct,
    to_date,
)

from sectorpulse.functions.numbers import MONEY_TOLERANCE, sum_or_zero
from sectorpulse.functions.orders import line_count
from sectorpulse.functions.times import DAY, MICROSECOND, micros_between
from sectorpulse.loading.landing import parse_history_orders
from sectorpulse.loading.rejects import filter_accepted
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.operators.ordered import with_lag
from sectorpulse.sources.csv_text import split_records
from sectorpulse.sources.order_json import decode_lines
from sectorpulse.storage.scratch import materialize


def audit_csv_files(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Report each file's status, record counts and the earlier file it duplicates, if any.

    `short_count` is the number of records with fewer fields than the header.
    """
    is_record = col("record_no") > 0
    file_stats = (
        split_records(files, required_columns)
        .groupBy("file_path", coalesce("file_problem", lit("ok")).alias("status"))
        .agg(
            count_if(is_record).alias("record_count"),
            count_if(is_record & (size("fields") < size("header"))).alias(
                "short_count"
            ),
        )
    )
    digests = files.select(
        "file_path", "landed_at", sha2("csv_text", 256).alias("digest")
    )
    originals = digests.groupBy("digest").agg(
        F.min(struct("landed_at", "file_path"))["file_path"].alias("original")
    )
    with_original = skew_safe_join(digests, originals, ["digest"])
    return file_stats.join(
        with_original.select(
            "file_path", nullif("original", "file_path").alias("copy_of")
        ),
        "file_path",
    )


def history_cadence(lines: DataFrame) -> DataFrame:
    """Report how evenly orders are spaced per history file and day.

    The expected gap is one day divided by the order count. Gaps below 0.5 or above 1.5 times that are irregular.
    """
    keys = ["file_path", "order_date"]
    order_times = materialize(
        filter_accepted(decode_lines(lines))
        .groupBy("file_path", "order_id")
        .agg(min_by("ordered_at", "line_no").alias("ordered_at"))
        .select(
            "file_path",
            to_date("ordered_at").alias("order_date"),
            "ordered_at",
            "order_id",
        )
    )
    gaps = (
        with_lag(order_times, keys, order=["ordered_at", "order_id"])
        .groupBy(
            *keys, micros_between("previous.ordered_at", "ordered_at").alias("gap")
        )
        .count()
    )
    expected_gap = lit(DAY // MICROSECOND) / col("order_count")
    max_allowed_gap = lit(DAY * 1.5 // MICROSECOND) / col("order_count")
    return (
        skew_safe_join(
            gaps, order_times.groupBy(*keys).agg(count("*").alias("order_count")), keys
        )
        .groupBy(
            *keys,
            "order_count",
            (DAY.total_seconds() / col("order_count")).alias("expected_gap_seconds")
        )
        .agg(
            F.min("gap").alias("min_gap_micros"),
            F.max("gap").alias("max_gap_micros"),
            sum_or_zero(
                "count", ~col("gap").between(expected_gap / 2, max_allowed_gap)
            ).alias("irregular_gaps"),
        )
    )


def reconcile_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count orders per day that are history-only, live-only, matching or mismatched.

    Orders are compared on customer, amount and line count. The history date takes precedence over the live date.
    """
    compare_cols = ("customer_id", "amount", line_count().alias("line_count"))
    history = parse_history_orders(
        lines,
        struct(to_date("ordered_at").alias("date"), *compare_cols).alias("history"),
    )
    live_date = to_date(coalesce("ordered_at", "enqueued_at")).alias("date")
    live = deduplicate_orders(orders, struct(live_date, *compare_cols).alias("live"))
    is_match = (
        (col("history.customer_id") == col("live.customer_id"))
        & (F.abs(col("history.amount") - col("live.amount")) <= MONEY_TOLERANCE)
        & (col("history.line_count") == col("live.line_count"))
    )
    overlap_count = count_if(col("history").isNotNull() & col("live").isNotNull())
    return (
        history.join(live, "order_id", "full")
        .groupBy(coalesce("history.date", "live.date").alias("order_date"))
        .agg(
            count_if(isnull("live")).alias("only_history"),
            count_if(isnull("history")).alias("only_live"),
            count_if(is_match).alias("agreeing"),
            (overlap_count - count_if(is_match)).alias("differing"),
        )
    )
