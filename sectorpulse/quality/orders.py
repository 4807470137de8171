"""Validation rules for individual orders.

Rules are evaluated map-side, so only ids and check results are shuffled to deduplicate replayed orders.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    exists,
    explode_outer,
    greatest,
    inline,
    isnull,
    lit,
    sha2,
    size,
    struct,
    to_date,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
)

from sectorpulse.functions.columns import with_column_evaluated_once
from sectorpulse.functions.numbers import MONEY_TOLERANCE, finite_or_null, sum_or_zero
from sectorpulse.functions.orders import (
    MAX_LINES,
    distinct_product_ids,
    has_complete_lines,
    is_volume_out_of_range,
    line_count,
    total_line_value,
)
from sectorpulse.functions.times import MINUTE, micros_between
from sectorpulse.operators.dedup import deduplicate_orders
from sectorpulse.operators.ordered import with_lag
from sectorpulse.storage.scratch import materialize


def amount_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders whose amount is `too_high` or `too_low` relative to their line total, or is `uncheckable`."""
    amount_diff = col("declared_amount") - col("computed_amount")
    status = (
        when(amount_diff.isNull(), "uncheckable")
        .when(amount_diff > MONEY_TOLERANCE, "too_high")
        .when(amount_diff < -MONEY_TOLERANCE, "too_low")
    )
    amounts = with_column_evaluated_once(
        orders, "computed_amount", total_line_value()
    ).withColumn("declared_amount", finite_or_null("amount"))
    return deduplicate_orders(
        amounts.filter(status.isNotNull()),
        status.alias("status"),
        "declared_amount",
        "computed_amount",
    )


def bounds_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated bounds rule, with the observed count and the first offending line."""

    def check_rule(
        name: str, is_violated: Column, observed: Column, first_line_no: Column
    ) -> Column:
        violation = struct(
            lit(name).alias("rule_name"),
            observed.alias("observed"),
            first_line_no.cast("int").alias("first_line_no"),
        )
        return when(is_violated, violation)

    def check_volume_rule(name: str, is_invalid: Callable[[Column], Column]) -> Column:
        flags = transform("order_lines.volume", is_invalid)
        observed = size(array_remove(flags, False))
        return check_rule(
            name,
            exists("order_lines.volume", is_invalid),
            observed,
            array_position(flags, True),
        )

    num_lines = zeroifnull(array_size("order_lines.volume"))
    violations = array(
        check_rule("no_lines", num_lines == 0, num_lines, lit(None)),
        check_rule("too_many_lines", num_lines > MAX_LINES, num_lines, lit(None)),
        check_volume_rule("volume_out_of_range", is_volume_out_of_range),
        check_volume_rule("volume_missing", isnull),
    )
    return orders.select("order_id", inline(array_compact(violations))).distinct()


def daily_scorecard(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count total orders, failures of each of the five rules, and orders that pass all rules, per arrival date."""
    is_complete = (
        col("customer_id").isNotNull()
        & col("ordered_at").isNotNull()
        & finite_or_null("amount").isNotNull()
        & has_complete_lines()
    )
    is_out_of_bounds = ~line_count().between(1, MAX_LINES) | exists(
        "order_lines.volume", is_volume_out_of_range
    )
    check_cols = {
        "arrival_date": to_date("enqueued_at"),
        "incomplete": ~is_complete,
        "out_of_bounds": coalesce(is_out_of_bounds, lit(False)),
        "wrong_amount": is_complete
        & (F.abs(col("amount") - total_line_value()) > MONEY_TOLERANCE),
    }
    rules = [
        "incomplete",
        "unknown_customer",
        "unknown_product",
        "out_of_bounds",
        "wrong_amount",
    ]
    ordered_products = orders.withColumns(check_cols).withColumn(
        "product_id", explode_outer(distinct_product_ids())
    )
    counts_by_customer = (
        _with_unknown_key_flag(
            ordered_products, products, "product_id", "unknown_product"
        )
        .groupBy("order_id", "customer_id", *check_cols)
        .agg(F.max("unknown_product").alias("unknown_product"))
        .groupBy("customer_id", *check_cols, "unknown_product")
        .count()
    )
    return (
        _with_unknown_key_flag(
            counts_by_customer, customers, "customer_id", "unknown_customer"
        )
        .groupBy("arrival_date")
        .agg(
            F.sum("count").alias("order_count"),
            *(sum_or_zero("count", col(rule)).alias(f"{rule}_count") for rule in rules),
            sum_or_zero("count", ~greatest(*rules)).alias("clean_count"),
        )
    )


def find_duplicate_submissions(
    orders: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find orders that a customer resubmitted with identical lines under a new id within `max_gap`."""
    # Adding zero normalizes -0.0 to 0.0; they are the same price but serialize differently.
    prices = transform("order_lines.price", lambda price: price + 0.0).alias("price")
    lines_json = to_json(struct("order_lines.product_id", "order_lines.volume", prices))
    candidates = orders.dropna(subset=["customer_id", "ordered_at"]).filter(
        line_count() > 0
    )
    digests = deduplicate_orders(
        candidates,
        "customer_id",
        "ordered_at",
        unhex(sha2(lines_json, 256)).alias("digest"),
    )
    return (
        with_lag(
            materialize(digests),
            keys=["customer_id", "digest"],
            order=["ordered_at", "order_id"],
        )
        .filter(col("ordered_at") <= col("previous.ordered_at") + max_gap)
        .select(
            "order_id",
            "customer_id",
            col("previous.order_id").alias("previous_order_id"),
            micros_between("previous.ordered_at", "ordered_at").alias("gap_micros"),
        )
    )


def _with_unknown_key_flag(
    df: DataFrame, lookup_df: DataFrame, join_key: str, flag_name: str
) -> DataFrame:
    """Add a boolean column `flag_name` that is true when `join_key` is non-null and missing from `lookup_df`."""
    joined_df = df.join(
        lookup_df.select(join_key, lit(False).alias(flag_name)), join_key, "left"
    )
    return joined_df.withColumn(
        flag_name, coalesce(flag_name, col(join_key).isNotNull())
    )
