"""Row-level column expressions for orders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    coalesce,
    col,
    forall,
    lit,
)

from sectorpulse.functions.numbers import finite_or_null, is_finite

# Expected limits on an order's line count and per-line volume.
MAX_LINES = 100
MIN_VOLUME = 0
MAX_VOLUME = 100


def is_measurable() -> Column:
    """Check that the order has the timestamp and finite amount required to include it in metrics."""
    return col("ordered_at").isNotNull() & is_finite("amount")


def line_count() -> Column:
    """Return the number of order lines, or null for a null array. Only the smallest nested field needs to be read."""
    return array_size("order_lines.volume")


def total_volume() -> Column:
    return aggregate(
        "order_lines.volume", lit(0).cast("bigint"), lambda acc, volume: acc + volume
    )


def total_line_value() -> Column:
    """Sum volume times price over the lines. Return 0 for an empty array, or null if it or any factor is missing."""
    return aggregate(
        "order_lines",
        lit(0.0),
        lambda acc, line: acc + line.volume * finite_or_null(line.price),
    )


def has_complete_lines() -> Column:
    """Check that `order_lines` is non-null and every line, if any, has a product, volume and finite price."""
    all_complete = forall(
        "order_lines",
        lambda line: line.product_id.isNotNull()
        & line.volume.isNotNull()
        & finite_or_null(line.price).isNotNull(),
    )
    return coalesce(all_complete, lit(False))


def is_volume_out_of_range(volume: Column) -> Column:
    return coalesce(~volume.between(MIN_VOLUME, MAX_VOLUME), lit(False))


def distinct_product_ids() -> Column:
    """Return the distinct non-null product IDs in the order lines."""
    return array_except("order_lines.product_id", array(lit(None).cast("string")))


def order_summary_columns() -> list[Column]:
    """Return the order header columns plus the count, total volume and total value of its lines."""
    return [
        *map(col, ("order_id", "customer_id", "ordered_at", "amount")),
        line_count().alias("line_count"),
        total_volume().alias("total_volume"),
        total_line_value().alias("lines_value"),
    ]
