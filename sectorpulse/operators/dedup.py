"""Deduplication by key. These operators use aggregations, so duplicates of a hot key are combined map-side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    inline,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from sectorpulse.functions.columns import ColumnOrName
from sectorpulse.operators.joins import MAX_BROADCAST_KEYS
from sectorpulse.operators.runs import distribute_for_write
from sectorpulse.storage.scratch import materialize


def deduplicate_orders(orders: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per order, with order_id and `columns`, or all columns if none are given.

    Rows that share an order_id are replays and identical in every column. It is therefore safe to filter and
    derive columns before this step, which keeps the nested order lines out of the shuffle.
    """
    return (
        orders.select("order_id", *columns).distinct()
        if columns
        else orders.dropDuplicates(["order_id"])
    )


def deduplicate_orders_low_shuffle(
    orders: DataFrame, max_keys: int = MAX_BROADCAST_KEYS, by: Column | None = None
) -> DataFrame:
    """Deduplicate full rows like `deduplicate_orders`, shuffling only those with a duplicate order_id hash.

    `orders` should be cheap to scan repeatedly. If more than `max_keys` hashes are duplicated, all rows are shuffled.
    For orders read from Parquet, pass `by` to cluster the result for a partitioned write without another shuffle.
    """
    unique_orders, candidates = _split_duplicate_candidates(orders, max_keys)
    return (
        unique_orders.unionByName(deduplicate_orders(candidates))
        if by is None
        else distribute_for_write(unique_orders, by, deduplicate_orders(candidates))
    )


def _split_duplicate_candidates(
    orders: DataFrame, max_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split orders into rows known to have a unique order_id and potential duplicates."""
    id_hash = xxhash64("order_id")
    duplicate_hashes = materialize(
        orders.groupBy(id_hash.alias("_repeated"))
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    hash_count = duplicate_hashes.count()
    if hash_count == 0:
        return orders, orders.limit(0)
    if hash_count > max_keys:
        return orders.limit(0), orders
    is_candidate = id_hash == col("_repeated")
    unique_orders, candidates = (
        orders.join(broadcast(duplicate_hashes), is_candidate, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_orders, candidates


def explode_distinct_orders(
    orders: DataFrame, fields: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Return one row per line of each distinct order, with order_id, the order's `columns` and the line's `fields`."""
    field_arrays = [col("order_lines")[name].alias(name) for name in fields]
    deduped_orders = deduplicate_orders(
        orders.select("order_id", *columns, *field_arrays)
    )
    zipped = deduped_orders.withColumn("_lines", arrays_zip(*fields)).drop(*fields)
    return zipped.select("*", inline("_lines")).drop("_lines")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by the `order` columns."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by the `order` columns."""
    return _select_row_per_key(df, keys, order, max_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], by: Callable[..., Column]
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(by(payload, struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )
