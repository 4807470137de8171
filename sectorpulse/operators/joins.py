"""Skew-safe joins, and broadcast lookups that avoid shuffling a large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sectorpulse.operators.partitioning import repartition_by_hash
from sectorpulse.storage.scratch import materialize

# Five million 8-byte hashes make a broadcast table of about 200 MB.
MAX_BROADCAST_KEYS = 5_000_000
# Half a million rows with an ID and a few numeric columns make a broadcast table of about 100 MB.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(lookup: DataFrame, entry_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough. Pass `entry_count` if rows hold many entries."""
    return (
        broadcast(lookup)
        if (lookup.count() if entry_count is None else entry_count)
        <= MAX_BROADCAST_ROWS
        else lookup
    )


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner or left join whose skewed partitions AQE can always split. A small side is still broadcast.

    Spark skips skew join optimization if an upstream or downstream aggregation shares the join's partitioning.
    Also joining on a hash of the keys gives the join its own partitioning. `where` is an additional join condition.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.hash(*keys) == F.hash(*right_keys.values())
    for key, right_key in right_keys.items():
        condition &= col(key) == col(right_key)
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: str, tile: int
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys that produce too many pairs for one task.

    Each key's left rows are hashed on `salt_by` into tiles of about `tile` rows. Right rows are replicated per tile.
    """
    tile_counts = materialize(
        left.groupBy(key)
        .agg(ceil(count("*") / tile).alias("_tiles"))
        .filter("_tiles > 1")
    )
    left, right = (
        skew_safe_join(side, tile_counts, [key], "left").fillna(1, "_tiles")
        for side in (left, right)
    )
    salted_left = left.withColumn("_tile_no", pmod(F.hash(salt_by), "_tiles")).drop(
        "_tiles"
    )
    replicated_right = right.withColumn(
        "_tile_no", explode(sequence(lit(0), col("_tiles") - 1))
    ).drop("_tiles")
    join_keys = [key, "_tile_no"]
    return (
        repartition_by_hash(salted_left, *join_keys)
        .join(repartition_by_hash(replicated_right, *join_keys), join_keys)
        .drop("_tile_no")
    )


def expand_group_matches(
    matches: DataFrame, members: DataFrame, tile: int = 256
) -> DataFrame:
    """Expand the group pairs in the first two columns of `matches` into member pairs with member_a < member_b.

    `members` has (group, member) rows, and a group may match itself. This lets a similarity join process duplicate
    values only once. Large groups are split into tiles to distribute their output across tasks.
    """
    members = members.toDF("group", "member")
    extra_cols = matches.columns[2:]
    tile_counts = members.groupBy("group").agg(ceil(count("*") / tile).alias("tiles"))
    salted_members = skew_safe_join(members, tile_counts, ["group"]).select(
        "group",
        pmod(F.hash("member"), "tiles").alias("tile_no"),
        col("member").alias("other"),
    )
    replicated_matches = (
        matches.toDF("own_group", "group", *extra_cols)
        .join(tile_counts, "group")
        .withColumn("tile_no", explode(sequence(lit(0), col("tiles") - 1)))
    )
    return (
        repartition_by_hash(
            replicated_matches.join(members.toDF("own_group", "one"), "own_group"),
            "group",
            "tile_no",
        )
        .join(salted_members, ["group", "tile_no"])
        .filter((col("own_group") != col("group")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("member_a"),
            greatest("one", "other").alias("member_b"),
            *extra_cols,
        )
    )


class KeyFilter:
    """An approximate map-side filter that keeps records whose `keys` occur in `rows`.

    There are no false negatives, but hash collisions can cause false positives. If `rows` has too many keys
    to broadcast, the filter is a no-op.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], max_keys: int = MAX_BROADCAST_KEYS
    ):
        self._hash = xxhash64(*keys)
        self._wanted = rows.select(self._hash.alias("_wanted")).distinct()
        self._fits = self._wanted.count() <= max_keys

    def __call__(self, df: DataFrame) -> DataFrame:
        if not self._fits:
            return df
        return df.join(
            broadcast(self._wanted), self._hash == col("_wanted"), "left_semi"
        )
