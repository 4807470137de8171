"""As-of (point-in-time) join of each fact to the version of its key in effect at its timestamp."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    get,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sectorpulse.functions.columns import with_column_evaluated_once
from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.operators.ordered import with_search_sorted
from sectorpulse.storage.scratch import materialize

MIN_ERA_VERSIONS = 256


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    value_col: str,
    *,
    key: str,
    at: str,
    since: str,
    tie_break: str,
    era_versions: int | None = None,
) -> DataFrame:
    """Add `value_col` to each fact from its key's latest version with `since` <= `at`, or null if there is none.

    Each key's history is split into time ranges (*eras*) of about `era_versions` versions, by default the square root
    of the total version count. One binary search finds a fact's era and a second finds its version. Facts are never
    sorted or duplicated, and no row or task holds the full history of a hot key.
    """
    valid_versions = versions.withColumnRenamed(since, "_since").dropna(
        subset=[key, "_since"]
    )
    deduped_versions = materialize(
        valid_versions.groupBy(key, "_since").agg(
            max_by(value_col, tie_break).alias("_value")
        )
    )
    era_versions = era_versions or max(
        MIN_ERA_VERSIONS, math.isqrt(deduped_versions.count())
    )

    sampled_start = when(
        pmod(xxhash64(key, "_since"), lit(era_versions)) == 0, col("_since")
    )
    era_starts = sort_array(
        array_union(collect_list(sampled_start), array(F.min("_since")))
    )
    era_index = _TimestampIndex(
        deduped_versions.groupBy(key).agg(era_starts.alias("_times")), [key]
    )
    history = sort_array(collect_list(struct("_since", "_value")))
    by_era = era_index.look_up(deduped_versions, "_since", "_times", "_era").groupBy(
        key, "_era"
    )
    version_index = _TimestampIndex(
        by_era.agg(history["_since"].alias("_times"), history["_value"].alias("_all")),
        [key, "_era"],
    )
    return version_index.look_up(
        era_index.look_up(facts, at, "_times", "_era"), at, "_all", value_col
    ).drop("_era")


class _TimestampIndex:
    """A materialized lookup table with one row per `keys`, holding a sorted `_times` array and any parallel arrays."""

    def __init__(self, rows: DataFrame, keys: list[str]):
        self._rows, self._keys = materialize(rows), keys
        self._longest = self._rows.agg(F.max(size("_times"))).first()[0] or 0

    def look_up(
        self, rows: DataFrame, at: str, array_col: str, output_col: str
    ) -> DataFrame:
        """Add `output_col` with the element of `array_col` for the latest timestamp at or before `at`."""
        joined = skew_safe_join(rows, self._rows, self._keys, "left")
        with_position = with_search_sorted(
            joined, "_passed", col(at), "_times", self._longest
        )
        # Block predicate pushdown: a filter expression would triple in size at each binary search step.
        return with_column_evaluated_once(
            with_position, output_col, get(array_col, col("_passed") - 1)
        ).select(*rows.columns, output_col)
