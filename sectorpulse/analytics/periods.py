"""Comparison periods: recent (the last 24 hours) and baseline (the preceding 30 days)."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sectorpulse.functions.columns import ColumnOrName, to_column
from sectorpulse.functions.times import DAY, day_partition, moment

BASELINE_DAYS = 30


def get_latest_arrival_time(df: DataFrame) -> datetime | None:
    """Return the latest `enqueued_at` as the reference time. Order times are unsuitable, as some are future-dated."""
    return df.agg(F.max("enqueued_at")).first()[0]


@dataclass(frozen=True)
class Periods:
    """Time ranges on `ordered_at`: recent is (as_of - 24 h, as_of] and the baseline is the preceding `baseline_days`.

    `as_of` is a Python value rather than a column so that the bounds are pushed down to the Parquet scan as literals.
    """

    as_of: datetime | None
    baseline_days: int = BASELINE_DAYS

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        as_of: datetime | None = None,
        baseline_days: int = BASELINE_DAYS,
    ) -> "Periods":
        """Create periods ending at `as_of`, which defaults to the latest arrival time in `orders`."""
        return cls(as_of or get_latest_arrival_time(orders), baseline_days)

    @property
    def bounds(self) -> tuple[Column, Column, Column]:
        """The start of the baseline, the start of the recent period, and the end of the recent period."""
        end = moment(self.as_of)
        return end - (self.baseline_days + 1) * DAY, end - DAY, end

    def restrict(self, orders: DataFrame) -> DataFrame:
        """Filter to rows in either period, with partition pruning if the table is partitioned by day."""
        start, _, end = self.bounds
        if "order_day" in orders.columns:
            orders = orders.filter(
                col("order_day").between(day_partition(start), day_partition(end))
            )
        return orders.filter((col("ordered_at") > start) & (col("ordered_at") <= end))

    def is_recent(self) -> Column:
        """Return true for recent rows and false for baseline rows. Assumes `restrict` has been applied."""
        return col("ordered_at") > self.bounds[1]

    def split(self, **measures: ColumnOrName) -> dict[str, Column]:
        """Split each measure into `baseline_<name>` and `recent_<name>`, each 0 for rows in the other period."""
        in_recent_period = self.is_recent()
        return {
            f"{period}_{name}": when(in_period, to_column(measure)).otherwise(0)
            for name, measure in measures.items()
            for period, in_period in (
                ("baseline", ~in_recent_period),
                ("recent", in_recent_period),
            )
        }
