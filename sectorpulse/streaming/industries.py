"""Industry metrics maintained from the order stream and kept consistent with the current customer table.

Orders are appended to a journal partitioned by day, even if their customer is unknown. Each batch adds its totals to
the hourly aggregates for its days. When a customer is added or changes industries, the days with its orders are
recomputed from the journal. Nothing is subtracted, so reassigning a very large amount leaves no floating-point error.
No watermark is set, so late orders are never dropped.
"""

from datetime import timedelta
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sectorpulse.analytics.change import get_top_changes, with_period_means
from sectorpulse.analytics.membership import count_and_amount_measures, sum_by_industry
from sectorpulse.analytics.periods import BASELINE_DAYS, Periods
from sectorpulse.functions.numbers import magnitude_sort_key
from sectorpulse.functions.orders import is_measurable
from sectorpulse.functions.text import distinct_industries
from sectorpulse.functions.times import (
    HOUR,
    day_partition,
    floor_to_period,
    moment,
    shift_day_partitions,
)
from sectorpulse.loading.customers import upsert_customers_if_newer
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.tables import FolderTable
from sectorpulse.storage.warehouse import ORDER_DAY
from sectorpulse.streaming.job import PublishedJob, deduplicate_order_stream

_JOURNAL_SCHEMA = "order_id string, customer_id string, ordered_at timestamp_ntz, amount double, enqueued_at timestamp_ntz"
_TOTALS_SCHEMA = "order_count bigint, total_amount double"
_MEANS_SCHEMA = "past_30_days_avg_price double, last_24_hours_avg_price double, change_in_24_hours double"


class _IndustryJob(PublishedJob):
    """Base job that maintains `hours`: the sums of `values` per industry and hour, with the schema in `totals`."""

    totals = _TOTALS_SCHEMA
    _members_checksum: int | None = None

    def values(self) -> dict[str, Column]:
        return count_and_amount_measures()

    def first_day(self) -> str:
        """Return the earliest day partition that can still affect the result."""
        return ""

    @cached_property
    def journal(self) -> FolderTable:
        return FolderTable(
            self.folder / "orders", _JOURNAL_SCHEMA, ["order_id"], ORDER_DAY
        )

    @cached_property
    def members(self) -> PartitionedTable:
        """Snapshot of the customer-to-industry mapping used to compute the hourly aggregates."""
        return PartitionedTable(
            self.folder / "members",
            "customer_id string, specialized_industries array<string>",
        )

    @cached_property
    def hours(self) -> PartitionedTable:
        schema = f"industry string, hour_start timestamp_ntz, {self.totals}"
        return PartitionedTable(
            self.folder / "hours", schema, day_partition("hour_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_order_stream(
            stream,
            ["customer_id", "ordered_at", "amount", "enqueued_at"],
            self.remember,
        )

    def update_hours(self, batch_df: DataFrame, batch_id: int) -> set[str]:
        """Apply the batch and any customer changes to `hours`, and return the affected days."""
        batch_days = self.take_stock(
            batch_df, when(is_measurable(), day_partition("ordered_at"))
        )
        first_day = self.first_day()
        batch_days = {day for day in batch_days if day >= first_day}
        orders = batch_df.filter(
            is_measurable() & (day_partition("ordered_at") >= first_day)
        )
        self.journal.append_batch(orders, batch_id, batch_days)

        stale_days = self._follow_customers(batch_id)
        pending_orders = self.journal.read_days(stale_days).unionByName(
            orders.filter(~day_partition("ordered_at").isin(stale_days))
        )
        existing_totals = self.hours.read(batch_days - stale_days, before=batch_id)
        grouped = existing_totals.unionByName(
            self.sum_by_hour(pending_orders, self.values())
        ).groupBy("industry", "hour_start")
        self.hours.replace(
            grouped.agg(*_sum_columns(*self.values())), batch_id, stale_days
        )
        return batch_days | stale_days

    def sum_by_hour(self, orders: DataFrame, measures: dict[str, Column]) -> DataFrame:
        orders_with_hour = orders.withColumn(
            "hour_start", floor_to_period("ordered_at", HOUR)
        )
        return sum_by_industry(
            orders_with_hour, self.members.read(), measures, "hour_start"
        )

    def _follow_customers(self, batch_id: int) -> set[str]:
        """Refresh `members` and return the days that have orders from changed customers."""
        industries = sort_array(distinct_industries("specialized_industries")).alias(
            "specialized_industries"
        )
        current_members = self.customers().select("customer_id", industries)
        checksum = current_members.agg(
            zeroifnull(bit_xor(xxhash64(*current_members.columns)))
        ).first()[0]
        if checksum != self._members_checksum:
            self._members_checksum = None
            self.members.replace(current_members, batch_id)
            self._members_checksum = checksum
        # A replayed batch sees the snapshot written by its first attempt and must recompute the same days.
        if batch_id == 0 or self.members.versions.latest().number < batch_id:
            return set()
        snapshots = self.members.read().union(self.members.read(before=batch_id))
        with staged(
            snapshots.groupBy(*snapshots.columns)
            .count()
            .filter(col("count") == 1)
            .select("customer_id")
        ) as changed_ids:
            if changed_ids.isEmpty():
                return set()
            orders = self.journal.read().filter(col("order_day") >= self.first_day())
            return set(
                orders.join(changed_ids, "customer_id", "left_semi")
                .agg(collect_set("order_day"))
                .first()[0]
            )


class IndustryHourly(_IndustryJob):
    """Publishes hourly totals per industry once broker time is more than `grace` past the end of the hour.

    Orders that arrive after that deadline are reported in separate late columns and do not change the totals.
    """

    name = "industry_hourly"
    grace = timedelta(hours=24)
    totals = f"{_TOTALS_SCHEMA}, late_count bigint, late_amount double"

    @property
    def table(self) -> PartitionedTable:
        return self.hours

    def values(self) -> dict[str, Column]:
        late_flag = (col("enqueued_at") > col("hour_start") + HOUR + self.grace).cast(
            "int"
        )
        return {
            "order_count": 1 - late_flag,
            "total_amount": (1 - late_flag) * col("amount"),
            "late_count": late_flag,
            "late_amount": late_flag * col("amount"),
        }

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update_hours(batch_df, batch_id)

    def result_sql(self) -> str:
        cutoff_sql = f"{self.clock.as_sql()} - INTERVAL '{(HOUR + self.grace).total_seconds()}' SECOND"
        return f"SELECT * FROM ({self.hours.as_sql()}) WHERE hour_start < {cutoff_sql}"


class IndustrySlidingDay(_IndustryJob):
    """Maintains totals per industry over 24-hour windows that slide every hour.

    Only the hourly aggregates are exploded into their 24 windows, whereas `window` would replicate every order.
    """

    name = "industry_sliding_day"

    @cached_property
    def table(self) -> PartitionedTable:
        schema = f"industry string, window_start timestamp_ntz, {_TOTALS_SCHEMA}, avg_amount double"
        return PartitionedTable(
            self.folder / "windows", schema, day_partition("window_start")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = shift_day_partitions(
            self.update_hours(batch_df, batch_id), (-1, 0)
        )
        window_totals = (
            self.hours.read(shift_day_partitions(affected_days, (0, 1)))
            .withColumn("hours_in", explode(sequence(lit(0), lit(23))))
            .withColumn("window_start", col("hour_start") - lit(HOUR) * col("hours_in"))
            .filter(day_partition("window_start").isin(affected_days))
            .groupBy("industry", "window_start")
            .agg(*_sum_columns(*self.values()))
            .withColumn("avg_amount", col("total_amount") / col("order_count"))
        )
        self.table.replace(window_totals, batch_id, affected_days)


class IndustryRanking(_IndustryJob):
    """Refreshes the top three industries by magnitude of change after every batch.

    The period boundaries split three hourly buckets. Those are computed from individual orders in the journal, and all
    other hours use stored aggregates, so the ranking is exact without scanning 31 days of orders.
    """

    name = "industry_ranking"
    schema = f"rank_no int, industry string, {_MEANS_SCHEMA}, as_of timestamp_ntz"

    @cached_property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "ranking", self.schema)

    def first_day(self) -> str:
        """Return the first day of the baseline. The clock is monotonic, so earlier days can never affect the result."""
        return min(self._days_ago(BASELINE_DAYS + 1), default="")

    def rank(self, changes: DataFrame) -> DataFrame:
        return get_top_changes(changes).withColumn("as_of", moment(self.clock.now()))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update_hours(batch_df, batch_id)
        periods = Periods(self.clock.now())
        ordered_at = col("ordered_at")
        boundary_hours = [floor_to_period(bound, HOUR) for bound in periods.bounds]
        in_boundary_hour = reduce(
            or_,
            (
                (ordered_at >= hour) & (ordered_at < hour + HOUR)
                for hour in boundary_hours
            ),
        )

        boundary_orders = periods.restrict(
            self.journal.read_days(self._days_ago(0, 1, BASELINE_DAYS + 1)).filter(
                in_boundary_hour
            )
        )
        boundary_totals = self.sum_by_hour(
            boundary_orders, periods.split(count=lit(1), total="amount")
        ).drop("hour_start")
        hourly_totals = self.hours.read(
            self._days_ago(*range(BASELINE_DAYS + 2))
        ).withColumnRenamed("hour_start", "ordered_at")
        measures = periods.split(count="order_count", total="total_amount")
        interior_totals = (
            periods.restrict(hourly_totals.filter(~in_boundary_hour))
            .withColumns(measures)
            .select("industry", *measures)
        )
        totals = (
            interior_totals.unionByName(boundary_totals)
            .groupBy("industry")
            .agg(*_sum_columns(*measures))
        )
        self.table.replace(self.rank(with_period_means(totals)), batch_id)

    def _days_ago(self, *offsets: int) -> set[str]:
        now = self.clock.now()
        return shift_day_partitions(
            [str(now.date())] if now else [], (-offset for offset in offsets)
        )


def union_orders_and_customer_changes(
    orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Union the order and raw customer streams into a single input for `RankingWithCustomers`."""
    return orders.unionByName(
        raw_customers.select(struct("*").alias("record")), allowMissingColumns=True
    )


class RankingWithCustomers(IndustryRanking):
    """Upserts incoming raw customer records into the warehouse's customer table and ranks all industries.

    The ranking is refreshed after every batch, whether it contains orders or customer records.
    """

    name = "industry_changes"
    schema = f"industry string, baseline_orders bigint, recent_orders bigint, {_MEANS_SCHEMA}, rank_no int"

    def prepare(self, stream: DataFrame) -> DataFrame:
        orders = super().prepare(stream.filter(col("record").isNull()))
        return orders.unionByName(
            stream.select("record").dropna(), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        customer_records = batch_df.dropna(subset="record").select("record.*")
        if not customer_records.isEmpty():
            upsert_customers_if_newer(self.warehouse, customer_records)
        super().update(batch_df.filter(col("record").isNull()).drop("record"), batch_id)

    def rank(self, changes: DataFrame) -> DataFrame:
        # An unpartitioned window is safe here: it only ranks the aggregated result, one row per industry.
        rank_window = Window.orderBy(
            magnitude_sort_key("change_in_24_hours").desc_nulls_last(), "industry"
        )
        rank_no = when(
            col("change_in_24_hours").isNotNull(), row_number().over(rank_window)
        )
        column_renames = {
            "baseline_count": "baseline_orders",
            "recent_count": "recent_orders",
        }
        return changes.withColumnsRenamed(column_renames).withColumn("rank_no", rank_no)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
