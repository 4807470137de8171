"""An incrementally maintained daily industry summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from sectorpulse.analytics.membership import compute_daily_totals
from sectorpulse.functions.times import day_partition
from sectorpulse.storage.partitioned import PartitionedTable
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.warehouse import Warehouse

_SUMMARY_SCHEMA = "industry string, order_date date, order_count bigint, total_amount double, last_load int"


class IndustryDailySummary:
    """Order count and amount per industry and date. A late-arriving order updates only its own date partition."""

    def __init__(self, warehouse: Warehouse):
        self.table = PartitionedTable(
            warehouse.curated / "industry_daily",
            _SUMMARY_SCHEMA,
            day_partition("order_date"),
        )

    def merge(self, load_no: int, orders: DataFrame, customers: DataFrame) -> None:
        """Merge a load into the summary, skipping it if already merged. Load numbers must be consecutive from 1.

        Split loads by `enqueued_at` so that all duplicates of an order fall into the same load.
        """
        latest_version = self.table.versions.latest()
        last_load_no = latest_version.number if latest_version else 0
        if load_no > last_load_no + 1:
            raise ValueError(
                f"Load {last_load_no + 1} must be merged before load {load_no}."
            )
        if load_no <= last_load_no:
            return
        with staged(
            compute_daily_totals(orders, customers).withColumn(
                "last_load", lit(load_no)
            )
        ) as new_totals:
            existing_totals = self.table.read(
                new_totals.agg(collect_set(self.table.label)).first()[0]
            )
            sums = [F.sum(name).alias(name) for name in ("order_count", "total_amount")]
            grouped = existing_totals.unionByName(new_totals).groupBy(
                "industry", "order_date"
            )
            self.table.replace(
                grouped.agg(*sums, F.max("last_load").alias("last_load")), load_no
            )

    def read(self) -> DataFrame:
        avg_amount = (col("total_amount") / col("order_count")).alias("avg_amount")
        return self.table.read().select(
            "industry",
            "order_date",
            "order_count",
            "total_amount",
            avg_amount,
            "last_load",
        )
