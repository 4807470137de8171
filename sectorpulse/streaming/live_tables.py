"""Orchestration of the streaming jobs that maintain and publish a warehouse's live tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from sectorpulse.storage.warehouse import Warehouse
from sectorpulse.streaming.customers import (
    AmountAlerts,
    CustomerSessions,
    IndustryHistory,
)
from sectorpulse.streaming.industries import IndustryHourly, IndustryRanking
from sectorpulse.streaming.job import SharedOrderStream

# For each table, the time column to group by and the column to sum when reconciling two copies of it.
CONTROL_TOTAL_COLUMNS = {
    IndustryRanking: ("as_of", "last_24_hours_avg_price"),
    IndustryHourly: ("hour_start", "total_amount"),
    CustomerSessions: ("session_start", "total_amount"),
    AmountAlerts: ("enqueued_at", "amount"),
    IndustryHistory: ("valid_from", "version_no"),
}


class LiveTables:
    """Maintains the curated industry_ranking, industry_hourly, customer_sessions, amount_alerts and industry_history.

    Jobs that consume orders share one stream and checkpoint. A job that already has a checkpoint from a standalone
    run resumes from it as a separate query.
    """

    def __init__(
        self, warehouse: Warehouse, customers: Callable[[], DataFrame] | None = None
    ):
        self.warehouse = warehouse
        self.jobs = [
            job_cls(warehouse, customers=customers or warehouse.customers.read)
            for job_cls in CONTROL_TOTAL_COLUMNS
        ]

    def publish(self) -> None:
        """Register the current tables in this session's catalog without starting a stream."""
        for job in self.jobs:
            job.publish()

    @contextmanager
    def running(
        self,
        orders: DataFrame,
        raw_customers: DataFrame,
        every: timedelta | None = None,
    ) -> Iterator[list[StreamingQuery]]:
        """Start or resume all streaming queries, and stop them when the context exits."""
        shared_jobs = [
            job
            for job in self.jobs
            if not isinstance(job, IndustryHistory) and not job.checkpoint.names()
        ]
        jobs_to_start = [job for job in self.jobs if job not in shared_jobs]
        if shared_jobs:
            jobs_to_start.append(SharedOrderStream(self.warehouse, shared_jobs))
        with ExitStack() as stack:
            queries = []
            for job in jobs_to_start:
                queries.append(
                    job.start(
                        raw_customers if isinstance(job, IndustryHistory) else orders,
                        every,
                    )
                )
                stack.callback(queries[-1].stop)
            yield queries

    def run(
        self,
        orders: DataFrame,
        raw_customers: DataFrame,
        every: timedelta | None = None,
    ) -> None:
        """Process the backlog of both streams and return, or run with trigger interval `every` until a query fails."""
        with self.running(orders, raw_customers, every) as queries:
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]

    def control_totals(self) -> DataFrame:
        """Return the row count and control total per table and date, reading each table through the catalog."""
        summaries = (
            self.warehouse.spark.table(self.warehouse.curated_name(job_cls.name))
            .groupBy(
                lit(f"curated.{job_cls.name}").alias("table_name"),
                col(time_col).cast("date").alias("row_date"),
            )
            .agg(
                count("*").alias("row_count"),
                F.sum(value_col).cast("double").alias("control_total"),
            )
            for job_cls, (time_col, value_col) in CONTROL_TOTAL_COLUMNS.items()
        )
        return reduce(DataFrame.union, summaries)
