"""Test helpers for building snapshots and comparing results with the DuckDB reference queries."""

import io
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sectorpulse.plans import load_expected_sql

TEXT = pa.string()
TIME = pa.timestamp("us")
LONG = pa.int64()
DOUBLE = pa.float64()
ORDER_LINES_TYPE = pa.list_(
    pa.struct({"product_id": TEXT, "volume": pa.int32(), "price": DOUBLE})
)
FILE_COLUMNS = {"file_path": TEXT, "landed_at": TIME, "csv_text": TEXT}
LINEAGE_COLUMNS = {"source_file": TEXT, "landed_at": TIME}
TABLE_SCHEMAS = {
    "customer_files": FILE_COLUMNS,
    "product_files": FILE_COLUMNS,
    "order_file_lines": {"file_path": TEXT, "line_no": LONG, "line_text": TEXT},
    "order_messages": {
        "partition_id": LONG,
        "offset_no": LONG,
        "enqueued_at": TIME,
        "payload": pa.binary(),
    },
    "message_repairs": {
        "repair_id": LONG,
        "partition_id": LONG,
        "offset_no": LONG,
        "repaired_at": TIME,
        "payload": pa.binary(),
    },
    "raw_customers": {
        "record_id": LONG,
        "customer_id": TEXT,
        "company_name": TEXT,
        "specialized_industries": TEXT,
        **LINEAGE_COLUMNS,
    },
    "raw_products": {
        "record_id": LONG,
        "product_id": TEXT,
        "product_name": TEXT,
        "price": TEXT,
        **LINEAGE_COLUMNS,
    },
    "customer_master": {
        "customer_id": TEXT,
        "company_name": TEXT,
        "specialized_industries": pa.list_(TEXT),
    },
    "product_catalog": {"product_id": TEXT, "product_name": TEXT, "price": DOUBLE},
    "live_orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_lines": ORDER_LINES_TYPE,
        "amount": DOUBLE,
        "ordered_at": TIME,
        "enqueued_at": TIME,
    },
}


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure at a chosen step."""


def stop(*arguments: object, **options: object) -> None:
    raise InjectedFailure("stopped by the test")


def make_order_json(order_id: str, timestamp: str, amount: float = 1) -> str:
    """Return a JSON order for customer "c" with no order lines."""
    order = {
        "order_id": order_id,
        "customer_id": "c",
        "order_lines": [],
        "amount": amount,
        "timestamp": timestamp,
    }
    return json.dumps(order)


def write_table(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = TABLE_SCHEMAS[table]
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        temp_path,
    )
    temp_path.rename(path)


def write_snapshot(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write a snapshot with the given rows and return its path. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def query_snapshot(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a snapshot and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def run_named_query(folder: str, name: str) -> list[tuple]:
    """Run one of the library's DuckDB reference queries and return its rows."""
    return query_snapshot(folder, load_expected_sql(name))[1]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, plan_name: str, folder: str) -> int:
    """Assert that the result matches the plan's reference query on that query's columns; return the row count."""
    columns, expected = query_snapshot(folder, load_expected_sql(plan_name))
    assert result_df.columns[: len(columns)] == columns
    assert_same_rows(collect_sorted_rows(result_df, *columns), expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_sql_executions(spark: SparkSession) -> list:
    """Return the session's recent SQL executions from Spark's status store, oldest first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)


@contextmanager
def recorded_executions(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the SQL executions that ran inside the block."""
    previous = get_sql_executions(spark)
    executions = []
    last_id = previous[len(previous) - 1].executionId() if len(previous) else -1
    yield executions
    executions += takewhile(
        lambda execution: execution.executionId() > last_id,
        reversed(get_sql_executions(spark)),
    )


def count_scanned_rows(spark: SparkSession, executions: list) -> int:
    """Count the rows that the given SQL executions read from Parquet files."""
    return count_output_rows(spark, executions, "Scan parquet")


def count_output_rows(
    spark: SparkSession, executions: list, operator_prefix: str
) -> int:
    """Count the rows output by the executions' operators whose name starts with `operator_prefix`."""
    store = spark._jsparkSession.sharedState().statusStore()
    converters = spark._jvm.scala.jdk.javaapi.CollectionConverters
    counts = {}
    for execution in executions:
        values = store.executionMetrics(execution.executionId()).mkString("\0")
        values = dict(entry.split(" -> ", 1) for entry in values.split("\0") if entry)
        for node in converters.asJava(
            store.planGraph(execution.executionId()).allNodes()
        ):
            for metric in (
                converters.asJava(node.metrics())
                if node.name().startswith(operator_prefix)
                else ()
            ):
                if metric.name() == "number of output rows":
                    counts[metric.accumulatorId()] = int(
                        values.get(str(metric.accumulatorId()), "0").replace(",", "")
                    )
    return sum(counts.values())


def get_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with doubles last in the sort key, so that rounding errors do not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (
                (value is not None, value)
                if isinstance(value, (int, str))
                else _text_sort_key(value)
            )
            for value in row
        ]
        return exact_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _text_sort_key(value: object) -> tuple:
    return value is not None, "" if isinstance(value, float) else str(value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
