"""Command-line interface. Run with `python -m sectorpulse <command>` or through spark-submit."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sectorpulse import schemas
from sectorpulse.analytics.change import top_industries
from sectorpulse.flow import run_pipeline
from sectorpulse.loading.customers import load_new_customers, upsert_customers
from sectorpulse.loading.export import Outbox, export_orders
from sectorpulse.loading.ledger import (
    land_and_audit_customer_files,
    land_and_audit_order_history,
    land_and_audit_product_files,
)
from sectorpulse.loading.orders import archive_orders, compact_orders, load_raw_orders
from sectorpulse.loading.products import upsert_products
from sectorpulse.loading.recovery import recover_orders
from sectorpulse.loading.repairs import RepairLoader
from sectorpulse.loading.setup import set_up_tables, table_inventory
from sectorpulse.plans import discover_plans
from sectorpulse.session import session_builder
from sectorpulse.sources.broker import Topic
from sectorpulse.sources.file_stream import create_file_stream_reader
from sectorpulse.sources.landing import read_csv_files, read_history_lines
from sectorpulse.storage.scratch import create_scratch_folder
from sectorpulse.storage.warehouse import Warehouse
from sectorpulse.streaming.ingest import LiveOrders, order_stream
from sectorpulse.streaming.job import with_processing_time_trigger
from sectorpulse.streaming.live_tables import LiveTables
from sectorpulse.streaming.topic import describe_messages


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    result = options.command(options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)


def list_plans(options: argparse.Namespace) -> None:
    """List the plans that `run` accepts."""
    for name, plan in discover_plans().items():
        print(f"{name:34}{inspect.getdoc(plan).splitlines()[0]}")


def run(options: argparse.Namespace) -> DataFrame:
    """Run one plan on a snapshot folder."""
    plan = discover_plans()[options.plan]
    if options.as_of is None:
        return plan(_get_spark_session(), options.snapshot)
    if "as_of" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{options.plan} does not take --as-of.")
    return plan(_get_spark_session(), options.snapshot, as_of=options.as_of)


def setup(options: argparse.Namespace) -> DataFrame:
    """Create the customer and order tables if they do not exist, and report their row counts."""
    warehouse = _build_warehouse(options)
    set_up_tables(warehouse)
    return table_inventory(warehouse)


def load(options: argparse.Namespace) -> None:
    """Land customer, product and history files, record them in the audit ledger, and load them into their tables."""
    warehouse = _build_warehouse(options)
    if options.customers:
        land_and_audit_customer_files(
            warehouse, read_csv_files(warehouse.spark, options.customers)
        )
        load_customers = (
            upsert_customers if options.update_customers else load_new_customers
        )
        load_customers(warehouse, warehouse.raw_customers.read())
    if options.products:
        land_and_audit_product_files(
            warehouse, read_csv_files(warehouse.spark, options.products)
        )
        upsert_products(warehouse, warehouse.raw_products.read())
    if options.history:
        land_and_audit_order_history(
            warehouse, read_history_lines(warehouse.spark, options.history)
        )
        load_raw_orders(warehouse)


def ingest(options: argparse.Namespace) -> None:
    """Stream order messages into the curated table."""
    LiveOrders(_build_warehouse(options)).start(
        _read_message_stream(options), options.every
    ).awaitTermination()


def live(options: argparse.Namespace) -> None:
    """Stream updates to the ranking, hourly totals, sessions, alerts and industry history tables in `curated`."""
    warehouse = _build_warehouse(options)
    warehouse.raw_customers.folder.make()
    customer_stream = create_file_stream_reader(
        warehouse.spark, schemas.RAW_CUSTOMER
    ).parquet(warehouse.raw_customers.folder.path)
    LiveTables(warehouse).run(
        order_stream(_read_message_stream(options)), customer_stream, options.every
    )


def sql(options: argparse.Namespace) -> DataFrame:
    """Register the warehouse tables in the catalog and run a SQL statement against them."""
    warehouse = _build_warehouse(options)
    for table in (
        warehouse.ledger,
        warehouse.customers,
        warehouse.products,
        warehouse.orders,
    ):
        table.taken()
    LiveTables(warehouse).publish()
    return warehouse.spark.sql(options.statement)


def tail(options: argparse.Namespace) -> None:
    """Print every message in the topic, starting from the earliest offset."""

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        for message in batch_df.toLocalIterator():
            print(
                message.partition_id,
                message.offset_no,
                message.status,
                message.message_text or "",
                sep="\t",
            )

    writer = with_processing_time_trigger(
        describe_messages(_read_message_stream(options)).writeStream.foreachBatch(
            print_batch
        ),
        options.every,
    )
    writer.start(
        checkpointLocation=create_scratch_folder(_get_spark_session()).path
    ).awaitTermination()


def rank(options: argparse.Namespace) -> DataFrame:
    """Rank the three industries with the largest change, using the warehouse tables."""
    warehouse = _build_warehouse(options)
    as_of = options.as_of or LiveOrders(warehouse).clock.now()
    return top_industries(warehouse.orders.read(), warehouse.customers.read(), as_of)


def flow(options: argparse.Namespace) -> DataFrame:
    """Run the full pipeline: set up tables, load customers, ingest pending messages and rank industries."""
    customer_files = read_csv_files(_get_spark_session(), options.customers)
    return run_pipeline(
        _build_warehouse(options),
        customer_files,
        _read_message_stream(options),
        as_of=options.as_of,
    )


def recover(options: argparse.Namespace) -> DataFrame:
    """Load rejected orders whose free-text timestamp can be parsed."""
    return recover_orders(_build_warehouse(options))


def repair(options: argparse.Namespace) -> DataFrame:
    """Replay quarantined messages that operators have corrected, and report the outcome for each message."""
    loader = RepairLoader(_build_warehouse(options))
    loader.replay(
        _get_spark_session().read.schema(schemas.REPAIR).parquet(options.repairs)
    )
    return loader.outcomes()


def archive(options: argparse.Namespace) -> None:
    """Move the orders that the ranking no longer needs to curated.live_orders_archive."""
    print("Archived days:", *archive_orders(_build_warehouse(options), options.as_of))


def compact(options: argparse.Namespace) -> None:
    """Compact the day partitions of the order table that have small files or replayed rows."""
    print("Rewritten days:", *compact_orders(_build_warehouse(options), options.days))


def superseded(options: argparse.Namespace) -> None:
    """List the files and folders of the three catalog tables that updates and compactions have replaced."""
    warehouse = _build_warehouse(options)
    for table in (warehouse.customers, warehouse.products, warehouse.orders):
        for path in table.superseded():
            print(path)


def export(options: argparse.Namespace) -> None:
    """Write the curated orders as history files."""
    print(
        "Written to",
        export_orders(_build_warehouse(options).orders.read(), options.target),
    )


def publish(options: argparse.Namespace) -> None:
    """Encode the curated orders as events in an outbox, and send them if a broker is given."""
    outbox = Outbox(_get_spark_session(), options.outbox)
    outbox.add(_build_warehouse(options).orders.read())
    if options.servers:
        outbox.send(_build_topic(options))


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _get_spark_session(), options.warehouse, catalog_prefix=options.catalog_prefix
    )


def _build_topic(options: argparse.Namespace) -> Topic:
    broker_options = (
        json.loads(options.broker_options.read_text("utf-8"))
        if options.broker_options
        else {}
    )
    return Topic(options.servers, options.topic, broker_options)


def _read_message_stream(options: argparse.Namespace) -> DataFrame:
    if bool(options.servers) == bool(options.messages):
        raise SystemExit("Give either --servers or --messages.")
    if options.servers:
        return _build_topic(options).stream(_get_spark_session())
    return create_file_stream_reader(_get_spark_session(), schemas.MESSAGE).parquet(
        options.messages
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, output_args, as_of_args, broker_args, trigger_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse_args.add_argument(
        "--catalog-prefix", default="", help="put before the database names"
    )
    output_args.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    as_of_args.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="end of the periods (default: latest arrival)",
    )
    broker_args.add_argument("--servers", help="the broker's host:port list")
    broker_args.add_argument("--topic", default=Topic.name)
    broker_args.add_argument(
        "--broker-options",
        type=Path,
        help="JSON file with connector options and credentials",
    )
    trigger_args.add_argument(
        "--every",
        type=_parse_seconds,
        help="seconds between batches (default: catch up and stop)",
    )
    source_args = argparse.ArgumentParser(add_help=False, parents=[broker_args])
    source_args.add_argument(
        "--messages", help="folder of Parquet files to read in place of a broker"
    )

    parser = argparse.ArgumentParser(
        prog="sectorpulse", description="Order ingestion and industry analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", list_plans)
    run_parser = add_command("run", run, as_of_args, output_args)
    run_parser.add_argument("plan", choices=discover_plans(), metavar="plan")
    run_parser.add_argument(
        "snapshot", help="folder with one <table>.parquet per table"
    )
    add_command("setup", setup, warehouse_args, output_args)
    load_parser = add_command("load", load, warehouse_args)
    for dataset in ("customers", "products", "history"):
        load_parser.add_argument(f"--{dataset}", nargs="+", metavar="FOLDER")
    load_parser.add_argument(
        "--update-customers",
        action="store_true",
        help="also update customers that are known",
    )
    add_command("ingest", ingest, warehouse_args, source_args, trigger_args)
    add_command("live", live, warehouse_args, source_args, trigger_args)
    add_command("sql", sql, warehouse_args, output_args).add_argument("statement")
    add_command("tail", tail, source_args, trigger_args)
    add_command("rank", rank, warehouse_args, as_of_args, output_args)
    flow_parser = add_command(
        "flow", flow, warehouse_args, source_args, as_of_args, output_args
    )
    flow_parser.add_argument("--customers", nargs="+", metavar="FOLDER", required=True)
    add_command("recover", recover, warehouse_args, output_args)
    add_command("repair", repair, warehouse_args, output_args).add_argument(
        "repairs", help="Parquet folder of corrected payloads"
    )
    add_command("archive", archive, warehouse_args, as_of_args)
    add_command("compact", compact, warehouse_args).add_argument(
        "--days", nargs="+", metavar="YYYY-MM-DD"
    )
    add_command("superseded", superseded, warehouse_args)
    add_command("export", export, warehouse_args).add_argument(
        "target", help="folder for the files"
    )
    add_command("publish", publish, warehouse_args, broker_args).add_argument(
        "outbox", help="folder for the events"
    )
    return parser
