"""Read snapshots of the order system, with each table stored as a `<table>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from sectorpulse import schemas
from sectorpulse.sources.file_stream import create_file_stream_reader

TABLE_SCHEMAS = {
    "customer_files": schemas.LANDED_FILE,
    "product_files": schemas.LANDED_FILE,
    "order_file_lines": schemas.FILE_LINE,
    "order_messages": schemas.MESSAGE,
    "message_repairs": schemas.REPAIR,
    "raw_customers": schemas.RAW_CUSTOMER,
    "raw_products": schemas.RAW_PRODUCT,
    "customer_master": schemas.CUSTOMER,
    "product_catalog": schemas.PRODUCT,
    "live_orders": schemas.LIVE_ORDER,
}


class Snapshot:
    """Batch and streaming reader for snapshot tables, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, **options: str) -> DataFrame:
        """Stream the table's files, oldest first, passing `options` to the file source."""
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        return create_file_stream_reader(
            self.spark, TABLE_SCHEMAS[table], **options
        ).parquet(pattern)
