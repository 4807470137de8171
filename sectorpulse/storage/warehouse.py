"""Table definitions and locations for the raw, cleansed and curated layers, and for rejected records."""

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from sectorpulse import schemas
from sectorpulse.session import PARTITION_SETTINGS, default_settings
from sectorpulse.storage.files import Folder
from sectorpulse.storage.scratch import create_scratch_folder
from sectorpulse.storage.tables import (
    ArchivingTable,
    DailyPartitioning,
    CatalogTable,
    FolderTable,
    sql_location,
)

ORDER_DAY = DailyPartitioning("order_day", time="ordered_at")


class Warehouse:
    """The tables under one root folder. Missing tables are created on first use.

    The three layers default to subfolders of `root`, and each location can be overridden. `catalog_prefix` is
    prepended to the database names `raw`, `cleansed` and `curated`, so that several warehouses can share one catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        raw: str | None = None,
        cleansed: str | None = None,
        curated: str | None = None,
        catalog_prefix: str = "",
    ):
        if not re.fullmatch(r"\w*", catalog_prefix, re.ASCII):
            raise ValueError(
                f"A catalog prefix has only letters, digits and underscores: {catalog_prefix!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self.raw = Folder(spark, raw) if raw else self.root / "raw"
        self.cleansed = Folder(spark, cleansed) if cleansed else self.root / "cleansed"
        self.curated = Folder(spark, curated) if curated else self.root / "curated"
        self.rejected = self.root / "rejected"
        self.checkpoints = self.root / "checkpoints"
        self.catalog_prefix = catalog_prefix

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with unique database names. Its files are kept until the application ends."""
        return cls(
            spark,
            create_scratch_folder(spark).path,
            catalog_prefix=f"tmp_{uuid.uuid4().hex[:12]}_",
        )

    @cached_property
    def raw_customers(self) -> FolderTable:
        """Raw customers. As in `raw_products`, `record_no` is the position in the landing file (null for initial loads)."""
        return FolderTable(
            self.raw / "customers",
            f"{schemas.RAW_CUSTOMER}, record_no bigint",
            ["record_id"],
        )

    @cached_property
    def raw_products(self) -> FolderTable:
        return FolderTable(
            self.raw / "products",
            f"{schemas.RAW_PRODUCT}, record_no bigint",
            ["record_id"],
        )

    @cached_property
    def raw_orders(self) -> FolderTable:
        return FolderTable(
            self.raw / "orders",
            f"{schemas.ORDER}, file_path string, line_no bigint",
            ["order_id"],
        )

    @cached_property
    def customers(self) -> CatalogTable:
        """The `cleansed.customer` table. Streamed rows store their source position to resolve conflicting updates."""
        name = f"{self._database('cleansed', self.cleansed)}.customer"
        schema = f"{schemas.CUSTOMER}, landed_at timestamp_ntz, file_path string, record_no bigint, record_id bigint"
        return CatalogTable(
            name, self.cleansed / "customer", schema, ["customer_id"]
        ).create()

    @cached_property
    def products(self) -> CatalogTable:
        """The `cleansed.product` table."""
        name = f"{self._database('cleansed', self.cleansed)}.product"
        return CatalogTable(
            name, self.cleansed / "product", schemas.PRODUCT, ["product_id"]
        ).create()

    @cached_property
    def orders(self) -> ArchivingTable:
        """curated.live_orders, partitioned by order day. Streamed rows keep their message's position."""
        name = f"{self._database('curated', self.curated)}.live_orders"
        schema = f"{schemas.LIVE_ORDER}, partition_id bigint, offset_no bigint"
        folder = self.curated / "live_orders"
        archive_folder = self.curated / "live_orders_archive"
        return ArchivingTable(
            name, folder, schema, ["order_id"], ORDER_DAY, archive_folder
        ).create()

    @cached_property
    def ledger(self) -> CatalogTable:
        """raw.landed_files: what became of every file of the landing area."""
        name = f"{self._database('raw', self.raw)}.landed_files"
        return CatalogTable(
            name,
            self.raw / "landed_files",
            schemas.LEDGER_ENTRY,
            ["dataset", "file_path"],
        ).create()

    @cached_property
    def quarantine(self) -> FolderTable:
        """Messages that could not be decoded, with their original bytes."""
        schema = f"{schemas.MESSAGE}, reason string"
        return FolderTable(
            self.rejected / "order_messages", schema, ["partition_id", "offset_no"]
        )

    @cached_property
    def rejected_lines(self) -> FolderTable:
        """Lines from order history files that could not be decoded."""
        schema = f"{schemas.FILE_LINE}, reason string"
        return FolderTable(
            self.rejected / "order_file_lines", schema, ["file_path", "line_no"]
        )

    @cached_property
    def rejected_customers(self) -> FolderTable:
        return FolderTable(
            self.rejected / "raw_customers",
            f"{schemas.RAW_CUSTOMER}, reason string",
            ["record_id"],
        )

    @cached_property
    def rejected_products(self) -> FolderTable:
        return FolderTable(
            self.rejected / "raw_products",
            f"{schemas.RAW_PRODUCT}, reason string",
            ["record_id"],
        )

    @cached_property
    def rejected_customer_files(self) -> FolderTable:
        return self._rejected_csv("customer_files")

    @cached_property
    def rejected_product_files(self) -> FolderTable:
        return self._rejected_csv("product_files")

    def publish(self, name: str, query: str) -> None:
        """Publish `query` as the view `curated.<name>`. The update is atomic for readers."""
        view_name = self.curated_name(name)
        ddl_command = (
            "ALTER VIEW" if self.spark.catalog.tableExists(view_name) else "CREATE VIEW"
        )
        with default_settings(self.spark, PARTITION_SETTINGS):
            self.spark.sql(f"{ddl_command} {view_name} AS {query}")

    def curated_name(self, name: str) -> str:
        """Return the qualified name of a table in the curated layer."""
        return f"{self._database('curated', self.curated)}.{name}"

    def _rejected_csv(self, name: str) -> FolderTable:
        """Return a table of rejected CSV records. A `record_no` of 0 means the whole file was rejected."""
        schema = "file_path string, record_no bigint, record_text string, reason string"
        return FolderTable(self.rejected / name, schema, ["file_path", "record_no"])

    def _database(self, layer: str, folder: Folder) -> str:
        name = self.catalog_prefix + layer
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_location(folder)}"
        )
        return name
