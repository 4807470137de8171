"""Folder-backed Parquet tables, optionally registered in the catalog. Each table supports one writer at a time."""

import secrets
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sectorpulse.functions.columns import conform_to_schema, create_empty_df
from sectorpulse.functions.times import day_partition
from sectorpulse.operators.joins import KeyFilter
from sectorpulse.session import (
    PARTITION_SETTINGS,
    SMALL_SPLIT_SETTINGS,
    UNSHUFFLED_WRITE_SETTINGS,
    default_settings,
)
from sectorpulse.storage.files import Folder
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.versions import VersionStore

MIN_FILE_ROWS = 1000

_INITIAL_LOAD_MARKER = "_TAKEN_OVER"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_APPLIED_REWRITE_KEY = "sectorpulse.followed_rewrite"


class DailyPartitioning(NamedTuple):
    """Daily partition spec: the partition column `name` holds the date of the timestamp column `time`."""

    name: str
    time: str


class FolderTable:
    """An append-only table whose rows are identified by `keys`."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        by_day: DailyPartitioning | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.by_day = by_day
        self._next_batch_id: int | None = None

    def read(self) -> DataFrame:
        self.folder.make()
        return self.spark.read.schema(self._stored_schema()).parquet(self.folder.path)

    def read_days(self, days: Iterable[str]) -> DataFrame:
        """Read the given day partitions, omitting the partition column. Files in other partitions are not listed."""
        partition_names = sorted(
            {f"{self.by_day.name}={day}" for day in days}.intersection(
                self.folder.names()
            )
        )
        if not partition_names:
            return create_empty_df(self.spark, self.schema)
        with default_settings(self.spark, PARTITION_SETTINGS):
            return self.spark.read.schema(self.schema).parquet(
                *((self.folder / name).path for name in partition_names)
            )

    def append(self, df: DataFrame, shuffle: bool = True) -> None:
        """Append `df`. If `shuffle` is false, each task writes one file for every day in its input."""
        partition_col = self.by_day.name if self.by_day else None
        writer = self._laid_out(df, shuffle).write.option(
            _ATTEMPT_ID_KEY, _new_attempt_id()
        )
        with default_settings(self.spark, PARTITION_SETTINGS | self._split_settings()):
            writer.parquet(self.folder.path, mode="append", partitionBy=partition_col)

    def taken(self, days: Iterable[str] | None = None) -> DataFrame:
        """Return the existing rows to deduplicate against, optionally limited to `days`."""
        return self.read() if days is None else self.read_days(days)

    def add_missing(
        self, df: DataFrame, days: Iterable[str] | None = None, shuffle: bool = True
    ) -> None:
        """Append only the rows whose keys are not in the table, making reruns idempotent.

        Pass `days` to limit the lookup when duplicates can only be in those partitions. Only key columns are compared,
        so rows that already exist can be filtered out at scan time.
        """
        existing_keys = self.taken(days).select(*self.keys)
        if existing_keys.isEmpty():
            self.append(df, shuffle)
            return
        incoming_keys = df.select(*self.keys).distinct()
        candidate_keys = KeyFilter(df, self.keys)(existing_keys).distinct()
        with staged(
            incoming_keys.join(candidate_keys, self.keys, "left_anti")
        ) as new_keys:
            prefiltered_df = (
                df.limit(0)
                if new_keys.isEmpty()
                else KeyFilter(new_keys, self.keys)(df)
            )
            join_condition = [
                prefiltered_df[key].eqNullSafe(new_keys[key]) for key in self.keys
            ]
            self.append(
                prefiltered_df.join(new_keys, join_condition, "left_semi"), shuffle
            )

    def append_batch(
        self, df: DataFrame, batch_id: int, days: Collection[str] | None = None
    ) -> None:
        """Append a micro-batch of new keys exactly once.

        Only the first batch after startup or a failure can be a replay, so only it is checked against existing keys.
        The shuffle by day is skipped if the batch is large enough to fill several files for each of its `days`.
        """
        files_per_day = df.count() // (MIN_FILE_ROWS * len(days)) if days else 0
        shuffle = files_per_day < 2
        df = df if shuffle else df.coalesce(files_per_day)
        is_new_batch = batch_id == self._next_batch_id
        self._next_batch_id = None
        if is_new_batch:
            self.append(df, shuffle)
        else:
            self.add_missing(df, days, shuffle)
        self._next_batch_id = batch_id + 1

    def take_over(self, df: DataFrame, shuffle: bool = True) -> None:
        """Run the initial load, writing `df` as is. Once it has succeeded, later calls are no-ops.

        Input already clustered by day needs no `shuffle`, unless the join against existing rows repartitions it.
        """
        if not self.folder.is_marked(_INITIAL_LOAD_MARKER):
            self.add_missing(df, shuffle=shuffle or not self.taken().isEmpty())
            self.folder.mark(_INITIAL_LOAD_MARKER)

    def _stored_schema(self) -> str:
        return (
            f"{self.schema}, {self.by_day.name} string" if self.by_day else self.schema
        )

    def _split_settings(self) -> dict[str, str]:
        """Use small input splits to avoid spills when rows are sorted by day for a shuffle or a partitioned write."""
        return SMALL_SPLIT_SETTINGS if self.by_day else {}

    def _laid_out(self, df: DataFrame, shuffle: bool = True) -> DataFrame:
        df = df.select(*conform_to_schema(self.schema, df.columns))
        if not self.by_day:
            return df
        df = df.withColumn(self.by_day.name, day_partition(self.by_day.time))
        # Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
        return df.hint("rebalance", self.by_day.name) if shuffle else df


class CatalogTable(FolderTable):
    """An external table that can be queried by name in SQL.

    Parquet cannot be updated in place. Each rewrite creates a new version under `_rewrites`, and the catalog location
    is updated after it commits, so an interrupted run leaves the old data visible. The folders are the source of truth
    for the current version, so the table can be recovered in a new catalog.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        by_day: DailyPartitioning | None = None,
    ):
        super().__init__(folder, schema, keys, by_day)
        self.name = name
        self._rewrites = VersionStore(folder / "_rewrites")
        self._followed = -1

    def create(self) -> Self:
        """Create the table if it does not exist, picking up any data in its folder that matches its layout."""
        partition_clause = f"PARTITIONED BY ({self.by_day.name})" if self.by_day else ""
        self.folder.make()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._stored_schema()}) "
            f"USING parquet {partition_clause} LOCATION {sql_location(self.folder)}"
        )
        self._check_location()
        if self.by_day:
            self.spark.catalog.recoverPartitions(self.name)
        self._followed = int(
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                _APPLIED_REWRITE_KEY, -1
            )
        )
        self._follow_rewrites()
        return self

    def read(self) -> DataFrame:
        self._follow_rewrites()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_days(self, days: Iterable[str]) -> DataFrame:
        return (
            self.read()
            .filter(col(self.by_day.name).isin(list(days)))
            .drop(self.by_day.name)
        )

    def append(self, df: DataFrame, shuffle: bool = True) -> None:
        self._follow_rewrites()
        self.spark.catalog.refreshTable(self.name)
        target = f"{self.name} WITH ('{_ATTEMPT_ID_KEY}' = '{_new_attempt_id()}')"
        settings = PARTITION_SETTINGS if shuffle else UNSHUFFLED_WRITE_SETTINGS
        with default_settings(self.spark, settings | self._split_settings()):
            self.spark.sql(
                f"INSERT INTO {target} SELECT * FROM {{rows}}",
                rows=self._laid_out(df, shuffle),
            )

    def rewrite(self, df: DataFrame, days: Sequence[str] = ()) -> None:
        """Overwrite the table with `df`. If it is partitioned, overwrite only `days` and the partitions in `df`."""
        partition_col = self.by_day.name if self.by_day else None
        with self._rewrites.writing(self._rewrites.next_number()) as folder:
            with default_settings(
                self.spark, PARTITION_SETTINGS | self._split_settings()
            ):
                self._laid_out(df).write.parquet(
                    folder.path, mode="append", partitionBy=partition_col
                )
            for empty_partition in {
                f"{partition_col}={day}" for day in days
            }.difference(folder.names()):
                (folder / empty_partition).make()
        self._follow_rewrites()

    def merge(self, df: DataFrame) -> None:
        """Upsert new and changed rows from `df`, which must have one row per key. Skip the write if there are none."""
        with staged(df.subtract(self.read().select(*df.columns))) as changed_df:
            if not changed_df.isEmpty():
                self.upsert(changed_df)

    def superseded(self) -> list[str]:
        """Return the files and folders superseded by rewrites. They are safe to delete while no job is running."""
        rewrites = list(self._rewrites.newest_first())
        if self.by_day:
            folders_by_day = _partition_folders_by_day(
                [*(version.folder for version in rewrites), self.folder]
            )
            stale_entries = [
                folder for folders in folders_by_day.values() for folder in folders[1:]
            ]
        else:
            rewrites = rewrites[:1]
            stale_entries = [
                self.folder / name
                for name in self.folder.names()
                if rewrites and name[0] not in "._"
            ]
        return [
            entry.path for entry in stale_entries + self._rewrites.all_except(rewrites)
        ]

    def upsert(self, df: DataFrame, lookup_days: Iterable[str] | None = None) -> None:
        """Upsert `df` by key, rewriting only the affected partitions.

        Pass `lookup_days` to limit the search when matching rows are known to be in those partitions.
        """
        existing_df = (
            self.read() if lookup_days is None else self.read_days(lookup_days)
        )
        days = []
        if self.by_day:
            matched_df = KeyFilter(df, self.keys)(existing_df).join(
                df, self.keys, "left_semi"
            )
            affected_days_df = matched_df.unionByName(
                df, allowMissingColumns=True
            ).select(day_partition(self.by_day.time))
            days = [day for (day,) in affected_days_df.distinct().collect()]
            existing_df = self.read_days(days)
        unchanged_df = existing_df.join(df, self.keys, "left_anti")
        self.rewrite(unchanged_df.unionByName(df, allowMissingColumns=True), days)

    def _check_location(self) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        if not f"{unquote(location)}/".startswith(
            f"{unquote(self.folder.qualified())}/"
        ):
            raise ValueError(
                f"{self.name} already exists at {location}, not under {self.folder.path}."
            )

    def _follow_rewrites(self) -> None:
        """Apply pending rewrites to the catalog, including those from an interrupted run or another session."""
        pending = list(
            takewhile(
                lambda version: version.number > self._followed,
                self._rewrites.newest_first(),
            )
        )
        if pending:
            self._point_at([version.folder for version in pending])
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_APPLIED_REWRITE_KEY}' = '{pending[0].number}')"
            )
            self._followed = pending[0].number

    def _point_at(self, folders_newest_first: list[Folder]) -> None:
        if not self.by_day:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {sql_location(folders_newest_first[0])}"
            )
            return
        locations = {
            f"PARTITION ({self.by_day.name} = '{day}')": sql_location(folders[0])
            for day, folders in _partition_folders_by_day(folders_newest_first).items()
        }
        if locations:
            partition_clauses = " ".join(
                f"{partition} LOCATION {location}"
                for partition, location in locations.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )
        for partition, location in locations.items():
            self.spark.sql(
                f"ALTER TABLE {self.name} {partition} SET LOCATION {location}"
            )


class ArchivingTable(CatalogTable):
    """A catalog table with an `archive` of the same layout for old rows. Deduplication includes archived keys."""

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        by_day: DailyPartitioning,
        archive_folder: Folder,
    ):
        super().__init__(name, folder, schema, keys, by_day)
        self._archive_folder = archive_folder

    @cached_property
    def archive(self) -> CatalogTable:
        return CatalogTable(
            f"{self.name}_archive",
            self._archive_folder,
            self.schema,
            self.keys,
            self.by_day,
        ).create()

    def archived(self, days: Iterable[str] | None = None) -> DataFrame:
        """Return archived rows, optionally limited to `days`, without creating the archive if it is missing."""
        return (
            self.archive.taken(days)
            if self._archive_folder.names()
            else create_empty_df(self.spark, self.schema)
        )

    def taken(self, days: Iterable[str] | None = None) -> DataFrame:
        """Return the table's rows plus the key columns of archived rows."""
        return (
            super()
            .taken(days)
            .unionByName(
                self.archived(days).select(*self.keys), allowMissingColumns=True
            )
        )


def _new_attempt_id() -> int:
    """Generate a random attempt ID so that each append gets its own staging folder under `_temporary`.

    By default all jobs share one folder, so a job commit also publishes task output left behind by a killed job.
    """
    return 1 + secrets.randbits(30)


def _partition_folders_by_day(parents: Sequence[Folder]) -> dict[str, list[Folder]]:
    """Group partition folders by day, preserving the order of `parents`."""
    folders_by_day = defaultdict(list)
    for parent in parents:
        for name in parent.names():
            if day := unquote(name.partition("=")[2]):
                folders_by_day[day].append(parent / name)
    return folders_by_day


def sql_location(folder: Folder) -> str:
    """Return the folder's absolute path as a SQL string literal."""
    return "'" + folder.qualified().replace("\\", "\\\\").replace("'", "\\'") + "'"
