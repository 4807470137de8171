"""Output tables, usually partitioned by day, that are updated by overwriting whole partitions."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from sectorpulse.functions.columns import conform_to_schema, create_empty_df
from sectorpulse.functions.times import HOUR
from sectorpulse.session import PARTITION_SETTINGS, default_settings
from sectorpulse.storage.files import Folder
from sectorpulse.storage.scratch import staged
from sectorpulse.storage.versions import Version, VersionStore

_DEFAULT_PARTITION = "all"
_FILLED, _EMPTIED = "part", ".emptied"


class PartitionedTable:
    """A plain Parquet table partitioned by the `label` expression, or stored as one partition if `label` is omitted.

    Works like Spark's dynamic partition overwrite, except that new partitions are written to a version directory and
    committed atomically. Partition values (labels) may contain only letters, digits, `-` and `_`.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        label: Column | None = None,
        grace: timedelta = HOUR,
    ):
        self.spark = folder.spark
        self.schema = schema
        self.label = label
        self.grace = grace
        self.versions = VersionStore(folder)
        self._entries: dict[str, list[str]] = {}

    def labels(self, before: int | None = None) -> list[str]:
        """Return the labels of non-empty partitions, optionally as they were prior to version `before`."""
        return sorted(self._folders(before))

    def read(
        self, labels: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all partitions or only `labels`, optionally prior to version `before`. Pruned partitions are not listed."""
        folders = self._folders(before)
        selected_labels = folders if labels is None else folders.keys() & set(labels)
        if not selected_labels:
            return create_empty_df(self.spark, self.schema)
        with default_settings(self.spark, PARTITION_SETTINGS):
            return self.spark.read.schema(self.schema).parquet(
                *(folders[label].path for label in sorted(selected_labels))
            )

    def replace(
        self,
        df: DataFrame,
        version_number: int | None = None,
        labels: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions in `df` and clear any others in `labels`, as `version_number` or the next version."""
        version_number = (
            self.versions.next_number() if version_number is None else version_number
        )
        df = df.select(*conform_to_schema(self.schema, df.columns))
        if self.label is None:
            df = df.withColumn(_FILLED, lit(_DEFAULT_PARTITION))
            labels = [_DEFAULT_PARTITION]
        else:
            df = df.withColumn(_FILLED, self.label).hint("rebalance", _FILLED)
        with self.versions.writing(version_number) as folder, default_settings(
            self.spark, PARTITION_SETTINGS
        ):
            df.write.parquet(folder.path, mode="append", partitionBy=_FILLED)
            for label in set(labels).difference(
                name.partition("=")[2] for name in folder.names()
            ):
                folder.mark(f"{_EMPTIED}={label}")
        self.versions.remove_own(self._needed, self.grace)

    def upsert(self, df: DataFrame, version_number: int, keys: Sequence[str]) -> None:
        """Upsert `df` as version `version_number`. The `keys` must be unique in `df` and determine the partition."""
        with staged(
            df.select(*conform_to_schema(self.schema, df.columns)), self.spark
        ) as updates:
            labels = (
                None
                if self.label is None
                else updates.agg(collect_set(self.label)).first()[0]
            )
            existing = self.read(labels, before=version_number)
            unchanged = existing.join(
                updates,
                [existing[key].eqNullSafe(updates[key]) for key in keys],
                "left_anti",
            )
            self.replace(unchanged.unionByName(updates), version_number)

    def as_sql(self) -> str:
        """Return a SQL query pinned to the current table snapshot, unaffected by later versions."""
        schema = StructType.fromDDL(self.schema)
        root = self.versions.root
        partition_paths = [
            folder.path.removeprefix(f"{root.path}/")
            for folder in self._folders().values()
        ]
        if not partition_paths:
            return f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) {f.name}' for f in schema)} LIMIT 0"
        pattern = f"{root.qualified()}/{{{','.join(partition_paths)}}}".replace(
            "`", "``"
        )
        return f"SELECT {', '.join(schema.names)} FROM parquet.`{pattern}`"

    def superseded(self) -> list[str]:
        """Return the directories no longer needed by readers or retries. They may be deleted while no job is running."""
        retained_versions = self._needed(None) + self._needed(
            self.versions.next_number() - 1
        )
        return [folder.path for folder in self.versions.all_except(retained_versions)]

    def _needed(self, before: int | None) -> list[Version]:
        return [version for version, _ in self._last_writes(before).values()]

    def _folders(self, before: int | None = None) -> dict[str, Folder]:
        latest_writes = self._last_writes(before).items()
        return {
            label: version.folder / f"{prefix}={label}"
            for label, (version, prefix) in latest_writes
            if prefix == _FILLED
        }

    def _last_writes(self, before: int | None) -> dict[str, tuple[Version, str]]:
        """Map each partition to the latest version that wrote or cleared it. Listings of committed versions are cached."""
        latest_writes, cached_listings = {}, self._entries
        listings = {}
        for version in self.versions.newest_first(before):
            listings[version.folder.path] = (
                cached_listings.get(version.folder.path) or version.folder.names()
            )
            for prefix, _, label in (
                name.partition("=") for name in listings[version.folder.path]
            ):
                if prefix in (_FILLED, _EMPTIED):
                    latest_writes.setdefault(label, (version, prefix))
                elif prefix.endswith(".parquet"):
                    raise ValueError(
                        f"{version.folder.path} has no partitions. Start its stream again in new folders."
                    )
        self._entries = listings if before is None else cached_listings | listings
        return latest_writes
