"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.storage.files import Folder, OwnFolder

_SCOPE: ContextVar[list[OwnFolder]] = ContextVar("scratch_scope")


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """A new empty folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = Folder(spark, _get_checkpoint_root(spark)).new_child(
        f"sectorpulse-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return a DataFrame backed by the written copy.

    This truncates the lineage and gives the optimizer actual size statistics, so the result is broadcast in a
    join if and only if it is small enough.
    """
    folder = create_scratch_folder(rows.sparkSession)
    _SCOPE.get([]).append(folder)
    return write_and_read_back(rows, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data `materialize` wrote within the block, so that it does not accumulate in long runs."""
    folders: list[OwnFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Yield a materialized copy of `rows` and delete it on exit. The copy is read through `spark`, if given."""
    folder = create_scratch_folder(spark or rows.sparkSession)
    try:
        yield write_and_read_back(rows, folder)
    finally:
        folder.remove()


def write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write `rows` as Parquet to `folder`, which must be empty, and read them back."""
    rows.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sectorpulse-"))
    return sc.getCheckpointDir()
