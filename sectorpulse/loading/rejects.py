"""Helpers for rejected rows, which have a non-null `reason`. They are quarantined for repair, never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from sectorpulse.storage.tables import FolderTable


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(col("reason").isNull()).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(col("reason").isNotNull())


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set `reason` on rows matching `condition`, preserving any existing rejection reason."""
    existing_reason = col("reason") if "reason" in df.columns else lit(None)
    return df.withColumn("reason", coalesce(existing_reason, when(condition, reason)))


def clear_raw_if_valid(df: DataFrame, raw_column: str) -> DataFrame:
    """Set `raw_column` to null on accepted rows, which do not need the unparsed value downstream."""
    return df.withColumn(raw_column, when(col("reason").isNotNull(), col(raw_column)))


def quarantine_rejected_rows(df: DataFrame, rejects_table: FolderTable) -> DataFrame:
    """Write rejected rows to `rejects_table` idempotently and return the accepted rows."""
    if not rejected(df).isEmpty():
        rejects_table.add_missing(rejected(df))
    return filter_accepted(df)
