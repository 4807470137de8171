"""Generic column helpers for name conversion, single evaluation and schema conformance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def conform_to_schema(schema: str, existing_columns: Sequence[str]) -> list[Column]:
    """Return columns ordered and cast to match `schema`, using null for any not in `existing_columns`."""
    return [
        (col(field.name) if field.name in existing_columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    ]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.range(1).select(*conform_to_schema(schema, ())).limit(0)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    Catalyst inlines a projected expression into every filter that it pushes down, but it cannot push those
    filters through a generator.
    """
    return df.withColumn(name, explode(array(expr)))
