"""Schema drift detection: compare the fields observed in order messages with the decoder's declared schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    inline,
    isnull,
    left,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    transform,
    when,
)

from sectorpulse.functions.columns import with_column_evaluated_once
from sectorpulse.operators.partitioning import repartition_small_scan
from sectorpulse.sources.order_json import payload_object
from sectorpulse.storage.scratch import materialize

ROOT_PATH = "$"
DECLARED_PATHS = (
    *(
        f"$.{key}"
        for key in (
            "order_id",
            "customer_id",
            "amount",
            "timestamp",
            "order_lines",
            "order_lines[]",
        )
    ),
    *(f"$.order_lines[].{key}" for key in ("product_id", "volume", "price")),
)
# A standard order is three levels deep, so one pass flattens it. Only more deeply nested extra fields need another.
LEVELS_PER_PASS = 4


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count occurrences of each path and JSON type per arrival date, for payloads that are a single JSON object.

    `is_new` flags the first date a path and type pair is seen. `is_declared` flags paths in the order schema.
    """
    counts = materialize(
        flatten_json_paths(messages)
        .groupBy("arrival_date", "field_path", "json_type")
        .agg(
            count("*").alias("value_count"),
            count_distinct("partition_id", "offset_no").alias("message_count"),
        )
    )
    is_root = col("field_path") == ROOT_PATH
    daily_totals = counts.filter(is_root).select(
        "arrival_date", col("message_count").alias("objects")
    )
    first_seen_date = F.min("arrival_date").over(
        Window.partitionBy("field_path", "json_type")
    )
    return (
        counts.filter(~is_root)
        .join(daily_totals, "arrival_date")
        .select(
            *counts.columns,
            (col("message_count") / col("objects")).alias("message_share"),
            (col("arrival_date") == first_seen_date).alias("is_new"),
            col("field_path").isin(*DECLARED_PATHS).alias("is_declared"),
        )
    )


def flatten_json_paths(messages: DataFrame) -> DataFrame:
    """Return the `field_path` and `json_type` of every value in each message, at any depth and including the root."""
    parsed = with_column_evaluated_once(
        repartition_small_scan(messages), "object", payload_object()
    ).dropna(subset="object")
    arrival_date = col("enqueued_at").cast("date").alias("arrival_date")
    root = _build_path_entry(lit(ROOT_PATH), col("object"))
    pending = parsed.select(
        "partition_id", "offset_no", arrival_date, inline(array(root))
    )
    pass_results = []
    while not pass_results or not pending.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            pending = _flatten_one_level(pending)
        nodes = materialize(pending)
        pass_results.append(nodes.filter(isnull("content")).drop("content"))
        pending = nodes.dropna(subset="content")
    return reduce(DataFrame.union, pass_results)


def _flatten_one_level(nodes: DataFrame) -> DataFrame:
    """Explode `content` into one row per object member or array element, keeping the parent with null `content`."""
    path = col("field_path")
    json_type = col("json_type")
    content = col("content")
    members = transform(
        map_entries(content.cast("map<string, variant>")),
        lambda member: _build_path_entry(
            concat(path, lit("."), member["key"]), member["value"]
        ),
    )
    elements = transform(
        content.cast("array<variant>"),
        lambda value: _build_path_entry(concat(path, lit("[]")), value),
    )
    children = coalesce(
        when(json_type == "object", members).when(json_type == "array", elements),
        array(),
    )
    parent = struct(path, json_type, lit(None).cast("variant").alias("content"))
    return nodes.select(
        "partition_id",
        "offset_no",
        "arrival_date",
        inline(array_append(children, parent)),
    )


def _build_path_entry(path: Column, value: Column) -> Column:
    """Build a struct of a value's path and JSON type, with the value as `content` if it is an object or array."""
    schema = schema_of_variant(value)
    type_names = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
    }
    type_by_prefix = create_map(
        *(lit(text) for pair in type_names.items() for text in pair)
    )
    json_type = when(value.isNull(), "null").otherwise(
        coalesce(type_by_prefix[left(schema, lit(3))], lit("number"))
    )
    content = when(json_type.isin("object", "array"), value)
    return struct(
        path.alias("field_path"), json_type.alias("json_type"), content.alias("content")
    )
