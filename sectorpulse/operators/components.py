"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in the two-column `edges` with its `component`, the smallest node ID in it.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbors, then drops the
    resulting self-loops. The graph shrinks by a constant factor regardless of topology, so a chain of n nodes takes
    about log n iterations, each on less data than the last.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    label_history = []
    while not edges.isEmpty():
        hashed_endpoints = [
            struct(
                xxhash64(lit(len(label_history)), endpoint).alias("lot"),
                col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        ]
        labels = materialize(
            edges.select(
                explode(array("a", "b")).alias("node"),
                least(*hashed_endpoints).alias("end"),
            )
            .groupBy("node")
            .agg(F.min("end")["id"].alias("name"))
        )
        for endpoint in "ab":
            edges = skew_safe_join(
                edges, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        edges = materialize(
            _normalize_edges(edges.select("new_a", "new_b").toDF("a", "b"))
        )
        label_history.append(labels)

    final_labels = edges.toDF("node", "name")
    for labels in reversed(label_history):
        joined = labels.join(final_labels.toDF("name", "later_name"), "name", "left")
        final_labels = joined.select(
            "node", coalesce("later_name", "name").alias("name")
        )
    final_labels = materialize(final_labels)
    component_ids = final_labels.groupBy("name").agg(F.min("node").alias("component"))
    return skew_safe_join(final_labels, component_ids, ["name"]).select(
        "node", "component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()
