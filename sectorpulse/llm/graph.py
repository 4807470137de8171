"""Connected components for near-duplicate graphs, whose links form dense clusters.

Each task reduces its links to star graphs. Iterative passes based on Kiveris et al. ("Connected Components in
MapReduce and Beyond", 2014) then merge the stars without ever increasing the number of links.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, posexplode

from sectorpulse.llm.frames import ColumnBatch, map_batches, checkpoint_df
from sectorpulse.operators.joins import skew_safe_join

LINK_SCHEMA = "node long, parent long"


class UnionFind:
    """Vectorized union-find over the rows of a batch. Rows with the same node id start in the same set."""

    def __init__(self, node_ids: np.ndarray):
        self.nodes, self.index_of_row = np.unique(node_ids, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def unite(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self._root[self.index_of_row[left_rows]]
        right = self._root[self.index_of_row[right_rows]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def parents(self) -> np.ndarray:
        """Return the root of each of `nodes`, which is the minimum node in its set."""
        return self.nodes[self._root]

    def stars(self) -> ColumnBatch:
        """Return a link from each non-root node to its root, the fewest links that preserve connectivity."""
        parents = self.parents()
        is_child = parents != self.nodes
        return {"node": self.nodes[is_child], "parent": parents[is_child]}


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each non-root `node` with the minimum node of its connected component as `parent`."""
    links = _merge_links(links)
    while not _are_disjoint_stars(links):
        grandparents = (
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        with_grandparents = skew_safe_join(links, grandparents, ["parent"], "left")
        links = _merge_links(
            with_grandparents.select(
                "node", coalesce("grandparent", "parent").alias("parent")
            )
        )
    return links


def propagate_component_min(
    nodes: DataFrame, links: DataFrame, column: str
) -> DataFrame:
    """Replace `column` with its minimum non-null value in each node's component. `nodes` has one row per `node`."""
    members = (
        find_component_roots(links)
        .select(explode(array("node", "parent")).alias("node"), "parent")
        .distinct()
    )
    min_by_component = (
        members.join(nodes, "node").groupBy("parent").agg(F.min(column).alias("least"))
    )
    min_by_node = skew_safe_join(members, min_by_component, ["parent"]).select(
        "node", "least"
    )
    return (
        nodes.join(min_by_node, "node", "left")
        .withColumn(column, coalesce("least", column))
        .drop("least")
    )


def _merge_links(links: DataFrame) -> DataFrame:
    """Reduce each batch of links to stars, partitioning by the larger node to avoid skew on star centres."""

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            union_find = UnionFind(np.concatenate([batch["node"], batch["parent"]]))
            union_find.unite(*np.arange(2 * len(batch)).reshape(2, -1))
            yield union_find.stars()

    partitioned_links = (
        links.select("node", "parent")
        .repartition("node")
        .distinct()
        .sortWithinPartitions("node")
    )
    return checkpoint_df(
        map_batches(partitioned_links, reduce_to_stars, LINK_SCHEMA).distinct()
    )


def _are_disjoint_stars(links: DataFrame) -> bool:
    endpoints = links.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - col("is_parent")) + F.max("is_parent")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0
