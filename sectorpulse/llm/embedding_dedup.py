"""Detect near-duplicate embeddings with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004).

For unit vectors, cosine similarity determines Euclidean distance. Each hash table quantizes several random Gaussian
projections, and vectors that match on all of them share a bucket. Candidate pairs are then verified exactly, so there
are no false positives; `StableHashing.recall` gives the probability of finding a true match.

Near duplicates skew the same buckets in every table. Those within half the threshold angle of their most central vector
form a *clique*: by the triangle inequality they all match, so their links are counted directly and they are compared
only with vectors outside the clique.

Edge cases: a vector that is null, empty or zero, or has a null or non-finite component, matches nothing. Vectors of
different dimensions never match. Identical vectors always match and are hashed once. Each row counts as a separate
vector, even if its id is null or duplicated. Other columns are not read.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    nvl,
    size,
    struct,
)

from sectorpulse.llm.arrays import GOLDEN_RATIO_64, mix64
from sectorpulse.llm.buckets import (
    TILE_ROWS,
    IndexPairs,
    iter_close_pairs,
    assign_to_cells,
    map_cells,
)
from sectorpulse.llm.frames import ColumnBatch, map_batches, checkpoint_df
from sectorpulse.llm.graph import LINK_SCHEMA, UnionFind, propagate_component_min
from sectorpulse.operators.joins import skew_safe_join
from sectorpulse.operators.partitioning import repartition_by_hash

# Components and directions are rounded to multiples of 1 / QUANTIZATION_SCALE. This makes their dot products exact, so
# a vector gets the same buckets on every machine and in every batch.
QUANTIZATION_SCALE = 2.0**20
ROUNDING_MARGIN = 1e-9
# Cap the cosine used to derive the bucket width, so that buckets stay much wider than the quantization interval.
MAX_HASHED_COSINE = 0.9999


@dataclass(frozen=True)
class StableHashing:
    """An LSH scheme with `tables` hash tables, each keyed by `projections` projections with bucket width `step`.

    The defaults give 97% recall at cosine 0.9 and 99.98% at 0.95, and compare 0.3% of all unrelated pairs. Each extra
    projection halves the random collisions in a table and requires 25% more tables for the same recall.
    """

    tables: int = 48
    projections: int = 12
    step: float = 1.8
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, min_cosine: float, recall: float = 0.97, projections: int = 12
    ) -> "StableHashing":
        """Return the scheme with the fewest tables that achieves `recall` for pairs at or above `min_cosine`.

        The bucket width is about four times the distance of a pair at the threshold. A lower threshold therefore
        causes more random collisions, which more `projections` reduce at the cost of more tables.
        """
        if not (-1 <= min_cosine <= 1 and 0 < recall < 1 and projections >= 1):
            raise ValueError(
                "Hashing needs -1 <= min_cosine <= 1, 0 < recall < 1 and at least one projection."
            )
        cosine = min(min_cosine, MAX_HASHED_COSINE)
        step = cls.step * math.sqrt((1 - cosine) / (1 - 0.9))
        per_table_recall = cls(1, projections, step).recall(cosine)
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-per_table_recall)),
            projections,
            step,
        )

    def recall(self, cosine: float) -> float:
        """Return the probability that two vectors with this cosine similarity share a bucket."""
        if cosine >= 1:
            return 1.0
        ratio = self.step / math.sqrt(2 - 2 * cosine)
        collision_prob = math.erf(ratio / math.sqrt(2)) + math.sqrt(
            2 / math.pi
        ) / ratio * math.expm1(-(ratio**2) / 2)
        return 1 - (1 - collision_prob**self.projections) ** self.tables

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Return the bucket of each unit vector in each hash table."""
        dimension = units.shape[1]
        n_projections = self.tables * self.projections
        rng = np.random.default_rng([self.seed, dimension])
        directions = np.rint(
            rng.standard_normal((dimension, n_projections)) * QUANTIZATION_SCALE
        )
        offsets = rng.random(n_projections)
        quantized = np.rint(units * QUANTIZATION_SCALE)
        keys = mix64(
            np.arange(self.tables, dtype=np.uint64) + np.uint64(dimension * self.tables)
        )
        for indices in np.split(np.arange(n_projections), self.projections):
            bins = np.floor(
                quantized
                @ directions[:, indices]
                / (QUANTIZATION_SCALE * QUANTIZATION_SCALE * self.step)
                + offsets[indices]
            )
            keys = keys * GOLDEN_RATIO_64 + bins.astype(np.int64).view(np.uint64)
        return mix64(keys).view(np.int64)


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    hashing: StableHashing | None = None,
    tile: int = TILE_ROWS,
) -> DataFrame:
    """Cluster rows of `vec_id` and `embedding`, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    `n_links` counts the other rows found with a similarity of at least `min_cosine`. `component_id` is the minimum
    non-null id in the connected component. A row is kept if that equals its own id, or if both are null. The default
    `hashing` gives 97% recall at `min_cosine`.
    """
    hashing = hashing or StableHashing.for_threshold(min_cosine)
    embeddings = vectors.select("vec_id", "embedding")
    valid_rows = embeddings.filter(_is_finite_nonzero(col("embedding")))
    nodes = checkpoint_df(
        valid_rows.groupBy("embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("component_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = checkpoint_df(_find_links(nodes, min_cosine, hashing, tile))
    neighbor_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = propagate_component_min(nodes, links, "component_id").join(
        neighbor_counts, "node", "left"
    )
    n_links = coalesce("partners", lit(0)) + col("copies") - 1
    clustered_rows = skew_safe_join(valid_rows, components, ["embedding"]).select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_rows = embeddings.filter(~_is_finite_nonzero(col("embedding"))).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    return clustered_rows.union(invalid_rows).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is nonzero and has only finite, non-null components.

    Spark orders NaN above infinity, so the maximum magnitude is enough to check finiteness.
    """
    max_magnitude = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return coalesce(
        has_no_nulls & (max_magnitude > 0) & (max_magnitude < math.inf), lit(False)
    )


def _find_links(
    nodes: DataFrame, min_cosine: float, hashing: StableHashing, tile: int
) -> DataFrame:
    """Return links from `node` to `parent`, with `partners` counts that sum to each node's number of linked rows."""
    entries = checkpoint_df(
        map_batches(
            nodes.select("node", "embedding"),
            partial(_entries, hashing),
            "node long, table int, bucket long",
        )
    )
    skewed_entries = _assign_bucket_leaders(entries, crowd=tile // 4)
    cliques = checkpoint_df(_assign_cliques(skewed_entries, nodes, min_cosine))
    # In each skewed bucket, skip comparisons between members of the leader's clique.
    leader_cliques = cliques.select(col("node").alias("leader"), "clique")
    clique_entries = skew_safe_join(
        skewed_entries.join(cliques, "node"), leader_cliques, ["leader", "clique"]
    )["node", "bucket", "clique"]
    cell_assignments = assign_to_cells(
        checkpoint_df(entries.join(clique_entries, ["node", "bucket"], "left")),
        tile,
        isnotnull("clique"),
    )

    # Join each vector once, then replicate it only to the buckets it shares with other vectors.
    cells_by_node = cell_assignments.groupBy("node").agg(
        collect_list(struct("table", "bucket", "cell", "side")).alias("places")
    )
    candidates = (
        repartition_by_hash(nodes, "node")
        .join(cells_by_node, "node")
        .join(cliques.drop("copies"), "node", "left")
    )
    cells = candidates.select(
        "node",
        "embedding",
        "copies",
        nvl("clique", "node").alias("clique"),
        inline("places"),
    )
    verified_links = map_cells(
        cells,
        partial(_find_batch_links, hashing, min_cosine),
        f"{LINK_SCHEMA}, partners long",
    )
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    clique_links = skew_safe_join(cliques, clique_sizes, ["clique"]).select(
        "node", "clique", col("size") - col("copies")
    )
    return verified_links.union(clique_links)


def _assign_bucket_leaders(entries: DataFrame, crowd: int) -> DataFrame:
    """Return the entries of buckets larger than `crowd`, each with its bucket's `leader`.

    The leader is the member with the highest `company`: the total size of the skewed buckets it belongs to.
    """
    bucket_sizes = checkpoint_df(
        entries.groupBy("bucket").count().filter(col("count") > crowd)
    )
    skewed_entries = checkpoint_df(skew_safe_join(entries, bucket_sizes, ["bucket"]))
    node_scores = skewed_entries.groupBy("node").agg(F.sum("count").alias("company"))
    top_node = F.max(struct("company", col("node").alias("leader"))).alias("best")
    leaders = (
        skewed_entries.join(node_scores, "node")
        .groupBy("bucket")
        .agg(top_node)
        .select("bucket", "best.*")
    )
    return skew_safe_join(
        skewed_entries.select("node", "bucket"), checkpoint_df(leaders), ["bucket"]
    )


def _assign_cliques(
    skewed_entries: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Return `node`, `copies` and `clique`, the vector's highest-scoring bucket leader.

    A vector is included only if that leader is its own top leader and lies within half the threshold angle.
    """
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN

    def filter_clique_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        for batch in batches:
            for (rows, units), (_, centres) in zip(
                _group_by_dimension(batch), _group_by_dimension(batch, "centre")
            ):
                yield rows.filter(
                    _cosine_similarity(units, centres) >= half_angle_cosine
                )

    candidates = skewed_entries.groupBy("node").agg(
        max_by("leader", struct("company", "leader")).alias("clique")
    )
    candidates = checkpoint_df(candidates.join(nodes.drop("component_id"), "node"))
    centres = candidates.filter(col("node") == col("clique")).select(
        "clique", col("embedding").alias("centre")
    )
    pairs = skew_safe_join(
        candidates, centres, ["clique"], where=size("embedding") == size("centre")
    )
    return map_batches(
        pairs, filter_clique_members, "node long, copies long, clique long"
    )


def _group_by_dimension(
    batch: pa.RecordBatch, column: str = "embedding"
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows of each vector dimension together with their L2-normalized vectors."""
    dimensions = batch[column].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = batch.filter(dimensions == dimension)
        matrix = (
            rows[column].flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
        )
        # Scale by a power of two first, which is exact, so that the squares neither overflow nor underflow.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _entries(
    hashing: StableHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for rows, units in _group_by_dimension(batch):
            yield {
                "node": np.repeat(rows["node"].to_numpy(), hashing.tables),
                "table": np.tile(np.arange(hashing.tables), len(rows)),
                "bucket": hashing.buckets(units).ravel(),
            }


def _find_batch_links(
    hashing: StableHashing, min_cosine: float, batch: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Yield each linked node with its component's minimum node and its number of linked rows within this batch."""
    for cells, units in _group_by_dimension(batch):
        copies = cells["copies"].to_numpy()
        tables = cells["table"].to_numpy()
        buckets = hashing.buckets(units)
        union_find = UnionFind(cells["node"].to_numpy())
        neighbor_counts = np.zeros(len(union_find.nodes), dtype=np.int64)
        for pairs in iter_close_pairs(
            cells,
            partial(
                _is_cross_clique_match, units, cells["clique"].to_numpy(), min_cosine
            ),
        ):
            left, right = _deduplicate_pairs_across_tables(*pairs, tables, buckets)
            union_find.unite(left, right)
            np.add.at(neighbor_counts, union_find.index_of_row[left], copies[right])
            np.add.at(neighbor_counts, union_find.index_of_row[right], copies[left])
        is_linked = neighbor_counts > 0
        yield {
            "node": union_find.nodes[is_linked],
            "parent": union_find.parents()[is_linked],
            "partners": neighbor_counts[is_linked],
        }


def _is_cross_clique_match(
    units: np.ndarray,
    cliques: np.ndarray,
    min_cosine: float,
    a: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    """Check which pairs reach `min_cosine` and belong to different cliques.

    `a` and `b` hold row indices, either as aligned 1-D arrays or as a column and a row vector to broadcast.
    """
    if a.ndim == 1:
        cosines = _cosine_similarity(units[a], units[b])
    else:
        # A matrix product is much faster, but its rounding depends on the tile, so recompute values near the threshold.
        cosines = units[a.ravel()] @ units[b.ravel()].T
        near_threshold = (cosines > min_cosine - ROUNDING_MARGIN) & (
            cosines < min_cosine + ROUNDING_MARGIN
        )
        for row in np.flatnonzero(near_threshold.any(axis=1)):
            cosines[row, near_threshold[row]] = _cosine_similarity(
                units[a[row]], units[b[0, near_threshold[row]]]
            )
    return (cosines >= min_cosine) & (cliques[a] != cliques[b])


def _cosine_similarity(units: np.ndarray, other_units: np.ndarray) -> np.ndarray:
    return np.einsum("...k,...k->...", units, other_units)


def _deduplicate_pairs_across_tables(
    left: np.ndarray, right: np.ndarray, tables: np.ndarray, buckets: np.ndarray
) -> IndexPairs:
    """Drop pairs that share a bucket in an earlier table, so that each link is counted once."""
    for table in range(tables[left].max(initial=0)):
        is_new = (tables[left] <= table) | (
            buckets[left, table] != buckets[right, table]
        )
        left, right = left[is_new], right[is_new]
    return left, right
