"""Test corpus builders and reference implementations. All texts are synthetic."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc row node parent bucket cell side count first line length place spans removed_lines label lot score "
    "shingle offset copies copy_no item_ids component_id a.b"
).split()

# Small Arrow batches force groups to span batch boundaries, as they do in large tables.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_unchanged(result: DataFrame, source: DataFrame) -> None:
    assert result.dtypes == source.dtypes
    assert {
        tuple(row)[-len(CONFLICTING_COLUMN_NAMES) :] for row in result.collect()
    } == {tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)}


def build_adjacency_list(
    n: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the set of neighbours for each of `n` nodes."""
    adjacency = [set() for _ in range(n)]
    for a, b in combinations(range(n), 2):
        if has_edge(a, b):
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def min_reachable_ids(
    ids: Sequence[int | None], adjacency: list[set[int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component."""
    min_ids = {}
    for node in range(len(ids)):
        if node not in min_ids:
            visited, frontier = {node}, {node}
            while (
                frontier := set().union(*(adjacency[member] for member in frontier))
                - visited
            ):
                visited |= frontier
            min_ids |= dict.fromkeys(
                visited,
                min((ids[m] for m in visited if ids[m] is not None), default=None),
            )
    return [min_ids[node] for node in range(len(ids))]


def run_duckdb_query(
    data_dir: str, sql: str, *tables: str
) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()
