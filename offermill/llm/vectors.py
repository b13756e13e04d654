"""Shared helpers for embedding operators: validation, matrix conversion and sharded search."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offermill.functions.arrays import index_range
from offermill.llm.documents import deduplicate_by_id
from offermill.sources.scratch import MaterializedTable, materialize_with_stats

# Small tables are still split into MIN_SHARDS shards, provided each gets MIN_SHARD_ROWS rows.
MIN_SHARDS = 8
MIN_SHARD_ROWS = 256

# Above this limit, each task processes several shards or block-shard pairs sequentially.
MAX_TASKS = 50_000


def finite_doubles(vector: Column) -> Column:
    """Cast the vector to doubles; return null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    return when(forall(doubles, lambda x: F.abs(x) < math.inf), doubles)


def materialize_valid_vectors(
    df: DataFrame, vector: Column, **extra_cols: Column
) -> MaterializedTable:
    """Materialize ``vec_id``, ``vector`` and ``extra_cols``, dropping rows that contain nulls.

    Rows are deduplicated by id, keeping the greatest ``(vector, *extra_cols)`` struct. The maximum
    vector length is recorded as the ``width`` statistic.
    """
    content = struct(
        *[c.alias(name) for name, c in {"vector": vector, **extra_cols}.items()]
    )
    typed_df = df.select(col("vec_id").cast("bigint"), content.alias("content"))
    is_valid = isnotnull("vec_id") & forall("content.vector", isnotnull)
    for name in extra_cols:
        is_valid &= isnotnull(f"content.{name}")
    deduplicated = deduplicate_by_id(typed_df.where(is_valid), "vec_id", "content")
    width = greatest(F.max(size("vector")), lit(1))
    return materialize_with_stats(
        deduplicated.select("vec_id", "content.*"), width=width
    )


def assign_shards(
    vectors: MaterializedTable, shard_components: int
) -> tuple[DataFrame, int]:
    """Assign each vector to a ``shard`` of bounded size, and return the rows and the shard count.

    Shards are assigned by id hash alone, so a frequent vector or a large class cannot cause skew.
    """
    required_shards = math.ceil(
        vectors.n_rows * vectors.totals["width"] / shard_components
    )
    n_shards = max(
        required_shards, min(vectors.n_rows // MIN_SHARD_ROWS, MIN_SHARDS), 1
    )
    shard = pmod(xxhash64("vec_id"), n_shards).cast("int")
    return vectors.df.withColumn("shard", shard), n_shards


def search_shards(
    queries: MaterializedTable,
    shards: DataFrame,
    n_shards: int,
    search_fn: Callable[[pa.Table, pa.Table], dict[str, Sequence]],
    result_schema: pa.Schema,
    block_components: int,
) -> DataFrame:
    """Hash the queries into blocks of bounded size and run ``search_fn`` on each block-shard pair.

    ``search_fn`` receives a block and a shard, both non-empty and sorted by ``vec_id``, and must
    return the columns of ``result_schema``.
    """
    n_blocks = max(
        math.ceil(queries.n_rows * queries.totals["width"] / block_components), 1
    )

    def group_by_pair(df: DataFrame) -> GroupedData:
        keyed_df = df.withColumn("pair", col("block") * n_shards + col("shard"))
        return keyed_df.repartitionById(
            min(n_blocks * n_shards, MAX_TASKS), "pair"
        ).groupBy("pair")

    def search_pair(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return result_schema.empty_table()
        return pa.table(
            search_fn(block.sort_by("vec_id"), shard.sort_by("vec_id")), result_schema
        )

    blocks = queries.df.withColumn("block", pmod(F.hash("vec_id"), n_blocks))
    query_groups = group_by_pair(
        blocks.withColumn("shard", explode(index_range(lit(n_shards))))
    )
    shard_groups = group_by_pair(
        shards.withColumn("block", explode(index_range(lit(n_blocks))))
    )
    return query_groups.cogroup(shard_groups).applyInArrow(
        search_pair, from_arrow_schema(result_schema)
    )


def top_k_per_group(
    candidates: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by ``score`` with a ``rank``, ties broken by id."""
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, fill: int = 0
) -> np.ndarray:
    """Convert lists to matrix rows, padded to ``width`` with ``fill``. Nulls count as empty."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.full((len(vectors), width), fill, values.dtype)
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
