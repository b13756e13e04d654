"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each block
first searches a single pilot shard. A query's k-th result there is then sent to all other shards as
a lower bound, which prunes the trees from the start and filters out results outside the top k.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from offermill.functions.arrays import index_range
from offermill.llm.documents import deduplicate_by_id
from offermill.llm.kd_tree import KdTree
from offermill.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component as ``floor(scale * x)``; return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    exclude_own_id: bool = True,
    shard_components: int = 2**20,
    block_components: int = 2**18,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` integer inner products.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ranks start at 1, ties are broken by
    the smaller id, and a query with fewer than ``k`` candidates returns them all.
    ``shard_components`` and ``block_components`` limit the number of vector components per task
    and do not affect the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded, and other columns are ignored. Empty input
    returns no rows. An error is raised if components are so large that a score could overflow 64
    bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    width = max(vectors.totals["width"] or 1, queries.totals["width"] or 1)
    n_shards = max(math.ceil(vectors.n_rows * width / shard_components), 1)
    parallelism = vectors.df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(queries.n_rows * width / block_components), parallelism // n_shards, 1
    )

    def search_pair(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = np.array(
            _search_shard(query_block, shard, width, k, exclude_own_id), np.int64
        )
        return pa.table(list(results.reshape(-1, 3).T), ["query_id", "vec_id", "score"])

    def run_search(routed_queries: DataFrame, block_ids: Column) -> DataFrame:
        shards = vectors.df.withColumn(
            "shard", pmod(xxhash64("vec_id"), n_shards).cast("int")
        )
        replicas = shards.withColumn("block", explode(block_ids))
        cogrouped = routed_queries.groupBy("shard", "block").cogroup(
            replicas.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_pair, "query_id long, vec_id long, score long"
        )

    def is_pilot_shard(block: Column) -> Column:
        return block % n_shards == col("shard")

    all_blocks = index_range(lit(n_blocks))
    block_id = pmod(F.hash("vec_id"), n_blocks).alias("block")
    query_blocks = queries.df.select(
        col("vec_id").alias("query_id"), "vector", block_id
    )
    null_bound = lit(None).cast("struct<score: long, vec_id: long>")
    pilot_queries = query_blocks.withColumns(
        {"shard": col("block") % n_shards, "floor": null_bound}
    )
    pilot_results = materialize(
        _rank_top_k(run_search(pilot_queries, F.filter(all_blocks, is_pilot_shard)), k)
    )

    lower_bounds = pilot_results.where(col("rank") == k).select(
        "query_id", struct("score", "vec_id").alias("floor")
    )
    fanout_queries = (
        query_blocks.join(lower_bounds, "query_id", "left")
        .withColumn("shard", explode(index_range(lit(n_shards))))
        .where(~is_pilot_shard(col("block")))
    )
    fanout_results = run_search(
        fanout_queries, F.filter(all_blocks, lambda block: ~is_pilot_shard(block))
    )
    return _rank_top_k(fanout_results.unionByName(pilot_results.drop("rank")), k)


def _filter_valid_vectors(df: DataFrame) -> MaterializedTable:
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize_with_stats(
        deduplicate_by_id(valid_df, "vec_id", "vector"), width=F.max(size("vector"))
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").where(
        col("rank") <= k
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, width: int, k: int, exclude_own_id: bool
) -> list[tuple[int, int, int]]:
    if not len(query_block) or not len(shard):
        return []
    queries = _to_matrix(query_block["vector"], width)
    points = _to_matrix(shard["vector"], width)
    if (
        np.abs(queries, dtype=float) @ np.abs(points, dtype=float).max(axis=0)
    ).max() >= 2.0**63:
        raise OverflowError("the vectors are too large for 64-bit inner products")
    tree = KdTree(shard["vec_id"].to_numpy(), points)
    results = []
    query_ids = query_block["query_id"].to_pylist()
    kth_results = query_block["floor"].to_pylist()
    for query_id, kth_result, query in zip(query_ids, kth_results, queries):
        lower_bound = (
            (kth_result["score"], -kth_result["vec_id"]) if kth_result else None
        )
        top_k = tree.search(query, k, query_id if exclude_own_id else None, lower_bound)
        results += [(query_id, -negated_id, score) for score, negated_id in top_k]
    return results


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
