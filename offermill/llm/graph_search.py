"""Approximate nearest neighbour search by inner product, with a robust-pruned graph per shard.

Vectors are hash-partitioned into shards of bounded size, and a task builds each shard's graph. The
graphs are stored as a regular table that can be reused across searches. Each block of queries runs
a beam search on every shard, and the per-shard top results are merged by exact score.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exists,
    lit,
    size,
    when,
    zeroifnull,
)

from offermill.llm.batches import lengths_to_offsets, ranges, to_list_array
from offermill.llm.pruned_graph import BATCH_SIZE, PrunedGraph
from offermill.llm.vectors import (
    MAX_TASKS,
    as_matrix,
    top_k_per_group,
    finite_doubles,
    assign_shards,
    search_shards,
    materialize_valid_vectors,
)
from offermill.sources.scratch import MaterializedTable, create_scratch_folder

# Number of queries sampled per block and searched exactly to tune the beam width for a shard.
N_PROBES = 48

_NODE_SCHEMA = (
    "shard int, vec_id long, vector array<double>, node int, edges array<int>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index with one row per vector: its ``shard``, ``node`` and outgoing edges.

    Identical vectors in a shard share a node, so duplicates do not use up edges or beam slots.
    """

    nodes: DataFrame
    n_shards: int
    width: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written to ``path`` by :func:`build_graph_index`."""
        nodes = spark.read.schema(_NODE_SCHEMA).parquet(path)
        max_shard, width = nodes.agg(F.max("shard"), F.max(size("vector"))).first()
        return cls(nodes, (max_shard or 0) + 1, width or 1)

    def lacking(self, vectors: DataFrame) -> DataFrame:
        """Return the valid rows whose ``vec_id`` is not yet indexed, for an incremental build."""
        valid_df = _filter_valid_vectors(vectors).df
        return valid_df.join(self.nodes.select("vec_id"), "vec_id", "left_anti")

    def union(self, other: Self) -> Self:
        """Combine the shards of two indexes with disjoint ids, without rebuilding any graph."""
        if not other.nodes.join(self.nodes, "vec_id", "left_semi").isEmpty():
            raise ValueError("an id is in both indexes")
        renumbered_nodes = other.nodes.withColumn("shard", col("shard") + self.n_shards)
        sizes = self.n_shards + other.n_shards, max(self.width, other.width)
        return type(self)(self.nodes.unionByName(renumbered_nodes), *sizes)


def build_graph_index(
    vectors: DataFrame,
    path: str | None = None,
    *,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
    shard_components: int = 2**22,
) -> GraphIndex:
    """Index ``(vec_id, vector)`` rows and write the graphs to a new ``path`` or to scratch space.

    A beam search of width ``beam`` finds each vector's candidate neighbours. At most ``degree`` are
    kept, and a candidate is pruned if an already selected neighbour is ``alpha`` times closer to
    it. A shard holds at most roughly ``shard_components`` vector components, which bounds task
    memory.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors
    are zero-padded, other columns are ignored, and an empty table produces an empty index.
    """
    if degree < 1 or beam < 1 or alpha < 1:
        raise ValueError("degree, beam and alpha must be at least 1")
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    (shards, n_shards), width = (
        assign_shards(valid_vectors, shard_components),
        valid_vectors.totals["width"],
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        points, point_indices = np.unique(
            as_matrix(shard["vector"], width), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(points))
        node_ids = np.argsort(order).astype(np.int32)[point_indices.ravel()]
        edges = PrunedGraph.link(points[order], degree, beam, alpha)[node_ids]
        is_edge = edges < len(points)
        adjacency_lists = to_list_array(
            edges[is_edge], lengths_to_offsets(is_edge.sum(axis=1))
        )
        input_columns = {name: shard[name] for name in ("shard", "vec_id", "vector")}
        return pa.table(input_columns | {"node": node_ids, "edges": adjacency_lists})

    by_shard = shards.repartitionById(min(n_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    path = path or f"{create_scratch_folder(spark)}/graphs"
    by_shard.applyInArrow(build_shard_graph, _NODE_SCHEMA).write.parquet(path)
    valid_vectors.release()
    return GraphIndex(spark.read.schema(_NODE_SCHEMA).parquet(path), n_shards, width)


def nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 20,
    *,
    beam: int = 128,
    min_recall: float = 0.97,
    exclude_own_id: bool = True,
    block_components: int = 2**21,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    Queries are ``(vec_id, vector)`` rows, validated as in :func:`build_graph_index`. The score is
    the inner product, summed in double precision from the first component to the last. Ranks start
    at 1, ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns
    all of them.

    Each task first runs an exact search on a sample of its queries, then doubles ``beam`` until the
    graph search reaches ``min_recall`` on that sample. Set ``min_recall`` to 0 to disable tuning.
    """
    search = partial(_search_graph, beam=max(beam, k + 1), min_recall=min_recall)
    return _search_top_k(
        index,
        _filter_valid_vectors(queries),
        search,
        k,
        exclude_own_id,
        block_components,
    )


def measure_recall(
    index: GraphIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    *,
    exclude_own_id: bool = True,
    block_components: int = 2**21,
) -> float:
    """Return the recall@k of ``results``, or NaN if the queries have no true neighbours.

    The ground truth is computed by comparing each query with every indexed vector.
    """
    ground_truth = _search_top_k(
        index,
        _filter_valid_vectors(queries),
        _search_brute_force,
        k,
        exclude_own_id,
        block_components,
    )
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(math.nan))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> MaterializedTable:
    is_nonzero = exists(col("vector").cast("array<double>"), lambda x: x != 0)
    return materialize_valid_vectors(
        df, when(is_nonzero, finite_doubles(col("vector")))
    )


def _search_top_k(
    index: GraphIndex,
    queries: MaterializedTable,
    find_candidates: Callable[
        [np.ndarray, pa.ChunkedArray, np.ndarray, int], Iterator[np.ndarray]
    ],
    k: int,
    exclude_own_id: bool,
    block_components: int,
) -> DataFrame:
    """Score and rank the vectors of the nodes ``find_candidates`` yields per query and shard."""
    if k < 1:
        raise ValueError("k must be positive")
    width = max(index.width, queries.totals["width"])

    def search_shard(block: pa.Table, shard: pa.Table) -> dict[str, np.ndarray]:
        order = np.argsort(node_ids := shard["node"].to_numpy(), kind="stable")
        vec_ids = shard["vec_id"].to_numpy()[order]
        offsets = lengths_to_offsets(np.bincount(node_ids))
        nodes = shard.take(order[offsets[:-1]])
        query_vectors = as_matrix(block["vector"], width)
        points = as_matrix(nodes["vector"], width)
        results = []
        # Only the first k ids of identical vectors can rank; keep one extra for the query's own id.
        n_copies = np.minimum(np.diff(offsets), k + 1)
        candidates_per_query = find_candidates(
            points, nodes["edges"], query_vectors, k + 1
        )
        for query_id, query, candidates in zip(
            block["vec_id"].to_pylist(), query_vectors, candidates_per_query
        ):
            scores = np.repeat(
                (points[candidates] * query).cumsum(axis=1)[:, -1], n_copies[candidates]
            )
            candidate_ids = vec_ids[ranges(offsets[candidates], n_copies[candidates])]
            ranked = np.lexsort((candidate_ids, -scores))
            top_k = (
                ranked[candidate_ids[ranked] != query_id] if exclude_own_id else ranked
            )[:k]
            results.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
            )
        return dict(zip(_RESULT_SCHEMA.names, map(np.concatenate, zip(*results))))

    shard_results = search_shards(
        queries,
        index.nodes,
        index.n_shards,
        search_shard,
        _RESULT_SCHEMA,
        block_components,
    )
    return top_k_per_group(shard_results, ["query_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_graph(
    points: np.ndarray,
    edges: pa.ChunkedArray,
    queries: np.ndarray,
    k: int,
    *,
    beam: int,
    min_recall: float,
) -> Iterator[np.ndarray]:
    degree = pc.max(pc.list_value_length(edges)).as_py()
    graph = PrunedGraph(points, as_matrix(edges, degree, fill=len(points)))
    if min_recall:
        sample_queries = np.random.default_rng(0).permutation(queries)[:N_PROBES]
        ground_truth = list(_search_brute_force(points, edges, sample_queries, k))
        while beam < len(points):
            hits = [
                np.isin(*pair).sum()
                for pair in zip(ground_truth, graph.nearest(sample_queries, beam))
            ]
            if np.minimum(hits, k).mean() >= min_recall * k:
                break
            beam *= 2
    for start in range(0, len(queries), BATCH_SIZE):
        for neighbours in graph.nearest(queries[start : start + BATCH_SIZE], beam):
            yield neighbours[neighbours != graph.none]


def _search_brute_force(
    points: np.ndarray, _edges: pa.ChunkedArray, queries: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield the indices of each query's top ``k`` points, including ties with the k-th score."""
    for query in queries:
        scores = points @ query
        kth = max(len(points) - k, 0)
        yield np.flatnonzero(scores >= np.partition(scores, kth)[kth])
