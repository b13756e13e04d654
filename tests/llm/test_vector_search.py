import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from offermill.llm.kd_tree import KdTree
from offermill.llm.vector_search import quantize, top_inner_products
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


class LeafAccessCounter(dict):
    n_opened = 0

    def __getitem__(self, node):
        self.n_opened += 1
        return super().__getitem__(node)


@pytest.mark.parametrize("spread", [0, 1000])
def test_kd_tree_is_exact_and_prunes_leaves_even_with_duplicates(spread):
    points = np.random.default_rng(0).integers(-spread, spread + 1, (4096, 3)) + 1
    tree = KdTree(np.arange(4096), points, leaf_size=16)
    query = np.array([3, -2, 5])
    tree._leaves = leaves = LeafAccessCounter(tree._leaves)
    top_k = tree.search(query, 5, excluded_id=1)
    assert (
        top_k == sorted((s, -n) for n, s in enumerate(points @ query) if n != 1)[:-6:-1]
    )
    assert leaves.n_opened < len(leaves) / 20
    assert tree.search(query, 5, excluded_id=1, floor=top_k[2]) == top_k[:2]


def test_sharded_search_matches_brute_force_with_ties_and_skew(spark, rng):
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(6)] if n % 3 else [2] * 6)
        for n in range(600)
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    queries_df = table(spark, rows[::20], VECTOR_SCHEMA)
    actual_df = top_inner_products(
        vectors_df, queries_df, 10, shard_components=500, block_components=50
    )
    assert_rows_equal(actual_df, brute_force_top_k(rows, rows[::20], 10))


def test_handles_invalid_rows_duplicates_and_shards_smaller_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [5]), (3, []), (4, [-1, -1, 7]), (5, [2, 2])]
    rows = [
        *valid_rows,
        valid_rows[0],
        (5, [1, 9]),
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    actual_df = top_inner_products(vectors_df, vectors_df, 10, shard_components=4)
    assert_rows_equal(actual_df, brute_force_top_k(valid_rows, valid_rows, 10))


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = table(spark, [(row,) for row in rows], "embedding array<float>")
    actual = collect_tuples(vectors_df.select(quantize(col("embedding"), 1024)))
    assert actual == [([512, -1],), ([],), *[(None,)] * 4]


def test_handles_empty_input_and_rejects_int64_score_overflow(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    overflow_df = table(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    assert top_inner_products(empty_df, overflow_df).isEmpty()
    assert top_inner_products(overflow_df, empty_df).isEmpty()
    with pytest.raises(PythonException, match="64-bit"):
        top_inner_products(overflow_df, overflow_df)
