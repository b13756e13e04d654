import math
from functools import reduce
from operator import add, mul

import numpy as np
import pytest

from offermill.llm.graph_search import (
    GraphIndex,
    build_graph_index,
    measure_recall,
    nearest_neighbours,
)
from offermill.llm.pruned_graph import PrunedGraph
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_vector_search import brute_force_top_k

VECTOR_SCHEMA = "vec_id long, vector array<double>"


def validate_and_compute_recall(result_df, vectors, queries, k):
    """Assert that ranks and scores are exact, then return recall@k against brute-force search."""
    rows = sorted(collect_tuples(result_df))
    vector_by_id = dict(vectors)
    expected = list(brute_force_top_k(vectors, queries, k))
    assert [row[:2] for row in rows] == sorted(row[:2] for row in expected)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == reduce(add, map(mul, vector_by_id[q], vector_by_id[n]))
        for q, _, n, score in rows
    )
    return len({row[::2] for row in rows} & {row[::2] for row in expected}) / len(
        expected
    )


def generate_points(distribution, n_points=3000, width=24):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(n_points, width))
    return {
        "unit vectors": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "unequal lengths": noise * rng.lognormal(0, 0.7, (n_points, 1)),
        "far from the origin": noise + 3,
        "tight clusters": noise[rng.integers(0, 12, n_points)] + noise / 100,
    }[distribution]


@pytest.mark.parametrize(
    "shape",
    ["unit vectors", "unequal lengths", "far from the origin", "tight clusters"],
)
def test_search_reaches_high_recall_while_scoring_few_points(shape, monkeypatch):
    queries, points = np.split(generate_points(shape), [50])
    edges = PrunedGraph.link(points, degree=24, beam=48, alpha=1.2)
    assert (
        edges.shape == (len(points), 25) and (edges.T != np.arange(len(points))).all()
    )

    graph, n_scored = PrunedGraph(points, edges), []

    def spy_on_products(query_batch, nodes):
        n_scored.append((nodes != graph.none).sum())
        return PrunedGraph._products(graph, query_batch, nodes)

    monkeypatch.setattr(graph, "_products", spy_on_products)
    expected = np.argsort(-queries @ points.T)[:, :10]
    assert (
        np.mean([np.isin(*pair) for pair in zip(expected, graph.nearest(queries, 48))])
        > 0.9
    )
    assert sum(n_scored) < len(queries) * len(points) / 3


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 4]), (1.2, [1, 4, 3])])
def test_pruning_drops_redundant_edges_and_alpha_keeps_long_range_edges(alpha, kept):
    angles = np.radians([0, 5, 10, 60, -70])
    graph = PrunedGraph(
        np.column_stack([np.cos(angles), np.sin(angles)]), np.zeros((5, 0), int)
    )
    (edges,) = graph._pruned(
        np.array([0]), np.array([[4, 3, 2, 1]]), degree=4, alpha=alpha
    )
    assert edges[edges != graph.none].tolist() == kept


def test_measures_recall_and_widens_beam_when_recall_is_low(spark, folder):
    rows = list(enumerate(generate_points("unit vectors", 700).tolist()))
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    queries_df = table(spark, rows[::20], VECTOR_SCHEMA)
    build_graph_index(vectors_df, f"{folder}/index", degree=3, beam=4)
    index = GraphIndex.load(spark, f"{folder}/index")
    assert (index.nodes.count(), index.n_shards, index.width) == (700, 2, 24)

    narrow_beam_df = nearest_neighbours(index, queries_df, 5, beam=1, min_recall=0)
    recall = validate_and_compute_recall(narrow_beam_df, rows, rows[::20], 5)
    assert (
        recall == pytest.approx(measure_recall(index, queries_df, narrow_beam_df, 5))
        and recall < 0.8
    )
    assert (
        validate_and_compute_recall(
            nearest_neighbours(index, queries_df, 5, beam=1), rows, rows[::20], 5
        )
        > 0.95
    )


def test_sharded_search_matches_brute_force_with_ties_and_skew(spark, rng):
    rows = [
        (n, rng.choices([-1.0, 0.5, 2.0], k=4) if n % 3 else [2.0] * 4)
        for n in range(600)
    ]
    index = build_graph_index(table(spark, rows, VECTOR_SCHEMA), shard_components=800)
    assert max(n for _, n in collect_tuples(index.nodes.groupBy("shard").count())) < 250
    result_df = nearest_neighbours(
        index, table(spark, rows[::20], VECTOR_SCHEMA), block_components=50
    )
    assert_rows_equal(result_df, brute_force_top_k(rows, rows[::20], 20))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [5e30]),
        (3, [-1e-30, 0.0]),
        (4, [-1.0, -1.0, 7.0]),
        (5, [2.0]),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (5, [1.0, 9.0]),
        (None, [9.0]),
        (6, None),
        (7, [1.0, None]),
    ]
    rows += [(8, []), (9, [0.0, -0.0]), (10, [1.0, math.nan]), (11, [math.inf])]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    index = build_graph_index(vectors_df, shard_components=4)
    assert_rows_equal(
        nearest_neighbours(index, vectors_df),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )
    self_match_df = nearest_neighbours(
        index, vectors_df.where("vec_id = 2"), 1, exclude_own_id=False
    )
    assert_rows_equal(self_match_df, [(2, 1, 2, 2.5e61)])


def test_incremental_update_indexes_only_new_vectors(spark, rng):
    rows = [(n, [rng.gauss(0, 1) for _ in range(3 + n // 40)]) for n in range(60)]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    base_index = build_graph_index(vectors_df.where("vec_id < 40"))
    incremental_index = build_graph_index(base_index.lacking(vectors_df))
    assert incremental_index.nodes.count() == 20
    result_df = nearest_neighbours(base_index.union(incremental_index), vectors_df, 5)
    assert_rows_equal(result_df, brute_force_top_k(rows, rows, 5))
    with pytest.raises(ValueError, match="both indexes"):
        base_index.union(base_index)


def test_handles_empty_tables(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    one_row_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert (
            collect_tuples(
                nearest_neighbours(build_graph_index(vectors_df), queries_df)
            )
            == []
        )
