"""Tests that skew-handling operators return exact results when their input spans multiple partitions."""

import math
import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from offermill.operators import graph, joins, ordering
from offermill.operators.dedup import deduplicate
from offermill.operators.history import build_price_intervals
from offermill.operators.joins import join_lookup
from offermill.plans.marketplace_sql import PRICE_HISTORY
from offermill.schemas import LONG
from offermill.session import session_options
from offermill.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    table,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_deduplicate_sorts_file_names_lexicographically_and_groups_null_keys(spark):
    rows = [("p-1", 0, "a"), ("p-1", 1, "a"), ("p-2", 0, "b"), ("p-10", 0, "b")]
    rows += [("p-2", 1, None), ("p-2", 2, None)]
    hits = table(spark, rows * 3, "file string, pos int, id string").repartition(5)
    deduplicated = deduplicate(hits, ["id"], ["file", "pos"])
    for result in (deduplicated, deduplicate(deduplicated, ["id"], ["file", "pos"])):
        assert_rows_equal(result, [("p-1", 0, "a"), ("p-10", 0, "b"), ("p-2", 1, None)])


@pytest.mark.parametrize("hot", ["hot", "unseen", None])
def test_large_lookup_join_salts_hot_key_even_with_identical_rows(spark, hot):
    keys = [hot] * 6000 + [str(number) for number in range(2000)]
    df = table(spark, [(key,) for key in keys], "key string").repartition(16)
    lookup = table(spark, [("hot", 1), ("7", 2), (None, 3)], "key string, value int")
    joined = join_lookup(df, lookup, "key", lookup_bytes=100)

    assert "Broadcast" not in get_physical_plan(joined)
    assert_rows_equal(joined, [(key, {"hot": 1, "7": 2}.get(key)) for key in keys])
    assert (
        max(Counter(collect_tuples(joined.select(spark_partition_id()))).values())
        < 3500
    )


def test_salted_join_matches_keys_of_different_integer_types(spark):
    df = table(spark, [(7,)] * 100, "key smallint").repartition(8)
    lookup = table(spark, [(7, "found")], "key bigint, value string")
    assert_rows_equal(
        join_lookup(df, lookup, "key", lookup_bytes=100), [(7, "found")] * 100
    )


def test_price_intervals_match_sql_for_hot_and_regular_keys(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HOT_KEY_SHARE", 0.2)
    intervals = build_price_intervals(read_table(spark, awkward_dir, "product_hits"))
    assert_matches_sql(intervals, awkward_dir, PRICE_HISTORY)


def test_hot_key_threshold_is_lower_with_many_shuffle_partitions(spark):
    df = spark.range(60_000).select(expr("if(id % 1500 = 0, -1, id)").alias("key"))
    with session_options(spark, {"spark.sql.shuffle.partitions": "1000"}):
        is_hot = joins.is_hot_key(df.coalesce(1), "key", LONG)
    assert df.where(is_hot & (col("key") == -1)).count() == 40


def test_row_numbers_and_running_totals_continue_across_range_blocks(spark):
    values = random.Random(0).sample(range(10_000), 900)
    df = table(spark, [(value,) for value in values], "value int")
    order_by = [desc("value")]
    values.sort(reverse=True)

    assert (
        ordering.assign_range_blocks(df, order_by)
        .select(ordering.BLOCK_COLUMN)
        .distinct()
        .count()
        == 8
    )
    assert_rows_equal(
        ordering.with_global_row_number(df, order_by, "place", 1),
        zip(values, range(1, 901)),
    )
    totals = ordering.with_running_totals(df, order_by, so_far=col("value"))
    assert_rows_equal(totals, zip(values, accumulate(values)))


def test_medians_are_exact_regardless_of_block_boundaries(spark):
    rng = random.Random(0)
    groups = {
        str(n): [float(rng.randrange(30)) for _ in range(n + 1)] for n in range(40)
    }
    groups |= {
        None: [rng.random() for _ in range(600)],
        "infinite": [1.0, math.inf, math.inf],
    }
    rows = [
        (name, *value_count)
        for name, values in groups.items()
        for value_count in Counter(values).items()
    ]
    counts = table(
        spark, [*rows, ("0", None, 9), ("bare", None, 1)], "g string, v double, n long"
    )
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_rows_equal(ordering.exact_medians(counts, ["g"], "v", "n"), expected)


def test_median_is_interpolated_across_block_boundary(spark):
    counts = table(
        spark, [("g", float(v), 1) for v in range(8)], "g string, v double, n long"
    )
    assert_rows_equal(ordering.exact_medians(counts, ["g"], "v", "n"), [("g", 3.5)])


def test_resolves_long_chains_and_flags_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    cycle_edges = [(500, 501), (501, 502), (502, 500), (503, 501), (600, 600)]
    resolved = graph.resolve_pointer_chains(
        table(spark, chain_edges + cycle_edges, "node int, target int")
    ).df
    assert_rows_equal(
        resolved.where("ended"),
        [(node, 300, 300 - node, True) for node, _ in chain_edges],
    )
    assert_rows_equal(
        resolved.where("not ended").select("node"), [(node,) for node, _ in cycle_edges]
    )


def test_finds_connected_components_of_long_random_paths_and_star_graph(
    spark, own_scratch
):
    nodes = random.Random(0).sample(range(400), 400)
    components = [nodes[:250], nodes[250:]]
    edges = [edge for component in components for edge in zip(component, component[1:])]
    edges += [(999, leaf) for leaf in range(500, 560)] + [(2000, 2000)]
    components.append([*range(500, 560), 999])
    roots = graph.connected_components(table(spark, edges, "a int, b int")).df
    assert len(list(own_scratch.iterdir())) == 1
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(roots.select("node", "target"), expected)


def test_shortest_depths_are_correct_after_pruning(spark, monkeypatch):
    monkeypatch.setattr(graph, "FIRST_PRUNING_DEPTH", 2)
    edges = [(0, 1), (1, 2), (2, 3), (3, 0), (0, 3), (3, 4), (4, 4), (8, 9), (9, 0)]
    edges += [(4, 5), (5, 1), (5, 6), (6, 4), (6, 7), (7, 0), (7, 5)]
    depths = graph.shortest_depths(
        table(spark, edges, "source int, target int"), table(spark, [(0,)], "node int")
    )
    assert_rows_equal(
        depths, [(0, 0), (1, 1), (2, 2), (3, 1), (4, 2), (5, 3), (6, 4), (7, 5)]
    )
