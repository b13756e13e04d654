"""Iterative graph operators. Each runs to convergence and releases superseded intermediate tables."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from offermill.operators.joins import join_lookup
from offermill.operators.records import union_by_name
from offermill.sources.scratch import MaterializedTable, materialize_with_stats

FIRST_PRUNING_DEPTH = 4


def resolve_pointer_chains(pointers: DataFrame) -> MaterializedTable:
    """Resolve ``(node, target)`` pointers, one per node, to the terminal node of each chain.

    Returns ``(node, target, n_hops, ended)``, where ``ended`` is false for a node in or leading to
    a cycle. Uses pointer jumping, so a chain of n hops takes about log2(n) iterations.
    """
    initial_columns = {"n_hops": lit(1).cast("bigint"), "ended": lit(False)}
    state = materialize_with_stats(
        pointers.select("node", "target").withColumns(initial_columns)
    )
    n_ended = 0
    while n_ended < state.n_rows:
        next_hops = state.df.select(
            col("node").alias("via"), struct("target", "n_hops", "ended").alias("next")
        )
        with_join_key = state.df.withColumn("via", when(~col("ended"), col("target")))
        next_state = join_lookup(with_join_key, next_hops, "via", state.n_bytes).select(
            "node",
            coalesce("next.target", "target").alias("target"),
            (col("n_hops") + coalesce("next.n_hops", lit(0))).alias("n_hops"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
        state = _materialize_and_release(next_state, state, n_ended=count_if("ended"))
        # An unresolved acyclic chain always has a node one jump from its end, so if nothing was
        # resolved in this iteration, all remaining nodes are in or lead to cycles.
        if state.totals["n_ended"] == n_ended:
            break
        n_ended = state.totals["n_ended"]
    return state


def shortest_depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(node, depth)`` for each node reachable from ``start_nodes``, by breadth-first search.

    The ``(source, target)`` edges are read once per level, so they should be materialized. Each
    level stores only its new nodes. Most of a site is only a few links deep, so edges into visited
    nodes are pruned each time the depth doubles, and long paths are traversed on a smaller graph.
    """
    frontier = materialize_with_stats(
        start_nodes.select("node", lit(0).alias("depth")).distinct()
    )
    compacted_levels = []
    recent_levels = []
    pruned_edges = []
    for depth in count(1):
        if not frontier.n_rows:
            return union_by_name([*compacted_levels, *recent_levels, frontier.df])
        recent_levels.append(frontier.df)
        if depth == FIRST_PRUNING_DEPTH * 2 ** len(compacted_levels):
            visited = materialize_with_stats(union_by_name(recent_levels))
            targets = visited.df.select(col("node").alias("target"))
            remaining_edges = join_lookup(
                edges, targets, "target", visited.n_bytes, "anti"
            )
            pruned_edges = [_materialize_and_release(remaining_edges, *pruned_edges)]
            compacted_levels = [*compacted_levels, visited.df]
            recent_levels = []
            edges = pruned_edges[0].df

        sources = frontier.df.select(col("node").alias("source"))
        outgoing_edges = join_lookup(edges, sources, "source", frontier.n_bytes, "semi")
        neighbours = outgoing_edges.select(
            col("target").alias("node"), lit(depth).alias("depth")
        )
        # Unlike an anti join, an aggregation combines a heavily linked page's rows before the shuffle.
        nodes = union_by_name([neighbours, *recent_levels]).groupBy("node")
        frontier = materialize_with_stats(
            nodes.agg(F.min("depth").alias("depth")).where(col("depth") == depth)
        )


def connected_components(edges: DataFrame) -> MaterializedTable:
    """Map nodes joined by undirected ``(a, b)`` edges to the smallest node of their component.

    Returns ``(node, target)`` for every node except those roots. Each iteration links nodes to
    their smallest neighbour and contracts the resulting trees to their roots, which at least halves
    the number of nodes every two iterations.
    """
    remaining = _normalize_edges(edges)
    mappings = [resolve_pointer_chains(_find_min_neighbours(remaining.df))]
    while (
        remaining := _normalize_edges(
            _contract_edges(remaining.df, mappings[-1]), remaining
        )
    ).n_rows:
        mappings.append(resolve_pointer_chains(_find_min_neighbours(remaining.df)))
    remaining.release()

    roots = mappings.pop()
    for mapping in reversed(mappings):
        remapped = replace_with_root(
            mapping.df.select("node", "target"), "target", roots
        )
        roots = _materialize_and_release(
            remapped.union(roots.df.select("node", "target")), mapping, roots
        )
    return roots


def replace_with_root(
    df: DataFrame, column: str, roots: MaterializedTable
) -> DataFrame:
    """Replace each node in ``column`` with its ``target`` in ``roots``, keeping unmatched nodes."""
    lookup = roots.df.select(col("node").alias(column), col("target").alias("_root"))
    joined = join_lookup(df, lookup, column, roots.n_bytes)
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _materialize_and_release(
    df: DataFrame, *superseded: MaterializedTable, **totals: Column
) -> MaterializedTable:
    """Materialize ``df``, then release the tables it supersedes."""
    materialized = materialize_with_stats(df, **totals)
    for table in superseded:
        table.release()
    return materialized


def _normalize_edges(
    edges: DataFrame, *superseded: MaterializedTable
) -> MaterializedTable:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return _materialize_and_release(
        ordered.where(col("a") != col("b")).distinct(), *superseded
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("target"))


def _contract_edges(edges: DataFrame, roots: MaterializedTable) -> DataFrame:
    return replace_with_root(replace_with_root(edges, "a", roots), "b", roots)
