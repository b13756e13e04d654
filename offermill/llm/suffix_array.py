"""Suffix array and longest common prefix (LCP) array over many sequences, using only DataFrames.

A symbol that occurs once cannot be part of a repeat. Such symbols are dropped, which splits their
sequences into segments, and each suffix ends with its segment. The input may be heavily skewed
towards one symbol or suffix: duplicates are pre-aggregated before the shuffle, and no window
partition is larger than one sequence or the square root of the input size.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from offermill.functions.numbers import integer_divide
from offermill.operators.joins import join_lookup
from offermill.operators.ordering import with_global_row_number, with_running_totals
from offermill.sources.scratch import materialize_with_stats


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of a table with one ``symbol`` per ``sequence`` and position ``at``.

    Returns the rows of repeated symbols without the ``symbol`` column. Adds the suffix's ``index``
    in sorted order, the ``end`` of its segment, and ``lcp``, the length of its common prefix with
    the preceding suffix. Ties are broken by position. The input is read twice, so materialize it.
    """
    passthrough_cols = [name for name in symbols.columns if name != "symbol"]
    ranked = _rank_by_prefix_doubling(*_build_repeated_segments(symbols))
    sorted_suffixes = with_global_row_number(
        ranked, ["rank", "sequence", "at"], "index"
    )
    return _add_lcp(sorted_suffixes).select(*passthrough_cols, "end", "index", "lcp")


def segment_window() -> WindowSpec:
    """Return a window partitioned by segment."""
    return Window.partitionBy("sequence", "end")


def _build_repeated_segments(symbols: DataFrame) -> tuple[DataFrame, int]:
    """Return repeated-symbol rows and their count. ``code`` counts the rows of smaller symbols."""
    counts = symbols.groupBy("symbol").count().where(col("count") > 1)
    running_totals = with_running_totals(counts, ["symbol"], through=col("count"))
    codes = materialize_with_stats(
        running_totals.withColumn("code", expr("through - count")), n=F.max("through")
    )
    lookup = codes.df.select("symbol", "code")

    reverse_window = Window.partitionBy("sequence").orderBy(desc("at"))
    position = col("at")
    is_segment_end = ~lag("at").over(reverse_window).eqNullSafe(position + 1)
    has_previous = lead("at").over(reverse_window) == position - 1
    segments = (
        join_lookup(symbols, lookup, "symbol", codes.n_bytes, "inner")
        .drop("symbol")
        .withColumn(
            "code_before", when(has_previous, lead("code").over(reverse_window))
        )
        .withColumn("end", when(is_segment_end, position + 1))
        .withColumn("end", F.min("end").over(reverse_window))
    )
    return segments, codes.totals["n"] or 0


def _rank_by_prefix_doubling(segments: DataFrame, n_suffixes: int) -> DataFrame:
    """Add ``rank``, the number of smaller suffixes, and ``moved``, the width of its last change.

    Each iteration pairs a suffix's rank on its first ``width`` symbols with the rank ``width``
    positions ahead, doubling the ranked prefix length. A suffix is open while its rank group can
    still split. Only open suffixes are re-ranked, and segments without any skip later iterations.
    """
    initial_cols = {"rank": col("code"), "moved": lit(0), "is_open": lit(True)}
    state = segments.withColumns(initial_cols)
    converged_dfs = []
    for width in (2**exponent for exponent in count()):
        next_rank = lead("rank", width, -1).over(segment_window().orderBy("at"))
        paired = state.withColumns(
            {
                "pair": when(col("is_open"), struct("rank", next_rank.alias("onward"))),
                "is_needed": F.max("is_open").over(segment_window()),
            }
        )
        current = materialize_with_stats(paired, n_open=count_if("is_open"))
        converged_dfs.append(current.df.where(~col("is_needed")))
        if not current.totals["n_open"]:
            return reduce(DataFrame.union, converged_dfs).drop(
                "pair", "is_open", "is_needed"
            )

        groups = materialize_with_stats(
            _split_rank_groups(current.df.where("is_open"), width, n_suffixes)
        )
        joined = join_lookup(
            current.df.where("is_needed"), groups.df, "pair", groups.n_bytes
        )
        updated_cols = {
            "rank": col("rank") + coalesce("n_passed", lit(0)),
            "moved": when(col("n_passed") > 0, width).otherwise(col("moved")),
            "is_open": coalesce("can_split", lit(False)),
        }
        state = joined.withColumns(updated_cols).select(state.columns)


def _split_rank_groups(suffixes: DataFrame, width: int, n_suffixes: int) -> DataFrame:
    """Return each ``pair``'s offset within its rank group and whether it can split further."""
    can_split = (F.count("*") > 1) & (F.max(col("end") - col("at")) > 2 * width)
    band = integer_divide(col("pair.onward"), math.isqrt(n_suffixes) + 1)
    band_window = Window.partitionBy("rank", "band")
    pair_counts = (
        suffixes.groupBy("pair")
        .agg(F.count("*").alias("n"), can_split.alias("can_split"))
        .withColumns({"rank": col("pair.rank"), "band": band})
        .withColumn("before", F.sum("n").over(band_window.orderBy("pair")) - col("n"))
    )
    band_counts = (
        suffixes.groupBy("rank", band.alias("band"))
        .count()
        .withColumn(
            "through", F.sum("count").over(Window.partitionBy("rank").orderBy("band"))
        )
    )
    rank_offset = (col("through") - col("count") + col("before")).alias("n_passed")
    return pair_counts.join(band_counts, ["rank", "band"]).select(
        "pair", rank_offset, "can_split"
    )


def _add_lcp(sorted_suffixes: DataFrame) -> DataFrame:
    """Add ``lcp`` by comparing only the irreducible pairs of adjacent suffixes.

    A suffix that split from its predecessor's rank group at some width has an LCP between that
    width and twice that width. If both are preceded by the same symbol, the LCP is reducible: it is
    one less than that of the suffix one position earlier. Only the remaining pairs are compared,
    and their LCPs sum to O(n log n).
    """
    length = col("end") - col("at")
    min_lcp = when(col("index") > col("rank"), length).otherwise(col("moved"))
    predecessors = sorted_suffixes.select(
        (col("index") + 1).alias("index"),
        struct("sequence", "at", length.alias("length"), "code_before").alias("other"),
    )
    is_reducible = coalesce(col("code_before") == col("other.code_before"), lit(False))
    offsets = (
        sorted_suffixes.where((col("index") == col("rank")) & (col("moved") > 1))
        .join(predecessors, "index")
        .withColumn("at_most", least(2 * col("moved") - 1, length, "other.length"))
        .where(~is_reducible & (col("moved") < col("at_most")))
        .withColumn("offset", explode(sequence("moved", col("at_most") - 1)))
    )
    positions = array(
        struct("sequence", (col("at") + col("offset")).alias("at")),
        struct("other.sequence", (col("other.at") + col("offset")).alias("at")),
    )
    irreducible_lcps = (
        offsets.select("index", "at_most", "offset", inline(positions))
        .join(sorted_suffixes.select("sequence", "at", "code"), ["sequence", "at"])
        .repartition("index")
        .groupBy("index", "at_most", "offset")
        .agg((F.min("code") != F.max("code")).alias("differs"))
        .groupBy("index")
        .agg(F.min(expr("if(differs, offset, at_most)")).alias("compared"))
    )
    match_end = F.max(col("at") + coalesce("compared", min_lcp)).over(
        segment_window().orderBy("at")
    )
    return sorted_suffixes.join(irreducible_lcps, "index", "left").withColumn(
        "lcp", match_end - col("at")
    )
