"""Deduplicate runs of lines using a suffix array over line IDs, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    lead,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from offermill.functions.arrays import let, total
from offermill.llm.documents import document_key, unnest_columns, nest_columns
from offermill.llm.suffix_array import segment_window, suffix_array
from offermill.operators.joins import join_lookup
from offermill.operators.ordering import with_running_totals
from offermill.sources.scratch import materialize, materialize_with_stats

_RUNS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_chars: int = 50,
    shared_lines: bool = False
) -> DataFrame:
    """Remove runs of consecutive lines from ``text`` that also occur earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and line number. A run must have at least ``min_lines``
    lines and ``min_chars`` characters, counting one per line ending, so a short common line is only
    removed as part of a longer duplicate. Lines are split on line feeds and matched exactly by a
    128-bit hash. Runs never span documents, and the first occurrence of every line is kept.

    With ``shared_lines``, a line that appears in multiple documents is also deduplicated regardless
    of its length. The length thresholds then apply only to blank lines and lines that repeat within
    a single document.

    Returns every row with ``n_lines``, ``n_removed_lines`` and ``removed_runs``, the maximal
    removed ``(start, end)`` line ranges (zero-based, end-exclusive). Existing columns with these
    names are overwritten. Null texts stay null, and a text with all lines removed becomes empty.
    Rows with the same ID and text are treated as one document and get the same result. Null IDs
    sort first, and ties on ID are broken by text hash. There is no length limit on texts or
    duplicate runs, and empty input gives empty output.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    lines = docs.select(document_key().alias("sequence"), "text").select(
        "sequence", posexplode(split("text", "\n")).alias("at", "line")
    )
    n_chars = length("line") + 1
    is_short = ((n_chars < min_chars) | lit(min_lines > 1)) & lit(shared_lines)
    line_hashes = lines.select(
        "sequence",
        "at",
        unhex(substring(sha2("line", 256), 1, 32)).alias("symbol"),
        n_chars.alias("n_chars"),
        (is_short & col("line").rlike(r"(?U)\S")).alias("is_short_text"),
    )
    suffixes = suffix_array(materialize(line_hashes.distinct()))
    runs = materialize_with_stats(
        _merge_overlapping_runs(_find_duplicate_runs(suffixes, min_lines, min_chars))
    )

    docs_with_runs = join_lookup(
        nest_columns(docs, sequence=document_key()), runs.df, "sequence", runs.n_bytes
    )
    text = col("row.text")
    removed_runs = coalesce("runs", array().cast(_RUNS_TYPE))
    deduped_text = let(
        split(text, "\n"), lambda doc_lines: _remove_runs(doc_lines, col("runs"))
    )
    return unnest_columns(
        docs_with_runs,
        text=when(col("runs").isNull(), text).otherwise(deduped_text),
        n_lines=coalesce(array_size(split(text, "\n")), lit(0)),
        n_removed_lines=total(removed_runs, lambda run: run["end"] - run["start"]).cast(
            "int"
        ),
        removed_runs=removed_runs,
    )


def _find_duplicate_runs(
    suffixes: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return ``(sequence, at, length)`` runs that together fully cover every qualifying duplicate.

    A run qualifies if it meets both length thresholds. A maximal repeat is the union of the
    shortest qualifying runs starting at its lines and the shortest one ending at its last line.
    Each suffix therefore generates a candidate for every length from its own shortest qualifying
    run until the next suffix has one, which gives at most two candidates per line overall.

    Suffixes starting with the same candidate form a suffix array interval in which every ``lcp``
    (longest common prefix) is at least the run length. All but the earliest are duplicates. A line
    flagged ``is_short_text`` is also a single-line candidate if its interval spans multiple
    sequences.
    """
    line_window = segment_window().orderBy("at")
    char_offset = F.sum("n_chars").over(line_window) - col("n_chars")
    prefix_window = segment_window().orderBy("before").rangeBetween(0, min_chars - 1)
    min_length = greatest(count("*").over(prefix_window).cast("int"), lit(min_lines))
    remaining_lines = col("end") - col("at")
    is_long_enough = (col("covered") >= min_chars) & (col("needed") <= remaining_lines)
    candidate_lengths = concat(
        when(col("is_short_text"), array(lit(1))).otherwise(array()),
        when(is_long_enough, sequence("needed", "longest")).otherwise(array()),
    )
    next_min_length = lead(when(is_long_enough, col("needed"))).over(line_window)
    run_cols = ["sequence", "at", "length"]
    candidates = materialize(
        suffixes.withColumn("before", char_offset)
        .withColumns(
            {"needed": min_length, "covered": F.sum("n_chars").over(prefix_window)}
        )
        .withColumn(
            "longest", greatest("needed", coalesce(next_min_length, remaining_lines))
        )
        .withColumn("length", explode(candidate_lengths))
        .selectExpr(
            "index",
            *run_cols,
            "lcp < length AS opens",
            "is_short_text AND length = 1 AS alone"
        )
    )
    interval_start_flag = col("opens").cast("int")
    intervals = with_running_totals(
        candidates, ["length", "index"], interval=interval_start_flag
    )
    first_occurrences = intervals.groupBy("interval").agg(
        F.min(struct(*run_cols)).alias("run")
    )
    single_doc_intervals = materialize_with_stats(
        intervals.where("alone")
        .groupBy("interval")
        .agg((F.min("sequence") == F.max("sequence")).alias("is_unshared"))
        .where("is_unshared")
    )
    eligible_runs = join_lookup(
        intervals,
        single_doc_intervals.df,
        "interval",
        single_doc_intervals.n_bytes,
        "anti",
    )
    return eligible_runs.join(
        first_occurrences.select("run.*"), run_cols, "anti"
    ).select(run_cols)


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate ranges into a sorted ``runs`` array per document."""
    line_window = Window.partitionBy("sequence").orderBy("at")
    end = col("at") + col("length")
    prev_max_end = F.max(end).over(
        line_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn(
            "start", when(coalesce(prev_max_end, lit(-1)) < col("at"), col("at"))
        )
        .withColumn("start", F.max("start").over(line_window))
        .groupBy("sequence", "start")
        .agg(F.max(end).alias("end"))
        .groupBy("sequence")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
    )


def _remove_runs(lines: Column, runs: Column) -> Column:
    starts = concat(array(lit(0)), runs["end"])
    ends = concat(runs["start"], array(size(lines)))
    retained_ranges = zip_with(
        starts, ends, lambda a, b: when(a < b, sequence(a, b - 1))
    )
    return array_join(
        transform(flatten(array_compact(retained_ranges)), lambda i: lines[i]), "\n"
    )
