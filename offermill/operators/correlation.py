"""Pearson correlations between columns, for detecting redundant fields."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    lit,
    sequence,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from offermill.functions.numbers import finite_or_null
from offermill.operators.records import union_by_name


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Correlate pairs of numeric columns or nested field paths in a single scan.

    Each pair uses only the rows where both values are finite. Returns ``column_a``, ``column_b``,
    the ``missing_share`` of ``column_a``, ``n_pairs`` and ``correlation``, which is null when
    either column is constant. Each task shuffles one row of partial aggregates per pair.
    """
    paths = list(dict.fromkeys(chain(*pairs)))
    paths_a, paths_b = (list(side) for side in zip(*pairs))
    pair_index = col("pair")
    a, b = (
        col("values")[lit([paths.index(path) for path in side])[pair_index]]
        for side in (paths_a, paths_b)
    )
    values = array(*[finite_or_null(col(path).cast("double")) for path in paths])
    # Add a null placeholder row so that every pair has a group, even if the input is empty.
    values_df = union_by_name(
        [df.select(values.alias("values")), df.sparkSession.range(1, 2, 1, 1)]
    )

    x, y = col("x"), col("y")
    # Rounding can give a constant column a tiny nonzero variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return (
        values_df.select(
            "values", explode(sequence(lit(0), lit(len(pairs) - 1))).alias("pair")
        )
        .select(
            pair_index,
            when(col("values").isNotNull(), a.isNull().cast("int")).alias("is_missing"),
            when(b.isNotNull(), a).alias("x"),
            when(a.isNotNull(), b).alias("y"),
        )
        .groupBy(pair_index)
        .agg(
            lit(paths_a)[pair_index].alias("column_a"),
            lit(paths_b)[pair_index].alias("column_b"),
            avg("is_missing").alias("missing_share"),
            count(x).alias("n_pairs"),
            when(both_vary, clamped).alias("correlation"),
        )
        .drop("pair")
    )
