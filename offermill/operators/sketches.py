"""Approximate profiles that scan the data once and shuffle only fixed-size sketches."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from offermill.functions.columns import (
    FLOAT_TYPES,
    columns_of_type,
    named,
    scalar_columns,
)
from offermill.operators.records import nans_to_null

# HyperLogLog sizes, as powers of two. Their standard errors are about 0.8% and 1.6%.
COLUMN_SKETCH_BITS = 14
GROUP_SKETCH_BITS = 12

# The median's relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def estimate_uniques(df: DataFrame) -> DataFrame:
    """Compute ``approx_uniques`` and exact ``n_rows`` and ``n_nulls`` for each scalar column."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "n_rows": count("*"),
            "n_nulls": count("*") - count(value),
            "approx_uniques": hll_sketch_estimate(
                _hll_sketch(value, COLUMN_SKETCH_BITS)
            ),
        }

    return _aggregate_per_column(df, scalar_columns(df), build_aggregates)


def estimate_float_ranges(df: DataFrame) -> DataFrame:
    """Compute ``approx_median`` and exact ``n_values``, minimum and maximum per float column."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "n_values": count(value),
            "min_value": F.min(value),
            "approx_median": percentile_approx(value, 0.5, MEDIAN_ACCURACY),
            "max_value": F.max(value),
        }

    return _aggregate_per_column(
        df, columns_of_type(df, *FLOAT_TYPES), build_aggregates
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return all values with a relative frequency of at least ``support``, and none below half that.

    The error in ``approx_rows`` is less than ``support / 10`` of the row count: a frequent-items
    sketch that tracks m values has an error of at most 3.5 / m of its input size.
    """
    cutoff = 0.75 * support
    n_reported = lit(math.ceil(2 / support))
    n_tracked = lit(math.ceil(40 / support))

    def build_aggregates(value: Column) -> dict[str, Column]:
        top_k = call_function(
            "approx_top_k", value.cast("string"), n_reported, n_tracked
        )
        return {"n_rows": count("*"), "top": top_k}

    return (
        _aggregate_per_column(df, columns, build_aggregates)
        .select(
            "column_name", "n_rows", inline("top").alias("value_text", "approx_rows")
        )
        .where(
            col("value_text").isNotNull()
            & (col("approx_rows") >= cutoff * col("n_rows"))
        )
        .drop("n_rows")
    )


def estimate_weekly_seller_offers(hits: DataFrame) -> DataFrame:
    """Count hits per seller and week, and estimate the weekly and cumulative distinct offers."""
    cumulative_window = Window.partitionBy("seller_name").orderBy("week_start")
    week_start = trunc(col("crawled_at").cast("date"), "week").alias("week_start")
    cumulative_sketch = hll_union_agg("sketch").over(cumulative_window)
    return (
        hits.where(col("seller_name").isNotNull() & col("object_id").isNotNull())
        .groupBy("seller_name", week_start)
        .agg(
            count("*").alias("n_rows"),
            _hll_sketch(col("object_id"), GROUP_SKETCH_BITS).alias("sketch"),
        )
        .withColumn("approx_week_offers", hll_sketch_estimate("sketch"))
        .withColumn("approx_total_offers", hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )


def _hll_sketch(value: Column, bits: int) -> Column:
    # Hash first so the sketch accepts any type and counts empty strings, which it otherwise ignores.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), bits)


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            *[
                expr.alias(alias)
                for alias, expr in build_aggregates(named(name)).items()
            ],
        )
        for name in columns
    ]
    return (
        nans_to_null(df).agg(array(*column_stats).alias("rows")).select(inline("rows"))
    )
