"""Weighted aggregates over pre-aggregated rows, each representing ``n`` original rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def weighted_count_if(condition: Column, count_col: str = "n") -> Column:
    """Count the original rows that satisfy the condition, returning 0 instead of null."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))


def most_frequent(value_col: str, count_col: str = "n") -> Column:
    """Return the non-null value with the highest count, breaking ties by smallest value.

    Unlike ``mode``, this buffers one candidate per group instead of all its values.
    """
    return F.min(when(col(value_col).isNotNull(), struct(-col(count_col), value_col)))[
        value_col
    ]
