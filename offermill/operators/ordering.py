"""Row numbers, running totals and medians over data too large for one task.

A window over a whole table, or over a skewed key, runs in a single task. These operators instead
range-partition the data into blocks of similar size, compute within each block, and combine the
results using one aggregate per block.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from offermill.sources.scratch import materialize

BLOCK_COLUMN = "_block"

# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def assign_range_blocks(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``BLOCK_COLUMN``.

    Block IDs are non-decreasing in sort order, and tied rows share a block. Range boundaries are
    sampled, so the result is materialized to ensure that every consumer sees the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[str | Column], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers across all partitions, sorted by ``order``."""
    blocks = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(BLOCK_COLUMN, spark_partition_id())
        .withColumn(
            output_col, monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
    (row_offset,) = _compute_block_offsets(blocks, [lit(1)])
    return blocks.withColumn(output_col, row_offset + col(output_col) + start).drop(
        BLOCK_COLUMN
    )


def with_running_totals(
    df: DataFrame, order: Sequence[str | Column], **amounts: Column
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer amount."""
    blocks = assign_range_blocks(df, order)
    window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _compute_block_offsets(blocks, list(amounts.values()))
    totals = {
        name: offset + F.sum(amount).over(window)
        for (name, amount), offset in zip(amounts.items(), offsets)
    }
    return blocks.withColumns(totals).drop(BLOCK_COLUMN)


def exact_medians(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each group from a table of value counts.

    An even count gives the mean of the two middle values. Nulls are ignored, and all-null groups
    are omitted. Spark's built-in ``median`` holds all of a group's values in one task; this sorts
    only the one or two blocks that contain a group's middle values.
    """
    values = counts.where(col(value_col).isNotNull()).select(
        struct(*group_cols).alias("group"),
        col(value_col).alias("value"),
        col(weight_col).alias("n"),
    )
    blocks = assign_range_blocks(values, ["group", "value"])

    def contains_median_rank(last_rank: Column) -> Column:
        return (2 * last_rank >= col("total")) & (
            2 * (last_rank - col("n")) <= col("total")
        )

    group_window = Window.partitionBy("group")
    median_blocks = (
        blocks.groupBy("group", BLOCK_COLUMN)
        .agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(group_window))
        .withColumn("last_rank", F.sum("n").over(group_window.orderBy(BLOCK_COLUMN)))
        .where(contains_median_rank(col("last_rank")))
        .select(
            "group",
            BLOCK_COLUMN,
            "total",
            (col("last_rank") - col("n")).alias("before"),
        )
    )
    block_window = Window.partitionBy("group", BLOCK_COLUMN).orderBy("value")
    low, high = F.min("value"), F.max("value")
    return (
        blocks.join(median_blocks, ["group", BLOCK_COLUMN])
        .withColumn("last_rank", col("before") + F.sum("n").over(block_window))
        .where(contains_median_rank(col("last_rank")))
        .groupBy("group")
        .agg(when(low == high, low).otherwise(low / 2 + high / 2).alias("median"))
        .select("group.*", "median")
    )


def _compute_block_offsets(
    blocks: DataFrame, amounts: Sequence[Column]
) -> list[Column]:
    """Sum each amount over all preceding blocks. Collects one row per block to the driver."""
    sums = {
        row[0]: row[1:]
        for row in blocks.groupBy(BLOCK_COLUMN).agg(*map(F.sum, amounts)).collect()
    }
    zeros = (0,) * len(amounts)
    block_sums = [sums.get(block, zeros) for block in range(max(sums, default=0) + 1)]
    return [
        lit(list(accumulate((n or 0 for n in amount_sums), initial=0)))[
            col(BLOCK_COLUMN)
        ]
        for amount_sums in zip(*block_sums)
    ]
