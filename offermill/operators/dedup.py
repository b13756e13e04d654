"""Deduplicate DataFrames, keeping one complete row per key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``. Null keys form one group.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits at
    most one row per key, so a heavily skewed key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def deduplicate_within_partitions(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Like :func:`deduplicate`, but without a shuffle. A key's rows must be in the same partition.

    Spark loses partitioning information when rows pass through Python, so a window function would
    shuffle them again.
    """

    def drop_consecutive_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key = None
        for batch in batches:
            key = batch["_key"]
            prev_key = pa.concat_arrays([pa.array([last_key], key.type), key[:-1]])
            last_key = key[-1].as_py()
            yield batch.filter(
                pc.not_equal(key, prev_key).fill_null(True)
            ).drop_columns("_key")

    keyed_df = df.withColumn("_key", to_json(struct(*keys)).cast("binary"))
    return keyed_df.sortWithinPartitions("_key", *order).mapInArrow(
        drop_consecutive_duplicates, df.schema
    )
