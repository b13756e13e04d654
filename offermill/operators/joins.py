"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from offermill.functions.columns import named, quoted, scalar_columns
from offermill.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# The minimum support that Spark's freqItems accepts.
MIN_HOT_KEY_SHARE = 0.0001

# Salts are hash-partitioned, so too few buckets would load the tasks unevenly.
MIN_SALT_BUCKETS = 64


def can_broadcast(n_bytes: int) -> bool:
    """Return whether a table of this measured size is small enough to broadcast."""
    return n_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, lookup_bytes: int, how: str = "left"
) -> DataFrame:
    """Join ``lookup``, which has one row per key, to ``df``, whose join key may be skewed.

    ``lookup_bytes`` is the lookup's measured size. A small lookup is broadcast to avoid shuffling
    ``df``; a larger one uses a shuffle join with the hot keys salted. ``how`` is any join type
    that does not keep unmatched lookup rows. Null keys never match.
    """
    if can_broadcast(lookup_bytes):
        joined = df.join(broadcast(lookup), key, how)
    elif df.isStreaming:
        # Hot keys cannot be detected on a stream, but the micro-batch size bounds the skew.
        joined = df.join(lookup, key, how)
    else:
        joined = _salted_join(df, lookup, key, how)
    added_columns = [name for name in joined.columns if name not in df.columns]
    return joined.select(*map(quoted, df.columns + added_columns))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping columns, treating null keys as equal."""
    join_key = struct(*keys).alias("_group")
    right = right.select(
        join_key, *[name for name in right.columns if name not in keys]
    )
    return left.select(join_key, "*").join(right, "_group", how).drop("_group")


def is_hot_key(df: DataFrame, key: str, kind: DataType) -> Column:
    """Return a predicate matching every key with at least half a partition's share of the rows.

    Keys come from a single-pass frequent-items sketch, which may include false positives but
    reports at most two keys per shuffle partition. They are cast to ``kind``, so the predicate is
    consistent on both sides of a join.
    """
    key_hash = xxhash64(named(key).try_cast(kind))
    support = max(0.5 / get_shuffle_partitions(df.sparkSession), MIN_HOT_KEY_SHARE)
    hot_key_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], support).first()[0]
    )
    return key_hash.isin(hot_key_hashes)


def _salted_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join with each hot key salted across all tasks and its lookup row replicated per salt."""
    is_hot = is_hot_key(df, key, lookup.schema[key].dataType)
    n_salts = max(get_shuffle_partitions(df.sparkSession), MIN_SALT_BUCKETS)

    # Unlike a random salt, this one is stable across task retries. A table's first column tends
    # to have high cardinality, and the input partition id spreads even identical rows.
    salt_source = next((name for name in scalar_columns(df) if name != key), key)
    salt_hash = F.hash(quoted(salt_source)).cast("bigint") + spark_partition_id()
    salt = when(is_hot, pmod(salt_hash, n_salts)).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    salted = df.withColumn("_salt", salt)
    return salted.join(
        lookup.withColumn("_salt", lookup_salts), [key, "_salt"], how
    ).drop("_salt")
