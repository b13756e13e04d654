"""Offer price history across crawls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    when,
)

from offermill.functions.numbers import is_finite
from offermill.operators.joins import is_hot_key
from offermill.operators.ordering import BLOCK_COLUMN, assign_range_blocks
from offermill.schemas import STRING

_OBSERVATION_ORDER = ("crawled_at", "hit_id")


def build_price_intervals(hits: DataFrame) -> DataFrame:
    """Return one row per offer and interval of constant price. Redelivered hits are deduplicated.

    Most offers need a single shuffle. A sponsored offer can account for a large share of all hits,
    so hot keys are split into evenly sized blocks and intervals are merged across block boundaries.
    """
    priced_hits = hits.where(col("object_id").isNotNull() & is_finite(col("price")))
    observations = priced_hits.select("object_id", *_OBSERVATION_ORDER, "price")
    is_hot = is_hot_key(observations, "object_id", STRING)
    return _build_unsplit_intervals(observations.where(~is_hot)).union(
        _build_hot_key_intervals(observations.where(is_hot))
    )


def _build_unsplit_intervals(observations: DataFrame) -> DataFrame:
    runs = _find_price_runs(
        observations.repartition("object_id").distinct(), ["object_id"]
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("object_id").orderBy("piece_no")
    )
    return runs.select(
        "object_id",
        col("piece_no").cast("int").alias("spell_no"),
        "price",
        "valid_from",
        next_start.alias("valid_to"),
        "n_hits",
    )


def _build_hot_key_intervals(observations: DataFrame) -> DataFrame:
    blocks = assign_range_blocks(
        observations.distinct(), ["object_id", *_OBSERVATION_ORDER]
    )
    runs = _find_price_runs(blocks, ["object_id", BLOCK_COLUMN])
    numbered_runs = runs.join(
        _compute_interval_offsets(runs), ["object_id", BLOCK_COLUMN]
    ).withColumn("spell_no", (col("spells_before") + col("piece_no")).cast("int"))

    # Each run is also grouped with the previous interval, to supply that interval's valid_to.
    is_own_interval = col("reported_to") == col("spell_no")
    return (
        numbered_runs.withColumn(
            "reported_to", explode(array("spell_no", col("spell_no") - 1))
        )
        .where(col("reported_to") > 0)
        .groupBy("object_id", "reported_to")
        .agg(
            F.min(when(is_own_interval, col("price"))).alias("price"),
            F.min(when(is_own_interval, col("valid_from"))).alias("valid_from"),
            F.min(when(~is_own_interval, col("valid_from"))).alias("valid_to"),
            F.sum(when(is_own_interval, col("n_hits"))).alias("n_hits"),
        )
        .withColumnRenamed("reported_to", "spell_no")
    )


def _find_price_runs(
    observations: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return the runs of consecutive equal prices within each group, numbered from 1."""
    window = Window.partitionBy(*group_columns).orderBy(*_OBSERVATION_ORDER)
    return (
        observations.withColumn(
            "changed", ~col("price").eqNullSafe(lag("price").over(window))
        )
        .withColumn("piece_no", count_if("changed").over(window))
        .groupBy(*group_columns, "piece_no", "price")
        .agg(F.min("crawled_at").alias("valid_from"), count("*").alias("n_hits"))
    )


def _compute_interval_offsets(runs: DataFrame) -> DataFrame:
    """Count, per offer and block, the intervals that ended before the block's first run."""
    block_window = Window.partitionBy("object_id").orderBy(BLOCK_COLUMN)
    continues_previous = col("first_price") == lag("last_price").over(block_window)
    n_prior_runs = F.sum("n_pieces").over(block_window) - col("n_pieces")
    return (
        runs.groupBy("object_id", BLOCK_COLUMN)
        .agg(
            count("*").alias("n_pieces"),
            min_by("price", "piece_no").alias("first_price"),
            max_by("price", "piece_no").alias("last_price"),
        )
        .withColumn("continues", continues_previous)
        .withColumn(
            "spells_before", n_prior_runs - count_if("continues").over(block_window)
        )
        .select("object_id", BLOCK_COLUMN, "spells_before")
    )
