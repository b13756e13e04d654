"""Count and mean encoding of categories. Fitted lookups are DataFrames at any key cardinality."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from offermill.functions.aggregates import weighted_count_if
from offermill.functions.columns import named
from offermill.functions.numbers import finite_or_null, is_finite
from offermill.ml.base import Stage, param
from offermill.operators.joins import join_lookup
from offermill.operators.records import nans_to_null
from offermill.sources.scratch import materialize_with_stats


class EncoderModel(Stage, Model):
    """Add each row's encoded value as ``outputCol``. Null and unseen keys are encoded as 0."""

    keyCol = param("keyCol", "the column to look up", TypeConverters.toString)
    outputCol = param("outputCol", "the column to add", TypeConverters.toString)
    lookupSchema = param("lookupSchema", "the lookup's schema, as JSON")
    lookupBytes = param(
        "lookupBytes", "the lookup's size in memory", TypeConverters.toInt
    )

    def __init__(self, lookup: DataFrame | None = None, **params: Any):
        super().__init__(**params)
        self.lookup = lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        key = self.setting("keyCol")
        output_col = self.setting("outputCol")
        joined = join_lookup(
            df.drop(output_col), self.lookup, key, self.setting("lookupBytes")
        )
        return joined.withColumn(output_col, coalesce(named(output_col), lit(0)))

    def save_data(self, path: str) -> None:
        self.lookup.write.parquet(f"{path}/lookup")

    def load_data(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromJson(self.setting("lookupSchema"))
        self.lookup = spark.read.schema(schema).parquet(f"{path}/lookup")


class CountEncoder(Stage, Estimator):
    """Encode ``keyCol`` by the row count of each value, output as ``<key>_count``."""

    keyCol = param("keyCol", "the column to encode", TypeConverters.toString)

    def _fit(self, df: DataFrame) -> EncoderModel:
        key = self.setting("keyCol")
        return _fit_lookup(df, key, f"{key}_count", count("*"))


class MeanEncoder(Stage, Estimator):
    """Encode each key by the mean of its finite ``valueCol``, output as ``<key>_<value>_average``.

    No smoothing or holdout is applied. If the value is the label, fit on the training set only to
    avoid target leakage; :func:`cross_validate_mean_encoding` estimates each key's held-out error.
    """

    keyCol = param("keyCol", "the column to encode", TypeConverters.toString)
    valueCol = param("valueCol", "the column to average", TypeConverters.toString)

    def _fit(self, df: DataFrame) -> EncoderModel:
        key = self.setting("keyCol")
        value_col = self.setting("valueCol")
        mean = avg(finite_or_null(named(value_col).cast("double")))
        return _fit_lookup(df, key, f"{key}_{value_col}_average", mean)


def cross_validate_mean_encoding(
    df: DataFrame, keys: Sequence[str], value_col: str, fold: Column
) -> DataFrame:
    """Compute the out-of-fold error of mean-encoding ``value_col`` by each key column.

    Returns ``n_rows``, ``n_unseen`` and ``mse`` per ``column_name`` and ``fold``. Rows with the
    same key and fold get the same estimate, so their error follows from their mean and variance.
    One aggregation therefore covers all keys and folds, with no join back to the input rows.
    """
    key_structs = [struct(lit(key), named(key).cast("string")) for key in keys]
    fold_stats = (
        nans_to_null(df.where(is_finite(named(value_col))))
        .select(
            fold.cast("int").alias("fold"),
            named(value_col).alias("value"),
            inline(array(*key_structs)).alias("column_name", "key"),
        )
        .groupBy("column_name", "key", "fold")
        .agg(
            count("*").alias("n"),
            F.sum("value").alias("sum"),
            var_pop("value").alias("var"),
        )
    )
    fold_window = Window.partitionBy("column_name", "key").orderBy("fold")
    preceding = fold_window.rowsBetween(Window.unboundedPreceding, -1)
    following = fold_window.rowsBetween(1, Window.unboundedFollowing)

    def sum_other_folds(name: str) -> Column:
        return zeroifnull(F.sum(name).over(preceding)) + zeroifnull(
            F.sum(name).over(following)
        )

    n, estimate = col("n"), col("estimate")
    out_of_fold_mean = try_divide(sum_other_folds("sum"), sum_other_folds("n"))
    squared_error = n * (col("var") + (col("sum") / n - zeroifnull(estimate)) ** 2)
    return (
        fold_stats.withColumn(
            "estimate", when(col("key").isNotNull(), out_of_fold_mean)
        )
        .groupBy("column_name", "fold")
        .agg(
            F.sum(n).alias("n_rows"),
            weighted_count_if(estimate.isNull()).alias("n_unseen"),
            (F.sum(squared_error) / F.sum(n)).alias("mse"),
        )
    )


def _fit_lookup(
    df: DataFrame, key: str, output_col: str, agg_expr: Column
) -> EncoderModel:
    keyed_df = nans_to_null(df).where(named(key).isNotNull())
    lookup = materialize_with_stats(
        keyed_df.groupBy(named(key)).agg(agg_expr.alias(output_col))
    )
    return EncoderModel(
        lookup.df,
        keyCol=key,
        outputCol=output_col,
        lookupSchema=lookup.df.schema.jsonValue(),
        lookupBytes=lookup.n_bytes,
    )
