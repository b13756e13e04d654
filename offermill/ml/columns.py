"""Stateless transformers that cast and rename columns."""

from collections import Counter

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DataType, LongType

from offermill.functions.columns import FLOAT_TYPES, named
from offermill.functions.names import clean_name, clean_names
from offermill.ml.base import Stage, param
from offermill.operators.compaction import (
    get_categorical_columns,
    with_categorical_metadata,
)
from offermill.operators.joins import join_lookup
from offermill.schemas import STRING
from offermill.sources.scratch import materialize, materialize_with_stats

CATEGORY = "category"


def _type_name(kind: str | DataType | type[DataType]) -> str:
    if isinstance(kind, type):
        kind = kind()
    if isinstance(kind, DataType):
        return kind.simpleString()
    if kind and isinstance(kind, str):
        return kind
    raise TypeError("expected a Spark type or the name of one")


class TypeConverter(Stage, Transformer):
    """Cast every column whose type is exactly ``fromType`` to ``toType``.

    Both accept a Spark type or a type name, where ``"category"`` means a string column marked as
    categorical. Values that cannot be cast become null instead of raising an error.
    """

    fromType = param("fromType", "the type of the columns to convert", _type_name)
    toType = param("toType", "the type that they get", _type_name)

    def _transform(self, df: DataFrame) -> DataFrame:
        names = self.setting("fromType"), self.setting("toType")
        from_category, to_category = (name == CATEGORY for name in names)
        source, target = (
            STRING if name == CATEGORY else DataType.fromDDL(name) for name in names
        )

        def convert(value: Column) -> Column:
            if isinstance(source, FLOAT_TYPES) and isinstance(target, LongType):
                # Spark's overflow check rounds the maximum bigint up, so it wrongly accepts 2**63.
                value = when(value < 2.0**63, value)
            return value.try_cast(target)

        cat_cols = set(get_categorical_columns(df))
        to_cast = (
            cat_cols
            if from_category
            else {f.name for f in df.schema if f.dataType == source}
        )
        unmarked_df = with_categorical_metadata(df, cat_cols - to_cast)
        cast_df = unmarked_df.withColumns(
            {name: convert(named(name)) for name in to_cast}
        )
        return (
            with_categorical_metadata(cast_df, cat_cols | to_cast)
            if to_category
            else cast_df
        )


class NameCleaner(Stage, Transformer):
    """Rename every column with :func:`clean_name`, raising ``ValueError`` on name collisions."""

    def _transform(self, df: DataFrame) -> DataFrame:
        names = [clean_name(name) for name in df.columns]
        name_counts = Counter(names)
        if colliding := [
            old for old, new in zip(df.columns, names) if name_counts[new] > 1
        ]:
            raise ValueError(
                f"these columns would end up with the same name: {colliding}"
            )
        return df.toDF(*names)


def check_labels(labels: DataFrame) -> DataFrame:
    """Return each distinct ``label`` with its ``clean_name`` and a ``collides`` flag."""
    cleaned = materialize(
        labels.select("label")
        .distinct()
        .withColumn("clean_name", clean_names(col("label")))
    )
    collisions = materialize_with_stats(
        cleaned.groupBy("clean_name").agg((count("*") > 1).alias("collides"))
    )
    return join_lookup(cleaned, collisions.df, "clean_name", collisions.n_bytes)
