"""Choose compact column types. The schema depends on the data, so one row per column is collected."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when
from pyspark.sql.types import IntegralType, StringType

from offermill.functions.columns import columns_of_type, named
from offermill.operators.profile import count_nulls_and_uniques
from offermill.schemas import BOOLEAN, INT, LONG, STRING, make_struct
from offermill.sources.tables import create_small_table

CATEGORICAL_METADATA_KEY = "categorical"

# Value ranges of machine integer types and of Spark integer types, narrowest first.
INT_CLASS_RANGES = {
    f"{prefix}int{bits}": (low, low + 2**bits - 1)
    for bits in (8, 16, 32, 64)
    for prefix, low in (("u", 0), ("", -(2 ** (bits - 1))))
}
STORED_TYPE_RANGES = {
    "tinyint": INT_CLASS_RANGES["int8"],
    "smallint": INT_CLASS_RANGES["int16"],
    "int": INT_CLASS_RANGES["int32"],
    "bigint": INT_CLASS_RANGES["int64"],
}

_COLUMN_LAYOUT_SCHEMA = make_struct(
    column_name=STRING, column_no=INT, stored_type=STRING, is_categorical=BOOLEAN
)
_MIN_MAX_SCHEMA = make_struct(column_name=STRING, min_value=LONG, max_value=LONG)


def categorical_report(df: DataFrame) -> DataFrame:
    """Profile each string column, flagging it as categorical if its distinct ratio is below 0.5."""
    counts = count_nulls_and_uniques(df, columns_of_type(df, StringType))
    return counts.withColumn("is_categorical", 2 * col("n_uniques") < col("n_rows"))


def mark_categorical_columns(
    df: DataFrame, report: DataFrame | None = None
) -> DataFrame:
    """Mark the columns flagged by :func:`categorical_report`, computing the report if omitted."""
    if not columns_of_type(df, StringType):
        return df
    categorical_rows = (
        (report or categorical_report(df)).where("is_categorical").collect()
    )
    return with_categorical_metadata(df, {row.column_name for row in categorical_rows})


def with_categorical_metadata(
    df: DataFrame, categorical_cols: Collection[str]
) -> DataFrame:
    """Mark exactly these string columns as categorical in metadata, which Parquet preserves."""
    for name in columns_of_type(df, StringType):
        if (name in categorical_cols) != (name in get_categorical_columns(df)):
            metadata = df.schema[name].metadata | {
                CATEGORICAL_METADATA_KEY: name in categorical_cols
            }
            df = df.withColumn(name, named(name).alias(name, metadata=metadata))
    return df


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns marked as categorical."""
    return [
        field.name
        for field in df.schema
        if field.metadata.get(CATEGORICAL_METADATA_KEY)
    ]


def integer_report(df: DataFrame) -> DataFrame:
    """Report each integer column's range and narrowest ``int_class`` and ``stored_type``."""
    ranges = [
        struct(
            lit(name).alias("column_name"),
            F.min(named(name)).cast("bigint").alias("min_value"),
            F.max(named(name)).cast("bigint").alias("max_value"),
            lit(df.schema[name].dataType.simpleString()).alias("present_type"),
        )
        for name in columns_of_type(df, IntegralType)
    ]
    return (
        df.agg(array(*ranges).alias("ranges"))
        .select(inline("ranges"))
        .withColumn("int_class", _narrowest_int_type(INT_CLASS_RANGES))
        .withColumn(
            "stored_type",
            coalesce(_narrowest_int_type(STORED_TYPE_RANGES), "present_type"),
        )
        .drop("present_type")
    )


def downcast_integer_columns(
    df: DataFrame, report: DataFrame | None = None
) -> DataFrame:
    """Cast integer columns to their :func:`integer_report` types, computing the report if omitted."""
    if not columns_of_type(df, IntegralType):
        return df
    target_types = (
        (report or integer_report(df)).select("column_name", "stored_type").collect()
    )
    return df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in target_types}
    )


def storage_report(df: DataFrame) -> DataFrame:
    """Report the current type, categorical flag and statistics of each column in a flat table.

    ``column_no`` is the zero-based column position. ``min_value`` and ``max_value`` are set only
    for integer columns with at least one non-null value.
    """
    spark = df.sparkSession
    cat_cols = get_categorical_columns(df)
    layout = [
        (name, i, dtype, name in cat_cols) for i, (name, dtype) in enumerate(df.dtypes)
    ]
    has_integers = bool(columns_of_type(df, IntegralType))
    min_max_df = (
        integer_report(df)
        if has_integers
        else create_small_table(spark, [], _MIN_MAX_SCHEMA)
    )
    stat_cols = ("n_rows", "n_nulls", "n_uniques", "min_value", "max_value")
    return (
        create_small_table(spark, layout, _COLUMN_LAYOUT_SCHEMA)
        .join(count_nulls_and_uniques(df), "column_name", "left")
        .join(min_max_df.select(_MIN_MAX_SCHEMA.names), "column_name", "left")
        .select("column_name", "column_no", *stat_cols, "stored_type", "is_categorical")
    )


def _narrowest_int_type(ranges: dict[str, tuple[int, int]]) -> Column:
    max_bigint = STORED_TYPE_RANGES["bigint"][1]
    candidate_types = [
        when(
            (col("min_value") >= low) & (col("max_value") <= min(high, max_bigint)),
            name,
        )
        for name, (low, high) in ranges.items()
    ]
    return coalesce(*candidate_types)
