"""Select columns by data type, or by names that may contain dots, spaces or backticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    UserDefinedType,
    VariantType,
)

FLOAT_TYPES = (FloatType, DoubleType)
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType, UserDefinedType)


def quoted(name: str) -> str:
    """Backtick-quote a column or field name for use in SQL or any Spark API that takes a name."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns whose type is one of ``data_types``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def scalar_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-nested columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NESTED_TYPES)
    ]
