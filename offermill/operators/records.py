"""Reshape nested records into flat tables. None of these operators shuffles."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode
from pyspark.sql.types import DataType, StructType

from offermill.functions.columns import FLOAT_TYPES, columns_of_type, named, quoted
from offermill.functions.numbers import nan_to_null


def hoist_paths(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Copy nested values to top-level columns, given as ``{name: "dotted.path"}``.

    A null at any level yields null. Paths that are missing from the schema are skipped.
    """
    valid_paths = {
        name: path
        for name, path in paths.items()
        if _has_field_path(df.schema, path.split("."))
    }
    return df.withColumns({name: col(path) for name, path in valid_paths.items()})


def drop_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, or nested fields given as dotted paths. Missing names are ignored."""
    for name in names:
        parts = name.split(".")
        if name in df.columns:
            df = df.drop(name)
        elif _has_field_path(df.schema, parts):
            parent_type = reduce(
                lambda dtype, part: dtype[part].dataType, parts[:-1], df.schema
            )
            if len(parent_type) == 1:
                df = drop_fields(df, [".".join(parts[:-1])])
            else:
                df = df.withColumn(
                    parts[0], named(parts[0]).dropFields(".".join(parts[1:]))
                )
    return df


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct fields into top-level columns. Arrays and maps are unchanged."""

    def iter_leaves(
        name: str, value: Column, dtype: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(dtype, StructType):
            yield name.replace(".", separator), value
            return
        for field in dtype:
            yield from iter_leaves(
                name + separator + field.name, value[field.name], field.dataType
            )

    # A dotted key 'a.b' and a nested field a -> b flatten to the same name, so coalesce them.
    values_by_name: dict[str, list[Column]] = {}
    for field in df.schema:
        for name, value in iter_leaves(field.name, named(field.name), field.dataType):
            values_by_name.setdefault(name, []).append(value)
    return df.select(
        *[coalesce(*values).alias(name) for name, values in values_by_name.items()]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_cols`` followed by exactly the columns of ``schema``.

    Missing columns are filled with nulls, and values that cannot be cast become null.
    """
    input_cols = set(df.columns)
    columns = [
        quoted(f.name) if f.name in input_cols else lit(None).alias(f.name)
        for f in schema
    ]
    projected = df.select(*keep_cols, *columns)
    fields_to_cast = [
        f for f in schema if projected.schema[f.name].dataType != f.dataType
    ]
    return projected.withColumns(
        {f.name: named(f.name).try_cast(f.dataType) for f in fields_to_cast}
    )


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every float column."""
    float_cols = columns_of_type(df, *FLOAT_TYPES)
    return df.withColumns({name: nan_to_null(quoted(name)) for name in float_cols})


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def explode_map(df: DataFrame, column: str, key: str, value: str) -> DataFrame:
    """Explode a map column into one row per entry: ``pos`` in stored order, key and value."""
    return df.select("*", posexplode(column).alias("pos", key, value)).drop(column)


def _has_field_path(dtype: DataType, parts: Sequence[str]) -> bool:
    for part in parts:
        if not isinstance(dtype, StructType) or part not in dtype.names:
            return False
        dtype = dtype[part].dataType
    return True
