"""Strict JSON parsing and decoding using Spark's variant type.

``from_json`` is too permissive for validating pages: it ignores trailing text, and it coerces a
number to a string or an object to a single-element array. Here a document must be exactly one
JSON value, and a value of the wrong JSON type becomes null without affecting its siblings.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, try_parse_json, try_variant_get, xxhash64
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from offermill.functions.columns import quoted

# Sentinel schema types that match a value of any JSON type. SKIPPED_TYPE decodes to a null
# placeholder; TYPE_NAME decodes to the name of the value's JSON type.
SKIPPED_TYPE = NullType()
TYPE_NAME = VariantType()

JSON_TYPES = ("null", "string", "number", "boolean", "array", "object")

# Maps a serialized value's first character to its JSON type; anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "n": "null",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}

# The variant types that each Spark type accepts. Arrays and objects fail the cast to double.
_TYPE_CHECK_SQL = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "bigint": "= 'BIGINT'",
    "double": "NOT IN ('STRING', 'BOOLEAN')",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value; by default the document is rejected.

    Spark only exposes this as a session setting and reads it at execution time, so it stays set.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse text into a variant for :func:`is_valid_document` and :func:`document_get`.

    Spark stops reading after the first value. To detect trailing text without a second parse, the
    text is parsed as ``[text,hash]``, using its own hash as a sentinel: the hash is the second
    element only if the text is exactly one JSON value.

    A null result does not imply a syntax error: Spark also rejects JSON that is deeply nested or
    has very long tokens. Use ``unlimited_json`` for those documents.
    """
    return try_parse_json(concat(lit("["), text, lit(","), xxhash64(text), lit("]")))


def is_valid_document(document: Column, text: Column) -> Column:
    """Return whether ``text``, parsed as ``document``, is exactly one JSON value; never null."""
    return try_variant_get(document, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def document_get(document: Column, path: str, data_type: DataType) -> Column:
    """Extract the value at a path like ``[0].hits``, shaped as ``data_type`` with variant leaves.

    An expected array or object is null if the document has a different type at that position.
    """
    return try_variant_get(document, f"$[0]{path}", _variant_leaf_ddl(data_type))


def decode(path: str, data_type: DataType) -> Column:
    """Decode a column or field produced by :func:`document_get` to ``data_type``.

    A scalar of the wrong JSON type decodes to null. A double accepts any number, but a ``bigint``
    only accepts numbers written without a fraction or exponent.
    """
    return F.expr(_build_decode_sql(path, data_type))


def decoded_type(data_type: DataType) -> DataType:
    """Return the output type of :func:`decode`, with ``TYPE_NAME`` replaced by string."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, decoded_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(decoded_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, decoded_type(data_type.valueType))
    return StringType() if data_type == TYPE_NAME else data_type


def _build_decode_sql(expr: str, data_type: DataType) -> str:
    if data_type == SKIPPED_TYPE:
        return "NULL"
    if data_type == TYPE_NAME:
        # Use a map lookup because CASE would re-evaluate its operand for every branch.
        map_entries = ", ".join(
            f"{ord(char)}, '{name}'" for char, name in _TYPE_BY_FIRST_CHAR.items()
        )
        return f"coalesce(try_element_at(map({map_entries}), ascii(to_json({expr}))), 'number')"
    if isinstance(data_type, StructType):
        field_types = {quoted(field.name): field.dataType for field in data_type}
        fields = [
            _build_decode_sql(f"{expr}.{name}", field_types[name]) + f" AS {name}"
            for name in field_types
        ]
        return f"struct({', '.join(fields)})"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, element -> {_build_decode_sql('element', data_type.elementType)})"
    if isinstance(data_type, MapType):
        return f"transform_values({expr}, (key, item) -> {_build_decode_sql('item', data_type.valueType)})"
    sql_type = data_type.simpleString()
    return f"if(schema_of_variant({expr}) {_TYPE_CHECK_SQL[sql_type]}, try_cast({expr} AS {sql_type}), NULL)"


def _variant_leaf_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = [
            f"{quoted(f.name)}:{_variant_leaf_ddl(f.dataType)}" for f in data_type
        ]
        return f"struct<{','.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_leaf_ddl(data_type.elementType)}>"
    return "map<string,variant>" if isinstance(data_type, MapType) else "variant"
