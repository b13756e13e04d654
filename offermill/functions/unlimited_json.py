"""Fallback parser for JSON documents that exceed Spark's size or depth limits.

Spark rejects valid documents with very long strings, keys or numbers, very deep nesting, or an
excessive total size. This parser has no such limits and uses the ``strict_json`` decoding rules.
"""

import json
import re
from collections.abc import Sequence
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from offermill.functions.strict_json import TYPE_NAME, decoded_type

# Documents that exceed Python's recursion limit are parsed this many nesting levels at a time.
_MAX_DEPTH_PER_PARSE = 100

_STRING_OR_BRACKET_RE = re.compile(
    r'(?s)"(?:[^"\\]++|\\.)*+"?|(?P<opens>[\[{])|(?P<closes>[\]}])'
)

_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def read_document(
    text: Column, path: Sequence[int | str], data_type: DataType
) -> Column:
    """Return a struct with the ``value`` at ``path`` as ``data_type``, or null for invalid JSON."""
    return_type = StructType([StructField("value", decoded_type(data_type))])
    arrow_type = to_arrow_type(return_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        values = [
            _extract_value(text, path, data_type) if text else None
            for text in texts.to_pylist()
        ]
        return pa.array(values, arrow_type)

    return arrow_udf(parse_batch, return_type)(make_valid_utf8(text))


def _extract_value(
    text: str, path: Sequence[int | str], data_type: DataType
) -> dict[str, Any] | None:
    try:
        value = _parse_any_depth(text)
    except ValueError:
        return None
    for key in path:
        members = dict(enumerate(value)) if isinstance(value, list) else value
        value = members.get(key) if isinstance(members, dict) else None
    return {"value": _decode_value(value, data_type)}


def _parse_any_depth(text: str) -> Any:
    """Parse JSON of any depth.

    If the recursion limit is hit, subtrees nested deeper than any schema reaches are validated
    separately and replaced with empty arrays.
    """
    with suppress(RecursionError):
        return _parse_json(text)
    fragment_stack, depth, start = [[]], 0, 0
    for token in _STRING_OR_BRACKET_RE.finditer(text):
        depth += bool(token["opens"])
        is_split_depth = depth > 0 and depth % _MAX_DEPTH_PER_PARSE == 0
        if is_split_depth and token["opens"]:
            fragment_stack[-1].append(text[start : token.start()] + "[]")
            fragment_stack.append([])
            start = token.start()
        elif is_split_depth and token["closes"]:
            _parse_json("".join(fragment_stack.pop()) + text[start : token.end()])
            start = token.end()
        depth -= bool(token["closes"])
    return _parse_json("".join(fragment_stack.pop()) + text[start:])


def _parse_json(text: str) -> Any:
    # Python accepts NaN and Infinity, which are not valid JSON; ``int`` raises on both.
    return json.loads(text, parse_int=_parse_int, parse_constant=int)


def _parse_int(digits: str) -> int | float:
    return (
        int(digits)
        if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        else float(digits)
    )


def _decode_value(value: Any, data_type: DataType) -> Any:
    if data_type == TYPE_NAME:
        return _TYPE_NAMES.get(type(value), "number")
    match data_type, value:
        case StructType(), _:
            members = value if isinstance(value, dict) else {}
            return {
                field.name: _decode_value(members.get(field.name), field.dataType)
                for field in data_type
            }
        case ArrayType(), list():
            return [_decode_value(element, data_type.elementType) for element in value]
        case MapType(), dict():
            return [
                *{
                    _encode_utf8(key): _decode_value(v, data_type.valueType)
                    for key, v in value.items()
                }.items()
            ]
        case StringType(), str():
            return _encode_utf8(value)
        case _, bool():
            return value if data_type == BooleanType() else None
        case LongType(), int():
            return value
        case DoubleType(), int() | float():
            return float(value)
    return None


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates with a question mark as Spark does."""
    return text.encode(errors="replace")
