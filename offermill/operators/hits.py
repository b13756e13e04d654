"""Decode product hits from page payloads and convert them to catalog rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    posexplode,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from offermill import shop
from offermill.functions.lists import (
    collection_size,
    count_containing,
    distinct_size,
    first_label,
)
from offermill.functions.numbers import nan_to_null
from offermill.functions.strict_json import SKIPPED_TYPE
from offermill.functions.text import is_filled, strip_text
from offermill.operators.dedup import deduplicate
from offermill.operators.payloads import is_rejected, parse_payloads
from offermill.operators.records import conform_to_schema, nans_to_null
from offermill.schemas import (
    CATALOG,
    DOUBLE,
    PRODUCT_HITS,
    STRING,
    STRING_ARRAY,
    make_struct,
)

HIT_ORDER = ("file_name", "hit_pos", "hit_id")

# The fields that hit_feature_columns reads.
_FEATURE_SOURCE_FIELDS = (
    "title",
    "brand_image_path",
    "thumbnails",
    "catalog_attribute_facet",
    "categories",
    "banner",
    "delivery_offers",
)

# Structs whose arrays may also appear in a payload under dotted keys, such as "categories.l0".
_LABEL_GROUP_TYPES = {
    name: PRODUCT_HITS[name].dataType for name in ("categories", "banner")
}

# Read schema for a hit's JSON. Thumbnails and attributes are only counted, so any type is accepted.
_JSON_HIT_SCHEMA = make_struct(
    StructType(
        [f for f in CATALOG if f.name in PRODUCT_HITS.names and f.name != "object_id"]
    ),
    objectID=STRING,
    brand_image_path=STRING,
    thumbnails=ArrayType(SKIPPED_TYPE),
    catalog_attribute_facet=MapType(STRING, SKIPPED_TYPE),
    delivery_offers=make_struct(min_fee=make_struct(as_float=DOUBLE)),
    **_LABEL_GROUP_TYPES,
    **{
        f"{group}.{key}": STRING_ARRAY
        for group, group_type in _LABEL_GROUP_TYPES.items()
        for key in group_type.names
    },
)


def decode_hits(
    pages: DataFrame,
    keep_columns: Sequence[str],
    original_column: str | None = None,
    *,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per hit in ``payload``, with ``keep_columns``, ``hit_pos`` and the hit's fields.

    If ``original_column`` names the column holding a page's original text, each page without hits
    also yields one row with a null ``hit_pos``. For a rejected page that row has a ``reason`` and
    the ``original_text``, so a single parse produces both hits and rejects.

    Spark cannot prune fields from the parse, so jobs that need only a few should list them in ``only``.
    """
    schema = _JSON_HIT_SCHEMA if only is None else _build_json_schema(only)
    parsed = parse_payloads(pages, schema, original_column)
    if original_column is None:
        rows = parsed.select(*keep_columns, posexplode("hits").alias("hit_pos", "hit"))
    else:
        reason = when(is_rejected(), col("outcome"))
        rows = parsed.select(
            *keep_columns, reason.alias("reason"), "original_text", "hits"
        )
        rows = rows.select("*", posexplode_outer("hits").alias("hit_pos", "hit")).drop(
            "hits"
        )

    fields = {name: col("hit")[name] for name in schema.names}
    fields["object_id"] = fields.pop("objectID")
    for group in _LABEL_GROUP_TYPES.keys() & fields:
        nested, keys = fields[group], _LABEL_GROUP_TYPES[group].names
        label_arrays = [
            coalesce(fields.pop(f"{group}.{key}"), nested[key]).alias(key)
            for key in keys
        ]
        fields[group] = struct(*label_arrays)
    return rows.withColumns(fields).drop("hit")


def hit_feature_columns() -> dict[str, Column]:
    """Return the catalog columns derived from a hit's text and collection fields, keyed by name."""
    categories = col("categories")
    return {
        "title": strip_text(col("title")),
        "delivery_offers_min_fee": nan_to_null(col("delivery_offers.min_fee.as_float")),
        "has_brand_image": is_filled(col("brand_image_path")),
        "n_thumbnails": collection_size(col("thumbnails")),
        "n_attributes": collection_size(col("catalog_attribute_facet")),
        **{
            f"n_categories_{key}": distinct_size(categories[key])
            for key in ("l0", "l1", "l2")
        },
        "n_topsales": count_containing(col("banner.categories"), shop.TOP_SALES_TAG),
        **{
            f"categories_{key}": first_label(categories[key])
            for key in ("l0", "l1", "l2", "last")
        },
    }


def add_missing_hit_fields(hits: DataFrame) -> DataFrame:
    """Add any missing fields read by :func:`hit_feature_columns` as nulls, including nested ones."""
    other_fields = [
        field for field in hits.schema if field.name not in _FEATURE_SOURCE_FIELDS
    ]
    return hits.to(
        StructType(
            other_fields + [PRODUCT_HITS[name] for name in _FEATURE_SOURCE_FIELDS]
        )
    )


def to_catalog_rows(hits: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Project hits to ``keep_columns`` and the catalog schema, filling missing columns with null."""
    return nans_to_null(
        conform_to_schema(
            hits.withColumns(hit_feature_columns()), CATALOG, keep_columns
        )
    )


def deduplicate_hits(hits: DataFrame, order: Sequence[str] = HIT_ORDER) -> DataFrame:
    """Keep each offer's first hit as a whole row. File names sort as text: page 10 precedes page 2."""
    return deduplicate(hits, ["object_id"], order)


def _build_json_schema(field_names: Sequence[str]) -> StructType:
    """Prune the hit JSON schema to the id and the given fields, in both nested and dotted form."""
    if unknown_fields := set(field_names) - {"object_id", *_JSON_HIT_SCHEMA.names}:
        raise ValueError(f"a hit has no field {min(unknown_fields)!r}")
    return StructType(
        [
            f
            for f in _JSON_HIT_SCHEMA
            if f.name.split(".")[0] in ("objectID", *field_names)
        ]
    )
