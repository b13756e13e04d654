"""DuckDB SQL for the queries that transform hits and build, merge and compare catalogs."""

from collections.abc import Iterable

from offermill.plans.parsing_sql import (
    EXPLODE_HITS,
    FILE_HITS,
    json_field_sql,
    json_scalar_sql,
)
from offermill.schemas import CATALOG, DOUBLE, PRODUCT_HITS

_OFFER_FIELDS = CATALOG.names[1:]
_COPIED_FIELDS = [name for name in _OFFER_FIELDS if name in PRODUCT_HITS.names]
_CATEGORY_LEVELS = ("l0", "l1", "l2", "last")


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render a SQL template with each name substituted for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


def strip_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing whitespace from a string."""
    whitespace_pattern = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def nan_to_null_sql(expr: str) -> str:
    """Build SQL that converts NaN to null. Parquet statistics would optimize ``nullif`` away."""
    return f"if(isnan({expr}), NULL, {expr})"


def select_list_sql(columns: Iterable[str]) -> str:
    """Build a select list of the given columns, converting NaN to null in the catalog's doubles."""
    double_columns = {field.name for field in CATALOG if field.dataType == DOUBLE}
    return ", ".join(
        f"{nan_to_null_sql(c)} AS {c}" if c in double_columns else c for c in columns
    )


def _json_list_sql(expr: str) -> str:
    return f"if(json_type({expr}) = 'ARRAY', json_extract({expr}, '$[*]'), NULL)"


def _json_labels_sql(parent_key: str, key: str) -> str:
    dotted_expr = _json_list_sql(json_field_sql("hit", f"{parent_key}.{key}"))
    nested_expr = _json_list_sql(json_field_sql(json_field_sql("hit", parent_key), key))
    return f"list_transform(coalesce({dotted_expr}, {nested_expr}), lambda e: {json_scalar_sql('e', 'string')})"


def _json_column_sql(name: str) -> str:
    expr = json_scalar_sql(
        json_field_sql("hit", name), CATALOG[name].dataType.simpleString()
    )
    return f"{expr} AS {name}"


_FEATURE_SELECT_LIST = f"""
    {strip_sql("title")} AS title,
    {nan_to_null_sql("delivery_offers.min_fee.as_float")} AS delivery_offers_min_fee,
    coalesce(brand_image_path <> '', false) AS has_brand_image,
    coalesce(len(thumbnails), 0)::INT AS n_thumbnails,
    coalesce(len(attribute_labels), 0)::INT AS n_attributes,
    {render_for_each(
        "coalesce(list_unique(categories.{0}) "
        "+ (list_count(categories.{0}) < len(categories.{0}))::INT, 0)::INT AS n_categories_{0}",
        _CATEGORY_LEVELS[:3],
    )},
    if(list_count(banner.categories) = len(banner.categories),
       len(list_filter(banner.categories, lambda tag: contains(tag, 'topSales'))), 0
    )::INT AS n_topsales,
    {render_for_each(strip_sql("categories.{0}[1]") + " AS categories_{0}", _CATEGORY_LEVELS)}
"""

_CATALOG_SELECT_LIST = select_list_sql(CATALOG.names)
_PASSTHROUGH_SELECT_LIST = ", ".join(
    ["object_id", *(name for name in _COPIED_FIELDS if name != "title")]
)
_HITS_QUERY = (
    "SELECT *, map_keys(catalog_attribute_facet) AS attribute_labels FROM product_hits"
)
_MIN_FEE_EXPR = json_field_sql(
    json_field_sql(json_field_sql("hit", "delivery_offers"), "min_fee"), "as_float"
)

DEDUPLICATED_HITS = f"""
{_HITS_QUERY} QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY file_name, hit_pos, hit_id) = 1
"""

LOAD_CATALOG = f"""
WITH kept AS MATERIALIZED (
    SELECT hit, {json_scalar_sql(json_field_sql("hit", "objectID"), "string")} AS object_id
    FROM ({FILE_HITS})
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY file_name, hit_pos) = 1
), decoded AS MATERIALIZED (
    SELECT object_id, {", ".join(map(_json_column_sql, _COPIED_FIELDS))},
           {json_scalar_sql(json_field_sql("hit", "brand_image_path"), "string")} AS brand_image_path,
           {_json_list_sql(json_field_sql("hit", "thumbnails"))} AS thumbnails,
           list_distinct(json_keys({json_field_sql("hit", "catalog_attribute_facet")}))
               AS attribute_labels,
           struct_pack({", ".join(f"{k} := {_json_labels_sql('categories', k)}" for k in _CATEGORY_LEVELS)})
               AS categories,
           struct_pack(categories := {_json_labels_sql("banner", "categories")}) AS banner,
           struct_pack(min_fee := struct_pack(as_float := {json_scalar_sql(_MIN_FEE_EXPR, "double")}))
               AS delivery_offers
    FROM kept
)
SELECT {_CATALOG_SELECT_LIST} FROM (SELECT {_PASSTHROUGH_SELECT_LIST}, {_FEATURE_SELECT_LIST} FROM decoded)
"""

LOAD_CHUNKS_RESUME = f"""
WITH chunks AS (
    SELECT file_name, (row_number() OVER (ORDER BY file_name) - 1) // 1000 AS chunk_no
    FROM page_files
)
SELECT chunk_no, object_id, file_name, hit_pos, {strip_sql("title")} AS title, price, seller_name
FROM ({EXPLODE_HITS}) JOIN chunks USING (file_name)
QUALIFY row_number() OVER (PARTITION BY chunk_no, object_id ORDER BY file_name, hit_pos) = 1
"""

MERGE_CATALOG_CHUNKS = f"""
SELECT {_CATALOG_SELECT_LIST} FROM catalog_chunks
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY chunk_no, row_id) = 1
"""

_OLD_AND_NEW_CTES = f"""
WITH old AS (SELECT {_CATALOG_SELECT_LIST} FROM stored_catalog),
     new AS (SELECT * FROM ({MERGE_CATALOG_CHUNKS}) WHERE object_id IS NOT NULL)
"""

CATALOG_UPSERT = f"""
{_OLD_AND_NEW_CTES}
SELECT *, 'kept' AS merge_action FROM old ANTI JOIN new USING (object_id)
UNION ALL
SELECT new.*,
       CASE WHEN old.object_id IS NULL THEN 'inserted'
            WHEN {render_for_each("old.{0} IS NOT DISTINCT FROM new.{0}", _OFFER_FIELDS, " AND ")}
            THEN 'unchanged' ELSE 'updated' END
FROM new LEFT JOIN old ON old.object_id = new.object_id
"""

CATALOG_DIFF = f"""
{_OLD_AND_NEW_CTES}
SELECT if(n.object_id IS NULL, o.seller_name, n.seller_name) AS seller_name,
       count(*) FILTER (o.object_id IS NULL) AS n_added,
       count(*) FILTER (n.object_id IS NULL) AS n_removed,
       count(*) FILTER (o.object_id = n.object_id) AS n_common,
       count(*) FILTER (isfinite(o.price) AND isfinite(n.price) AND n.price > o.price) AS n_dearer,
       count(*) FILTER (isfinite(o.price) AND isfinite(n.price) AND n.price < o.price) AS n_cheaper
FROM old o FULL JOIN new n ON o.object_id = n.object_id
GROUP BY 1
"""

MISSING_CHUNK_COLUMNS = (
    f"WITH chunks AS (SELECT chunk_no, {_CATALOG_SELECT_LIST} FROM catalog_chunks)"
) + render_for_each(
    """
    SELECT '{0}' AS column_name, count(*) AS n_chunks,
           count(*) FILTER (n_values = 0) AS n_chunks_lacking,
           coalesce(sum(n_rows) FILTER (n_values = 0), 0)::BIGINT AS n_rows_affected,
           min(chunk_no) FILTER (n_values = 0) AS first_chunk_lacking,
           count(*) FILTER (n_values > 0) = 0 AS missing_everywhere
    FROM (SELECT chunk_no, count(*) AS n_rows, count({0}) AS n_values FROM chunks GROUP BY 1)
    """,
    CATALOG.names,
    "UNION ALL",
)

DUPLICATE_CONFLICTS = f"""
WITH placed AS MATERIALIZED (
    SELECT {_CATALOG_SELECT_LIST},
           row_number() OVER (PARTITION BY object_id ORDER BY chunk_no, row_id) AS place
    FROM catalog_chunks
)
""" + render_for_each(
    """
    SELECT '{0}' AS column_name, count(*) AS n_differing_rows,
           count(DISTINCT object_id) AS n_differing_offers,
           count(DISTINCT object_id) FILTER (kept.{0} IS NULL) AS n_fillable_offers
    FROM placed kept JOIN placed dropped USING (object_id)
    WHERE kept.place = 1 AND kept.{0} IS DISTINCT FROM dropped.{0}
    """,
    _OFFER_FIELDS,
    "UNION ALL",
)

UNION_BATCHES = f"""
SELECT batch, object_id, seller_name, {select_list_sql(["price", "delivery_offers_min_fee"])},
       n_topsales, chunk_no, crawled_at
FROM (
    SELECT 'stored_catalog' AS batch, * FROM stored_catalog
    UNION ALL BY NAME SELECT 'catalog_chunks' AS batch, * FROM catalog_chunks
    UNION ALL BY NAME SELECT 'product_hits' AS batch, * FROM product_hits
)
"""

FLATTEN_RECORDS = f"""
SELECT hit_id, crawled_at, sub_category, file_name, hit_pos, object_id,
       {select_list_sql(_COPIED_FIELDS)},
       {render_for_each("categories.{0} AS categories_{0}", _CATEGORY_LEVELS)},
       banner.categories AS banner_categories,
       {nan_to_null_sql("delivery_offers.min_fee.as_float")} AS delivery_offers_min_fee,
       prices.per_item.unit AS prices_per_item_unit
FROM product_hits
"""

FACETS_TO_PAIRS = """
SELECT hit_id, (generate_subscripts(map_keys(facet), 1) - 1)::INT AS pos,
       unnest(map_keys(facet)) AS label, unnest(map_values(facet)) AS facet_value
FROM (SELECT DISTINCT ON (hit_id) hit_id, catalog_attribute_facet AS facet FROM product_hits)
"""

DERIVE_HIT_FEATURES = f"SELECT hit_id, {_FEATURE_SELECT_LIST} FROM ({_HITS_QUERY})"

DEDUP_KEEP_FIRST = f"""
SELECT object_id, hit_id, file_name, hit_pos, title, {select_list_sql(["price"])}, seller_name
FROM ({DEDUPLICATED_HITS})
"""

HITS_TO_CATALOG = f"""
SELECT {_CATALOG_SELECT_LIST} FROM (SELECT {_PASSTHROUGH_SELECT_LIST}, {_FEATURE_SELECT_LIST} FROM ({DEDUPLICATED_HITS}))
"""
