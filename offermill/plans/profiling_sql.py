"""DuckDB SQL for the exact profiling queries."""

from collections.abc import Mapping
from itertools import combinations

from offermill.functions.columns import NESTED_TYPES
from offermill.plans.loading_sql import (
    render_for_each,
    nan_to_null_sql,
    select_list_sql,
)
from offermill.plans.profiling import ENCODED_KEYS, NUMERIC_ID_COLUMNS
from offermill.schemas import CATALOG, DOUBLE, PRODUCT_HITS
from offermill.shop import REDUNDANT_PRICE_FIELDS

_UNION_ALL = " UNION ALL "
_CATALOG_TYPES = {field.name: field.dataType.simpleString() for field in CATALOG}
_HIT_SCALAR_COLUMNS = [
    f.name for f in PRODUCT_HITS if not isinstance(f.dataType, NESTED_TYPES)
]
_LINEITEM_TYPES = {
    "l_orderkey": "bigint",
    "l_partkey": "bigint",
    "l_suppkey": "bigint",
    "l_linenumber": "int",
    "l_quantity": "double",
    "l_extendedprice": "double",
    "l_discount": "double",
    "l_tax": "double",
    "l_returnflag": "string",
    "l_linestatus": "string",
    "l_shipdate": "timestamp",
}


def _catalog_columns_of_type(*dtypes: str) -> list[str]:
    return [name for name, dtype in _CATALOG_TYPES.items() if dtype in dtypes]


def _format_value_sql(name: str, dtype: str) -> str:
    if dtype == "boolean":
        return f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END"
    return f"{name}::VARCHAR"


def _description_sql(table: str, name: str, dtype: str) -> str:
    if dtype == "double":
        min_sql, median_sql, max_sql = (
            f"coalesce(printf('%.1f', {agg_func}(v) + 0.0), 'nan')"
            for agg_func in ("min", "median", "max")
        )
        choices = f"'[min=' || {min_sql} || ', q50%=' || {median_sql} || ', max=' || {max_sql} || ']'"
        choices += f", 'q50%=' || {median_sql}"
    elif dtype == "timestamp":
        time_format = "'%Y-%m-%d %H:%M:%S.%f'"
        min_sql, max_sql = (
            f"coalesce(replace(strftime({agg_func}(v), {time_format}), '.000000', ''), 'NaT')"
            for agg_func in ("min", "max")
        )
        choices = f"'[' || {min_sql} || ' to ' || {max_sql} || ']'"
    else:
        return f"""(
            SELECT list(text ORDER BY length(text) DESC) FROM (
                SELECT string_agg(v || ' (' || round_even(100 * n / total, 0)::INT || '%)', ', ')
                       OVER (ORDER BY n DESC, v) AS text
                FROM (
                    SELECT {_format_value_sql(name, dtype)} AS v, count(*) AS n, sum(count(*)) OVER () AS total
                    FROM {table} GROUP BY v QUALIFY v IS NOT NULL ORDER BY n DESC, v LIMIT 120
                )
            ))"""
    return f"[{choices}]"


def _summary_sql(table: str, dtypes: Mapping[str, str]) -> str:
    column_queries = [f"""
        SELECT '{name}' AS column_name, '{dtype}' AS column_type, count(*) AS n_rows,
               count(*) - count(v) AS n_nulls, count(DISTINCT v) AS n_uniques,
               {_description_sql(table, name, dtype)} AS choices
        FROM (SELECT {nan_to_null_sql(name) if dtype == "double" else name} AS v FROM {table})
        """ for name, dtype in dtypes.items()]
    n_digits = "length(n_rows::VARCHAR)"
    max_chars = f"94 - {max(6, *map(len, dtypes))} - greatest({n_digits}, 5) - greatest({n_digits}, 7)"
    return f"""
    SELECT * EXCLUDE (choices),
           coalesce(list_filter(choices, lambda c: length(c) <= {max_chars})[1], '') AS description
    FROM ({_UNION_ALL.join(column_queries)})
    """


def _correlation_sql(table: str, x: str, y: str) -> str:
    return f"""
    count(*) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM (SELECT {x}::DOUBLE AS x, {y}::DOUBLE AS y FROM {table}) WHERE isfinite(x) AND isfinite(y)
    """


CATALOG_SUMMARY = _summary_sql("stored_catalog", _CATALOG_TYPES)

TABLE_SUMMARY = (
    f"SELECT * EXCLUDE (column_type) FROM ({_summary_sql('lineitem', _LINEITEM_TYPES)})"
)

PROFILE_COUNTS = (
    f"WITH hits AS (SELECT {select_list_sql(_HIT_SCALAR_COLUMNS)} FROM product_hits)"
    + render_for_each(
        """
    SELECT '{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS n_nulls,
           count(DISTINCT {0}) AS n_uniques
    FROM hits
    """,
        _HIT_SCALAR_COLUMNS,
        _UNION_ALL,
    )
)

PROFILE_FLOATS = render_for_each(
    """
    SELECT '{0}' AS column_name, count(*) AS n_values, min({0}) AS min_value,
           median({0}) AS median_value, max({0}) AS max_value
    FROM product_hits WHERE NOT isnan({0})
    """,
    [field.name for field in PRODUCT_HITS if field.dataType == DOUBLE],
    _UNION_ALL,
)

PROFILE_DATES = _UNION_ALL.join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count({name}) AS n_values,
           min({name}) AS earliest, max({name}) AS latest
    FROM {table}
    """
    for table, name in [
        ("nav_pages", "fetched_at"),
        ("listing_pages", "fetched_at"),
        ("product_hits", "crawled_at"),
    ]
)

VALUE_FREQUENCIES = _UNION_ALL.join(f"""
    SELECT '{name}' AS column_name, {_format_value_sql(name, dtype)} AS value_text, count(*) AS n_rows,
           count(*) / (SELECT count(*) FROM stored_catalog) AS row_share,
           row_number() OVER (ORDER BY count(*) DESC, value_text) AS value_rank
    FROM stored_catalog WHERE {name} IS NOT NULL GROUP BY value_text
    """ for name, dtype in _CATALOG_TYPES.items() if dtype != "double")

TOP_VALUES = """
WITH cells AS (
    SELECT categories_l2, 'brand_name' AS column_name, brand_name AS v FROM stored_catalog
    UNION ALL SELECT categories_l2, 'seller_name', seller_name FROM stored_catalog
), entries AS (
    SELECT categories_l2, column_name, v, count(*) AS n, v || ' (' || round_even(
        100 * count(*) / sum(count(*)) OVER (PARTITION BY categories_l2, column_name), 0
    )::INT || '%)' AS entry
    FROM cells GROUP BY categories_l2, column_name, v
), measured AS (
    SELECT *, v IS NOT NULL AND sum(length(entry) + 2) OVER (
        PARTITION BY categories_l2, column_name ORDER BY n DESC, v) - 2 <= 59 AS fits
    FROM entries
)
SELECT categories_l2, column_name,
       coalesce(string_agg(entry, ', ' ORDER BY n DESC, v) FILTER (fits), '') AS description,
       count(*) FILTER (fits)::INT AS n_shown
FROM measured GROUP BY categories_l2, column_name
"""

PROFILE_DRIFT = render_for_each(
    """
    SELECT '{0}' AS column_name,
           (SELECT avg(({0} IS NULL)::INT) FROM stored_catalog) AS old_null_share,
           (SELECT avg(({0} IS NULL)::INT) FROM catalog_chunks) AS new_null_share,
           count(DISTINCT {0}) AS n_unseen_values,
           (SELECT count(DISTINCT {0}) FROM stored_catalog ANTI JOIN catalog_chunks USING ({0}))
               AS n_lost_values,
           count({0}) AS n_unseen_rows
    FROM catalog_chunks ANTI JOIN stored_catalog USING ({0})
    """,
    ENCODED_KEYS,
    _UNION_ALL,
)

MARK_CATEGORICALS = render_for_each(
    """
    SELECT '{0}' AS column_name, count(*) AS n_rows, count(DISTINCT {0}) AS n_uniques,
           count(DISTINCT {0}) < count(*) / 2 AS is_categorical
    FROM stored_catalog
    """,
    _catalog_columns_of_type("string"),
    _UNION_ALL,
)

_INTEGER_RANGES = _UNION_ALL.join(f"""
    SELECT '{name}' AS column_name, min({name})::BIGINT AS low, max({name})::BIGINT AS high,
           '{_CATALOG_TYPES[name]}' AS present_type
    FROM stored_catalog
    """ for name in _catalog_columns_of_type("int", "bigint"))

DOWNCAST_INTEGERS = f"""
SELECT column_name, low AS min_value, high AS max_value,
       CASE WHEN low >= 0 AND high <= 255 THEN 'uint8'
            WHEN low >= -128 AND high <= 127 THEN 'int8'
            WHEN low >= 0 AND high <= 65535 THEN 'uint16'
            WHEN low >= -32768 AND high <= 32767 THEN 'int16'
            WHEN low >= 0 AND high <= 4294967295 THEN 'uint32'
            WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int32'
            WHEN low >= 0 THEN 'uint64'
            WHEN low < 0 THEN 'int64' END AS int_class,
       CASE WHEN low IS NULL THEN present_type
            WHEN low >= -128 AND high <= 127 THEN 'tinyint'
            WHEN low >= -32768 AND high <= 32767 THEN 'smallint'
            WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS stored_type
FROM ({_INTEGER_RANGES})
"""

_MEASURE_COLUMNS = sorted(
    set(_catalog_columns_of_type("int", "bigint", "double")) - set(NUMERIC_ID_COLUMNS)
)

COLUMN_CORRELATIONS = _UNION_ALL.join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_correlation_sql('stored_catalog', a, b)}"
    for a, b in combinations(_MEASURE_COLUMNS, 2)
)

SCREEN_PRICE_FIELDS = _UNION_ALL.join(f"""
    SELECT '{path}' AS field_path,
           (SELECT avg(if(isfinite({path}), 0, 1)) FROM product_hits) AS missing_share,
           {_correlation_sql("product_hits", path, retained_path)}
    """ for path, retained_path in REDUNDANT_PRICE_FIELDS.items())
