"""DuckDB SQL for the queries over saved page files."""

from functools import reduce

from offermill.shop import REPAIR_RULES


def _replace_sql(text: str, rule: tuple[str, str]) -> str:
    escape, replacement = (part.replace("'", "''") for part in rule)
    return f"replace({text}, '{escape}', '{replacement}')"


def json_field_sql(expr: str, key: str) -> str:
    """Build SQL that extracts a JSON field, taking the last duplicate key; ``->`` takes the first."""
    reversed_values = f"list_reverse(json_extract({expr}, '$.*'))"
    return f"{reversed_values}[list_position(list_reverse(json_keys({expr})), '{key}')]"


def json_scalar_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts a JSON value to ``sql_type``, returning null on a JSON type mismatch."""
    compatible_types = {
        "string": "'VARCHAR'",
        "boolean": "'BOOLEAN'",
        "bigint": "'BIGINT', 'UBIGINT'",
        "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }[sql_type]
    return f"if(json_type({expr}) IN ({compatible_types}), try_cast({expr} ->> '$' AS {sql_type}), NULL)"


SCAN_PAGE_FILES = """
SELECT file_name, row_number() OVER (ORDER BY file_name) - 1 AS file_no,
       length(file_text) AS n_chars, strlen(file_text) AS n_bytes
FROM page_files
"""

SLICE_PAYLOADS = """
WITH opened AS (
    SELECT file_name,
           substr(file_text, nullif(strpos(file_text, '{"rawResults":'), 0) + 14) AS rest
    FROM page_files
)
SELECT file_name,
       if(contains(rest, ',"state":{'),
          array_to_string(string_split(rest, ',"state":{')[:-2], ',"state":{'), NULL) AS payload
FROM opened
"""

REPAIR_PAYLOADS = f"""
SELECT file_name, {reduce(_replace_sql, REPAIR_RULES, "payload")} AS repaired FROM ({SLICE_PAYLOADS})
"""

# DuckDB accepts trailing commas, NaN and Infinity, so check for them outside string literals.
_PARSED_FILES = rf"""
WITH checked AS MATERIALIZED (
    SELECT file_name, repaired, json_valid(repaired) AND NOT regexp_matches(
        regexp_replace(repaired, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf') AS valid
    FROM ({REPAIR_PAYLOADS})
), results AS MATERIALIZED (
    SELECT *, if(valid, repaired, 'null')::JSON -> '$[0]' AS first_result FROM checked
), listed AS MATERIALIZED (
    SELECT *, {json_field_sql("first_result", "hits")} AS hits FROM results
)
SELECT file_name,
       CASE WHEN repaired IS NULL THEN 'no_payload' WHEN NOT valid THEN 'bad_json'
            WHEN json_type(hits) = 'ARRAY' THEN 'accepted' ELSE 'no_hits_list' END AS outcome,
       if(json_type(hits) = 'ARRAY', json_extract(hits, '$[*]'), NULL) AS hits
FROM listed
"""

FILE_HITS = f"""
SELECT file_name, (generate_subscripts(hits, 1) - 1)::INT AS hit_pos, unnest(hits) AS hit
FROM ({_PARSED_FILES})
"""

PARSE_OR_REJECT = (
    f"SELECT file_name, outcome, len(hits)::INT AS n_hits FROM ({_PARSED_FILES})"
)

EXPLODE_HITS = f"""
SELECT file_name, hit_pos,
       {json_scalar_sql(json_field_sql("hit", "objectID"), "string")} AS object_id,
       {json_scalar_sql(json_field_sql("hit", "title"), "string")} AS title,
       {json_scalar_sql(json_field_sql("hit", "price"), "double")} AS price,
       {json_scalar_sql(json_field_sql("hit", "seller_name"), "string")} AS seller_name
FROM ({FILE_HITS})
"""

PAGES_TO_REFETCH = rf"""
WITH saved AS (
    SELECT '/' || regexp_replace(file_name, '-page-\d+\.json$', '') AS sub_category,
           regexp_extract(file_name, '(\d+)\.json$', 1)::INT AS page, outcome
    FROM ({_PARSED_FILES})
    WHERE regexp_matches(file_name, '-page-([1-9]\d?\d?|1000)\.json$')
), wanted AS (
    SELECT sub_category, unnest(generate_series(1, max(page)))::INT AS page
    FROM saved GROUP BY sub_category
)
SELECT sub_category, page, coalesce(outcome, 'missing') AS reason,
       'https://shop.example' || sub_category || if(page = 1, '', '?page=' || page) AS request_url
FROM wanted LEFT JOIN saved USING (sub_category, page)
WHERE outcome IS DISTINCT FROM 'accepted'
"""

UNREPAIRED_ESCAPES = rf"""
WITH escapes AS (
    SELECT file_name, unnest(regexp_extract_all(
        replace(repaired, '\\', ' '), '\\x[0-9a-fA-F]{{2}}|\\U[0-9a-fA-F]{{8}}')) AS escape_text
    FROM ({REPAIR_PAYLOADS})
)
SELECT escape_text, count(*) AS n_occurrences, count(DISTINCT file_name) AS n_files,
       min(file_name) AS first_file
FROM escapes GROUP BY escape_text
"""

HIT_FIELD_CENSUS = f"""
WITH objects AS MATERIALIZED (
    SELECT * FROM ({FILE_HITS}) WHERE json_type(hit) = 'OBJECT'
), entries AS (
    SELECT file_name, hit_pos, unnest(json_keys(hit)) AS field_name,
           unnest(json_type(hit, '$.*')) AS kind, generate_subscripts(json_keys(hit), 1) AS place
    FROM objects
), fields AS (
    SELECT field_name, arg_max(kind, place) AS kind
    FROM entries GROUP BY file_name, hit_pos, field_name
)
SELECT field_name, (SELECT count(*) FROM objects) - count(*) AS n_absent,
       count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind = 'VARCHAR') AS n_string,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (kind = 'BOOLEAN') AS n_boolean,
       count(*) FILTER (kind = 'ARRAY') AS n_array,
       count(*) FILTER (kind = 'OBJECT') AS n_object
FROM fields GROUP BY field_name
"""
