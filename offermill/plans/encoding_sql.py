"""DuckDB SQL for the feature engineering queries."""

from offermill.plans.encoding import CANDIDATE_KEYS
from offermill.plans.loading_sql import render_for_each
from offermill.schemas import CATALOG, DOUBLE, BOOLEAN

_DOUBLE_COLUMNS = [field.name for field in CATALOG if field.dataType == DOUBLE]
_BOOLEAN_COLUMNS = [field.name for field in CATALOG if field.dataType == BOOLEAN]


def _count_encoding_sql(key: str) -> str:
    return f"(SELECT count(*) FROM stored_catalog s WHERE s.{key} = r.{key}) AS {key}_count"


def _mean_encoding_sql(key: str, value: str) -> str:
    return f"""(
        SELECT coalesce(avg(s.{value}), 0) FROM stored_catalog s
        WHERE s.{key} = r.{key} AND isfinite(s.{value})
    ) AS {key}_{value}_average"""


BUILD_FEATURES = f"""
SELECT row_id, object_id, {_count_encoding_sql("seller_name")}, {_count_encoding_sql("brand_name")},
       {_mean_encoding_sql("categories_last", "price")}, {_mean_encoding_sql("seller_name", "rating")},
       {render_for_each("{0}::INT AS {0}", _BOOLEAN_COLUMNS)}
FROM catalog_chunks r
"""

CONVERT_COLUMN_TYPES = f"""
SELECT * REPLACE ({render_for_each("try_cast(trunc({0}) AS BIGINT) AS {0}", _DOUBLE_COLUMNS)}) FROM stored_catalog
"""

COUNT_ENCODE = f"""
SELECT hit_id, seller_name, model_id, {_count_encoding_sql("seller_name")}, {_count_encoding_sql("model_id")}
FROM product_hits r
"""

MEAN_ENCODE = f"""
SELECT hit_id, brand_name, article_id,
       {_mean_encoding_sql("brand_name", "price")}, {_mean_encoding_sql("article_id", "rating")}
FROM product_hits r
"""

CROSS_VALIDATE_ENCODERS = """
WITH priced AS (
    SELECT *, ((row_id % 5 + 5) % 5)::INT AS fold FROM catalog_chunks WHERE isfinite(price)
)
""" + render_for_each(
    """
    SELECT '{0}' AS column_name, fold, count(*) AS n_rows, count(*) - count(estimate) AS n_unseen,
           avg(pow(coalesce(estimate, 0) - price, 2)) AS mse
    FROM (
        SELECT fold, price, (
            SELECT avg(other.price) FROM priced other
            WHERE other.{0} = own.{0} AND other.fold <> own.fold
        ) AS estimate
        FROM priced own
    )
    GROUP BY fold
    """,
    CANDIDATE_KEYS,
    "UNION ALL",
)
