"""DuckDB reference queries for the catalog audits."""

PRICE_OUTLIERS = """
SELECT object_id, categories_last, price,
       median(if(price > 0, price, NULL)) OVER (PARTITION BY categories_last) AS median_price
FROM stored_catalog WHERE isfinite(price)
QUALIFY price <= 0 OR price * 20 < median_price OR price > median_price * 20
"""

NAME_VARIANTS = r"""
WITH names AS (
    SELECT 'seller_name' AS column_name, seller_name AS value_text FROM stored_catalog
    UNION ALL SELECT 'brand_name', brand_name FROM stored_catalog
)
SELECT column_name, value_text, count(*) AS n_rows, first_value(value_text) OVER (
    PARTITION BY column_name, lower(regexp_replace(value_text, '[\pZ\t-\r\x1c-\x1f\x85]', '', 'g'))
    ORDER BY count(*) DESC, value_text
) AS main_spelling
FROM names GROUP BY column_name, value_text QUALIFY value_text <> main_spelling
"""
