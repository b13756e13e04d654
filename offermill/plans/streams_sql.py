"""DuckDB SQL for the streaming jobs' final tables, which are independent of batch boundaries."""

LATEST_OFFERS = """
SELECT object_id, hit_id, seller_name, if(isnan(price), NULL, price) AS price, on_sale,
       min(crawled_at) OVER (PARTITION BY object_id) AS first_seen, crawled_at AS last_seen
FROM product_hits WHERE object_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY crawled_at DESC, hit_id DESC) = 1
"""

SELLER_ENCODINGS = """
SELECT seller_name, count(*) AS seller_name_count,
       coalesce(avg(price) FILTER (isfinite(price)), 0) AS seller_name_price_average
FROM (SELECT DISTINCT hit_id, seller_name, price FROM product_hits)
WHERE seller_name IS NOT NULL GROUP BY seller_name
"""
