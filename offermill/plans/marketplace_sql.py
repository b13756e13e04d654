"""DuckDB SQL for the marketplace analytics queries."""

from offermill.plans.loading_sql import DEDUPLICATED_HITS, LOAD_CATALOG, strip_sql

SELLER_SUMMARY = f"""
SELECT seller_name, count(*) AS n_products, count(DISTINCT brand_name) AS n_brands,
       avg(price) AS avg_price
FROM ({LOAD_CATALOG}) GROUP BY seller_name
"""

SELLER_CONCENTRATION = """
WITH per_category AS (
    SELECT seller_name, categories_l0, count(*) AS n
    FROM stored_catalog WHERE seller_name IS NOT NULL GROUP BY seller_name, categories_l0
), sellers AS (
    SELECT seller_name, sum(n)::BIGINT AS n_offers,
           any_value(categories_l0 ORDER BY n DESC, categories_l0) AS main_category
    FROM per_category GROUP BY seller_name
)
SELECT seller_name, n_offers, row_number() OVER by_size AS seller_rank,
       n_offers / sum(n_offers) OVER () AS offer_share,
       sum(n_offers) OVER by_size / sum(n_offers) OVER () AS cumulative_share, main_category
FROM sellers WINDOW by_size AS (ORDER BY n_offers DESC, seller_name)
"""

CATEGORY_ROLLUP = """
SELECT (3 - bit_count(grouping(categories_l0, categories_l1, categories_l2)))::INT AS tree_depth,
       categories_l0, categories_l1, categories_l2,
       count(*) AS n_offers, count(DISTINCT seller_name) AS n_sellers,
       avg(price) FILTER (isfinite(price)) AS avg_price,
       median(price) FILTER (isfinite(price)) AS median_price,
       count(*) FILTER (has_free_delivery) / count(*) AS free_delivery_share
FROM stored_catalog
GROUP BY ROLLUP (categories_l0, categories_l1, categories_l2) HAVING count(*) > 0
"""

MODEL_PRICE_SPREAD = """
SELECT model_id, count(*) AS n_offers, count(DISTINCT seller_name) AS n_sellers,
       min(price) AS min_price, max(price) AS max_price,
       first(object_id ORDER BY price, object_id) AS cheapest_object_id,
       first(seller_name ORDER BY price, object_id) AS cheapest_seller
FROM stored_catalog
WHERE isfinite(price) AND price > 0 AND seller_name IS NOT NULL AND model_id <> 0
GROUP BY model_id HAVING n_sellers >= 2
"""

PRODUCT_FAMILIES = """
WITH RECURSIVE memberships AS (
    SELECT object_id, 'model ' || model_id AS link FROM stored_catalog WHERE model_id <> 0
    UNION ALL
    SELECT object_id, coalesce('article ' || article_id, 'offer ' || object_id) FROM stored_catalog
), neighbours AS (
    SELECT DISTINCT a.link, b.link AS other FROM memberships a JOIN memberships b USING (object_id)
), reached AS (
    SELECT link, min(object_id) AS member FROM memberships GROUP BY link
    UNION
    SELECT other, member FROM reached JOIN neighbours USING (link)
)
SELECT object_id, min(member) AS family_id, count(*) OVER (PARTITION BY min(member)) AS family_size
FROM memberships JOIN reached USING (link) GROUP BY object_id
"""

ATTRIBUTE_COVERAGE = f"""
WITH offers AS (
    SELECT {strip_sql("categories.l0[1]")} AS categories_l0, catalog_attribute_facet AS facet,
           count(*) OVER (PARTITION BY categories_l0) AS all_offers
    FROM ({DEDUPLICATED_HITS})
), entries AS (
    SELECT categories_l0, all_offers, unnest(map_keys(facet)) AS label,
           unnest(map_values(facet)) AS v
    FROM offers
)
SELECT categories_l0, label, sum(n)::BIGINT AS n_offers, sum(n) / all_offers AS coverage,
       count(v) AS n_values, any_value(v ORDER BY n DESC, v) AS top_value
FROM (SELECT *, count(*) AS n FROM entries GROUP BY ALL)
GROUP BY categories_l0, label, all_offers
"""

CATEGORY_OVERLAP = f"""
WITH labels AS (
    SELECT DISTINCT hit_id, {strip_sql("raw")} AS label
    FROM (SELECT hit_id, unnest(categories.l2) AS raw FROM ({DEDUPLICATED_HITS})) WHERE label <> ''
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS n FROM labels
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.hit_id = b.hit_id AND a.label < b.label
GROUP BY a.label, b.label, a.n, b.n
"""

PRICE_HISTORY = """
WITH sightings AS (
    SELECT DISTINCT object_id, crawled_at, hit_id, price
    FROM product_hits WHERE object_id IS NOT NULL AND isfinite(price)
), marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY object_id ORDER BY crawled_at, hit_id) AS changed
    FROM sightings
), numbered AS (
    SELECT *, sum(changed::INT) OVER (
        PARTITION BY object_id ORDER BY crawled_at, hit_id)::INT AS spell_no
    FROM marked
)
SELECT object_id, spell_no, min(price) AS price, min(crawled_at) AS valid_from,
       lead(min(crawled_at)) OVER (PARTITION BY object_id ORDER BY spell_no) AS valid_to,
       count(*) AS n_hits
FROM numbered GROUP BY object_id, spell_no
"""
