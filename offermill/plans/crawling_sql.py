"""DuckDB SQL for the crawl queries that need no HTML parsing."""

PAGE_REQUESTS = """
WITH wanted AS (
    SELECT sub_category,
           unnest(generate_series(1, least(greatest(max(page)::BIGINT + 1, 1), 1000)))::INT AS page
    FROM listing_pages GROUP BY sub_category
)
SELECT sub_category, page,
       'https://shop.example' || sub_category || if(page = 1, '', '?page=' || page) AS request_url,
       substr(sub_category, 2) || '-page-' || page || '.json' AS file_name,
       count(fetch_id) AS n_fetches
FROM wanted LEFT JOIN listing_pages USING (sub_category, page)
GROUP BY sub_category, page
"""

REDIRECT_CHAINS = """
WITH RECURSIVE answers AS (
    SELECT request_url, final_url FROM listing_pages WHERE final_url IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY request_url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), redirects AS (
    SELECT * FROM answers WHERE request_url <> final_url
), walk AS (
    SELECT request_url, final_url AS url, [request_url] AS passed FROM redirects
    UNION ALL
    SELECT w.request_url, r.final_url, list_append(w.passed, w.url)
    FROM walk w JOIN redirects r ON r.request_url = w.url
    WHERE NOT list_contains(w.passed, w.url)
), ends AS (
    SELECT * FROM walk WHERE url NOT IN (SELECT request_url FROM redirects)
)
SELECT request_url, url AS end_url, len(passed)::INT AS n_hops, url IS NULL AS in_loop
FROM redirects LEFT JOIN ends USING (request_url)
"""
