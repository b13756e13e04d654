"""The site's category tree, rebuilt from fetched navigation pages.

The crawl is a depth-first traversal: home page, groups, categories, sub-categories. Its depth is
fixed, so each level is one join, and a sortable ``walk_order`` column tracks the traversal order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    struct,
)

from offermill import shop
from offermill.functions.addresses import link_url
from offermill.functions.lists import first_label
from offermill.functions.markup import Selector, select_values
from offermill.functions.text import strip_text
from offermill.operators.dedup import deduplicate
from offermill.operators.graph import shortest_depths
from offermill.operators.joins import join_lookup
from offermill.operators.ordering import with_global_row_number
from offermill.operators.records import union_by_name
from offermill.schemas import STRING_ARRAY
from offermill.session import limit_arrow_batch_size
from offermill.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from offermill.sources.tables import create_name_table

LINK_SELECTORS_BY_LEVEL = {
    shop.GROUP_LEVEL: shop.GROUP_LINK_SELECTOR,
    shop.CATEGORY_LEVEL: shop.CATEGORY_LINK_SELECTOR,
    shop.SUB_CATEGORY_LEVEL: shop.SUB_CATEGORY_LINK_SELECTOR,
}
ANY_LINK_SELECTOR = Selector(("a",), attribute="href")


def page_values(pages: DataFrame, **selectors: Selector) -> DataFrame:
    """Explode ``html`` into one row per match: ``selector``, 0-based ``pos``, stripped ``value``."""
    limit_arrow_batch_size(pages.sparkSession)
    matches = select_values(col("html"), *selectors.values())
    matches_by_selector = map_from_arrays(lit(list(selectors)), matches)
    other_columns = [name for name in pages.columns if name != "html"]
    return (
        pages.select(
            *other_columns, explode(matches_by_selector).alias("selector", "values")
        )
        .select(*other_columns, "selector", posexplode("values").alias("pos", "value"))
        .withColumn("value", strip_text(col("value")))
    )


def first_page_values(pages: DataFrame, **selectors: Selector) -> DataFrame:
    """Replace ``html`` with one column per selector, holding its stripped first match or ``''``."""
    limit_arrow_batch_size(pages.sparkSession)
    matched = pages.withColumn("html", select_values(col("html"), *selectors.values()))
    first_matches = {
        name: coalesce(first_label(col("html")[index]), lit(""))
        for index, name in enumerate(selectors)
    }
    return matched.withColumns(first_matches).drop("html")


def extract_tree_links(nav_pages: DataFrame) -> DataFrame:
    """Extract each page's distinct links per tree level, keeping the earliest ``link_order``.

    The result is materialized, so the HTML is parsed only once across all levels and traversals.
    """
    fetches = nav_pages.where(_is_successful()).select(
        "request_url", "fetched_at", "fetch_id", "html"
    )
    links = page_values(fetches, **LINK_SELECTORS_BY_LEVEL).select(
        "request_url",
        col("selector").alias("tree_level"),
        col("value").alias("href"),
        struct("fetched_at", "fetch_id", "pos").alias("link_order"),
    )
    return materialize(
        deduplicate(links, ["request_url", "tree_level", "href"], ["link_order"])
    )


def get_completed_hrefs(ledger: DataFrame, level: str) -> DataFrame:
    """Return the distinct ``href`` values recorded in the ledger at the given tree level."""
    entries = ledger.where(col("tree_level") == level)
    return entries.select(strip_text(col("href")).alias("href")).distinct()


def traverse_site(
    links: DataFrame, site_url: str, ledger: DataFrame | None = None
) -> DataFrame:
    """Traverse the output of :func:`extract_tree_links` and return one row per visit.

    The columns are ``(tree_level, href, request_url, trail, walk_order)``, where ``trail`` lists
    the ancestor hrefs. An href is visited once per level, on the first path that reaches it. Hrefs
    that the ledger records as completed are skipped, along with the paths through them.
    """

    def traverse_level(
        level: str, parents: MaterializedTable | None = None
    ) -> DataFrame:
        level_links = links.where(col("tree_level") == level)
        if parents is None:
            reachable_links = level_links.where(
                col("request_url") == site_url
            ).withColumns(
                {"trail": array().cast(STRING_ARRAY), "walk_order": array("link_order")}
            )
        else:
            reachable_links = _expand_child_links(parents, level_links)
        visits = deduplicate(reachable_links, ["href"], ["walk_order"])
        if ledger is not None:
            visits = visits.join(
                get_completed_hrefs(ledger, level), "href", "left_anti"
            )
        request_url = link_url(site_url, col("href")).alias("request_url")
        return visits.select("href", request_url, "trail", "walk_order")

    groups = materialize_with_stats(traverse_level(shop.GROUP_LEVEL))
    categories = materialize_with_stats(traverse_level(shop.CATEGORY_LEVEL, groups))
    sub_categories = traverse_level(shop.SUB_CATEGORY_LEVEL, categories)
    levels = zip(LINK_SELECTORS_BY_LEVEL, [groups.df, categories.df, sub_categories])
    return union_by_name(
        [df.select(lit(level).alias("tree_level"), "*") for level, df in levels]
    )


def get_sub_category_paths(visits: DataFrame) -> DataFrame:
    """Return the ``(group_href, category_href, sub_category, walk_order)`` paths of a traversal."""
    return visits.where(col("tree_level") == shop.SUB_CATEGORY_LEVEL).select(
        get("trail", 0).alias("group_href"),
        get("trail", 1).alias("category_href"),
        col("href").alias("sub_category"),
        "walk_order",
    )


def with_visit_number(paths: DataFrame) -> DataFrame:
    """Replace ``walk_order`` with ``visit_no``, the path's 1-based position in the traversal."""
    return with_global_row_number(paths, ["walk_order"], "visit_no", start=1).drop(
        "walk_order"
    )


def compute_progress_by_group(
    links: DataFrame, ledger: DataFrame, site_url: str
) -> DataFrame:
    """Count each group's categories and its total, recorded and pending sub-categories."""
    recorded = get_completed_hrefs(ledger, shop.SUB_CATEGORY_LEVEL).select(
        col("href").alias("sub_category"), lit(True).alias("recorded")
    )
    pending = get_sub_category_paths(traverse_site(links, site_url, ledger)).select(
        "sub_category", lit(True).alias("pending")
    )
    return (
        get_sub_category_paths(traverse_site(links, site_url))
        .join(recorded, "sub_category", "left")
        .join(pending, "sub_category", "left")
        .groupBy("group_href")
        .agg(
            count_distinct("category_href").alias("n_categories"),
            count("*").alias("n_sub_categories"),
            count("recorded").alias("n_recorded"),
            count("pending").alias("n_pending"),
        )
    )


def find_dead_links(visits: DataFrame, nav_pages: DataFrame) -> DataFrame:
    """Return the visited groups and categories whose page was never fetched successfully."""
    fetch_stats = nav_pages.groupBy("request_url").agg(
        count("*").alias("n_fetches"),
        count_if(_is_successful()).alias("n_succeeded"),
        max_by("status", struct("fetched_at", "fetch_id")).alias("last_status"),
    )
    return (
        visits.where(col("tree_level") != shop.SUB_CATEGORY_LEVEL)
        .join(fetch_stats, "request_url", "left")
        .fillna(0, ["n_fetches", "n_succeeded"])
        .where(col("n_succeeded") == 0)
        .withColumn("parent_href", get("trail", 0))
        .select("tree_level", "href", "parent_href", "n_fetches", "last_status")
    )


def compute_click_depths(nav_pages: DataFrame, site_url: str) -> DataFrame:
    """Compute each known page's minimum click depth from the home page over all internal links.

    The depth is null for unreachable pages.
    """
    fetches = nav_pages.where(_is_successful()).select(
        col("request_url").alias("source"), "html"
    )
    edges = materialize(
        page_values(fetches, link=ANY_LINK_SELECTOR)
        .where(col("value").startswith("/"))
        .select("source", link_url(site_url, col("value")).alias("target"))
        .distinct()
    )
    depths = shortest_depths(
        edges, create_name_table(nav_pages.sparkSession, "node", [site_url])
    )
    node_dfs = [
        nav_pages.select(
            col("request_url").alias("node"), lit(True).alias("is_fetched")
        ),
        edges.select(col("target").alias("node"), lit(False).alias("is_fetched")),
    ]
    return (
        union_by_name([*node_dfs, depths])
        .groupBy(col("node").alias("page_url"))
        .agg(
            F.min("depth").alias("click_depth"),
            bool_or("is_fetched").alias("is_fetched"),
        )
        .where(col("is_fetched").isNotNull())
    )


def _expand_child_links(parents: MaterializedTable, links: DataFrame) -> DataFrame:
    """Join links to their parent pages and extend each parent's path by one level."""
    ancestor_hrefs = array_append("trail", col("href")).alias("trail")
    parent_pages = parents.df.select("request_url", ancestor_hrefs, "walk_order")
    joined = join_lookup(links, parent_pages, "request_url", parents.n_bytes, "inner")
    return joined.withColumn(
        "walk_order", array_append("walk_order", col("link_order"))
    )


def _is_successful() -> Column:
    return col("status") < 400
