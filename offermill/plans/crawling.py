"""Queries over fetched pages: category tree, pagination, stored payloads and crawl health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from offermill import shop
from offermill.functions.markup import Selector
from offermill.jobs.crawl import CrawlStore, crawl, ingest_fetches
from offermill.operators import listings, navigation
from offermill.sources.scratch import create_scratch_folder
from offermill.sources.tables import read_table

STORED_PAGE_COLUMNS = ("sub_category", "page", "file_name", "fetch_id", "payload")


def read_fetch_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the tables of fetched navigation pages and listing pages."""
    return _read_nav_pages(spark, data_dir), _read_listing_pages(spark, data_dir)


def crawl_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full crawl and return the stored pages of every reachable sub-category."""
    stored_df = crawl(
        *read_fetch_tables(spark, data_dir), shop.SITE_URL, create_scratch_folder(spark)
    )
    return stored_df.select("group_href", "category_href", *STORED_PAGE_COLUMNS)


def crawl_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted crawl from its files and ledger, and return the newly added pages."""
    folder = create_scratch_folder(spark)
    store = CrawlStore(spark, folder)
    store.adopt_files(read_table(spark, data_dir, "page_files"))
    store.record_finished(read_table(spark, data_dir, "crawl_ledger"))
    return crawl(*read_fetch_tables(spark, data_dir), shop.SITE_URL, folder).select(
        *STORED_PAGE_COLUMNS
    )


def land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest accepted fetches without overwriting existing files, and list all stored files."""
    folder = create_scratch_folder(spark)
    CrawlStore(spark, folder).adopt_files(read_table(spark, data_dir, "page_files"))
    n_chars = length("payload").cast("bigint").alias("n_chars")
    stored_df = ingest_fetches(_read_listing_pages(spark, data_dir), folder)
    return stored_df.select("file_name", "fetch_id", n_chars)


def extract_page_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the group, category and sub-category links from each fetch, in document order."""
    links_df = navigation.page_values(
        _read_nav_pages(spark, data_dir).select("fetch_id", "html"),
        group=shop.GROUP_LINK_SELECTOR,
        category=shop.CATEGORY_LINK_SELECTOR,
        sub_category=shop.SUB_CATEGORY_LINK_SELECTOR,
    )
    return links_df.withColumnRenamed("value", "href")


def extract_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and first menu link from arbitrary web pages, defaulting to ``''``."""
    return navigation.first_page_values(
        read_table(spark, data_dir, "pages").select("page_id", "html"),
        title=Selector(("title",)),
        first_link=Selector(("nav", "ul", "li", "a"), attribute="href"),
    )


def extract_listing_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the script text containing the product data from each fetched listing page."""
    return listings.extract_payload(
        _read_listing_pages(spark, data_dir).select("fetch_id", "html")
    )


def filter_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing fetch as accepted or with its rejection reason."""
    classified_df = listings.classify_fetches(_read_listing_pages(spark, data_dir))
    return classified_df.select("fetch_id", "sub_category", "page", "verdict")


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and file name of each numbered page; pages with no fetches are pending."""
    return listings.build_request_plan(
        _read_listing_pages(spark, data_dir), shop.SITE_URL
    )


def pagination_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and stop reason of each sub-category's run of consecutive valid pages."""
    return listings.compute_page_runs(_read_listing_pages(spark, data_dir))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first path from the home page to each sub-category, numbered in crawl order."""
    visits = navigation.traverse_site(_load_tree_links(spark, data_dir), shop.SITE_URL)
    return navigation.with_visit_number(navigation.get_sub_category_paths(visits))


def pending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-categories that a resumed crawl still has to visit, based on its ledger."""
    ledger_df = read_table(spark, data_dir, "crawl_ledger")
    visits = navigation.traverse_site(
        _load_tree_links(spark, data_dir), shop.SITE_URL, ledger_df
    )
    return navigation.get_sub_category_paths(visits).drop("walk_order")


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the progress of an interrupted crawl for each group."""
    ledger_df = read_table(spark, data_dir, "crawl_ledger")
    return navigation.compute_progress_by_group(
        _load_tree_links(spark, data_dir), ledger_df, shop.SITE_URL
    )


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group and category links with no successful fetch, which leave a branch unreachable."""
    visits = navigation.traverse_site(_load_tree_links(spark, data_dir), shop.SITE_URL)
    return navigation.find_dead_links(visits, _read_nav_pages(spark, data_dir))


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the home page to show what a three-level crawl misses."""
    return navigation.compute_click_depths(
        _read_nav_pages(spark, data_dir), shop.SITE_URL
    )


def repeated_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that duplicate an earlier page's offers, which indicates a pagination loop."""
    return listings.find_duplicate_pages(
        read_table(spark, data_dir, "listing_pages", spread=True)
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirected listing URL to its final URL, or flag it as a redirect loop."""
    return listings.resolve_redirects(_read_listing_pages(spark, data_dir))


def _read_nav_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nav_pages")


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def _load_tree_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return navigation.extract_tree_links(_read_nav_pages(spark, data_dir))
