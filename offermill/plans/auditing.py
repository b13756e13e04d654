"""Data quality queries that find issues to fix before a restart or a training run."""

from pyspark.sql import DataFrame, SparkSession

from offermill import shop
from offermill.operators import audit, navigation
from offermill.sources.tables import read_table


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stopped crawl's ledger entries that are inconsistent with its links or saved files."""
    links = navigation.extract_tree_links(read_table(spark, data_dir, "nav_pages"))
    return audit.find_ledger_discrepancies(
        read_table(spark, data_dir, "crawl_ledger"),
        navigation.traverse_site(links, shop.SITE_URL),
        read_table(spark, data_dir, "page_files"),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers whose price is far from the median of their leaf category."""
    return audit.find_price_outliers(
        read_table(spark, data_dir, "stored_catalog"), "categories_last"
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller and brand names that are spelling variants of a more frequent name."""
    catalog = read_table(spark, data_dir, "stored_catalog")
    return audit.find_spelling_variants(catalog, ["seller_name", "brand_name"])
