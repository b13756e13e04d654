"""Marketplace analytics queries: sellers, categories, prices and product families."""

from pyspark.sql import DataFrame, SparkSession

from offermill.operators import market
from offermill.operators.history import build_price_intervals
from offermill.operators.hits import decode_hits, deduplicate_hits
from offermill.operators.payloads import extract_file_payloads
from offermill.plans.parsing import page_files
from offermill.sources.tables import read_table


def seller_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's distinct offer and brand counts and mean price from raw page files."""
    payloads_df = extract_file_payloads(page_files(spark, data_dir))
    hits_df = decode_hits(
        payloads_df, ["file_name"], only=["seller_name", "brand_name", "price"]
    )
    return market.summarize_sellers(deduplicate_hits(hits_df, ["file_name", "hit_pos"]))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by offer count, with cumulative shares to measure market concentration."""
    return market.rank_sellers(read_table(spark, data_dir, "stored_catalog"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offer, seller, price and free delivery metrics at every category level."""
    return market.roll_up_categories(read_table(spark, data_dir, "stored_catalog"))


def model_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and cheapest offer for each model with multiple sellers."""
    return market.compute_price_spreads(read_table(spark, data_dir, "stored_catalog"))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offers connected by shared models or articles, to count products rather than offers."""
    return market.assign_product_families(read_table(spark, data_dir, "stored_catalog"))


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's coverage and most frequent value per top-level category."""
    return market.compute_attribute_coverage(
        deduplicate_hits(read_table(spark, data_dir, "product_hits"))
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that share offers, using hits as the catalog keeps only the main category."""
    return market.compute_category_overlap(
        deduplicate_hits(read_table(spark, data_dir, "product_hits"))
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each offer's price history across crawls, with one row per constant-price interval."""
    return build_price_intervals(read_table(spark, data_dir, "product_hits"))
