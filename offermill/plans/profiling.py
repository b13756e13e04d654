"""Queries for exact and approximate table profiling and for data type optimization."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from offermill import shop
from offermill.functions.columns import columns_of_type
from offermill.operators import compaction, profile, sketches
from offermill.operators.correlation import correlate
from offermill.sources.scratch import materialize, create_scratch_folder
from offermill.sources.tables import read_table

CATEGORY_DESCRIPTION_CHARS = 59
FREQUENT_VALUE_COLUMNS = ("object_id", "title", "seller_name", "brand_name")
NUMERIC_ID_COLUMNS = ("model_id", "article_id", "seller_country_id")
ENCODED_KEYS = (
    "seller_name",
    "brand_name",
    "unit_type",
    "categories_l0",
    "categories_l1",
    "categories_l2",
    "categories_last",
    "model_id",
)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog column's type, null count, distinct count and a short description."""
    return profile.summarize(_read_catalog(spark, data_dir))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each column of ``lineitem``, an order line table unrelated to the shop."""
    line_items = read_table(spark, data_dir, "lineitem", spread=True)
    return profile.summarize(line_items).drop("column_type")


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts for each scalar column of ``product_hits``."""
    return profile.count_nulls_and_uniques(_read_hits(spark, data_dir))


def profile_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, exact median and maximum of each float column of ``product_hits``."""
    return profile.compute_float_ranges(_read_hits(spark, data_dir))


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp range of each crawl table."""
    tables = ("nav_pages", "listing_pages", "product_hits")
    return profile.compute_time_ranges(
        {name: read_table(spark, data_dir, name) for name in tables}
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency rank and row share of every value in each non-float catalog column."""
    return profile.rank_values(_read_catalog(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the most frequent brands and sellers in each third-level category."""
    keys = ["categories_l2"]
    counts = profile.value_counts(
        _read_catalog(spark, data_dir), ["brand_name", "seller_name"], keys
    )
    return profile.describe_top_values(counts, CATEGORY_DESCRIPTION_CHARS, keys)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many rows in the new load have keys that are null or unseen by the encoders."""
    new_df = read_table(spark, data_dir, "catalog_chunks")
    return profile.compute_key_drift(
        _read_catalog(spark, data_dir), new_df, ENCODED_KEYS
    )


def mark_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect categorical string columns and write the catalog with those columns marked."""
    catalog = _read_catalog(spark, data_dir)
    report = materialize(compaction.categorical_report(catalog))
    compaction.mark_categorical_columns(catalog, report).write.parquet(
        f"{create_scratch_folder(spark)}/catalog"
    )
    return report.drop("n_nulls")


def downcast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each integer column's narrowest type and write the catalog with those types."""
    catalog = _read_catalog(spark, data_dir)
    report = materialize(compaction.integer_report(catalog))
    compaction.downcast_integer_columns(catalog, report).write.parquet(
        f"{create_scratch_folder(spark)}/catalog"
    )
    return report


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric catalog columns to find redundant features."""
    catalog = _read_catalog(spark, data_dir)
    measures = sorted(
        set(columns_of_type(catalog, NumericType)) - set(NUMERIC_ID_COLUMNS)
    )
    return correlate(catalog, list(combinations(measures, 2))).drop("missing_share")


def screen_price_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redundant price field's missing rate and correlation with the retained field."""
    report = correlate(
        _read_hits(spark, data_dir), list(shop.REDUNDANT_PRICE_FIELDS.items())
    )
    return report.withColumnRenamed("column_a", "field_path").drop("column_b")


def approx_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheaper version of :func:`profile_counts` using approximate distinct counts."""
    return sketches.estimate_uniques(_read_hits(spark, data_dir))


def approx_profile_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheaper version of :func:`profile_floats` using an approximate median."""
    return sketches.estimate_float_ranges(_read_hits(spark, data_dir))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offers, titles, sellers and brands that appear in at least 1% of the hits."""
    return sketches.find_frequent_values(
        _read_hits(spark, data_dir), FREQUENT_VALUE_COLUMNS
    )


def approx_seller_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's distinct offer count, both per crawl week and cumulatively."""
    return sketches.estimate_weekly_seller_offers(_read_hits(spark, data_dir))


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_catalog")


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_hits")
