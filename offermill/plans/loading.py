"""Queries that transform hits and build, merge and compare catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offermill import shop
from offermill.jobs import load, refresh
from offermill.jobs.chunked_load import ChunkedLoad
from offermill.jobs.crawl import CrawlStore
from offermill.operators import catalog, hits, records
from offermill.operators.dedup import deduplicate
from offermill.plans.crawling import read_fetch_tables
from offermill.plans.parsing import page_files
from offermill.sources.page_files import PAGES_SUBFOLDER, write_page_files
from offermill.sources.scratch import create_scratch_folder
from offermill.sources.tables import read_table


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved pages to a folder and load them into a stored catalog."""
    folder = create_scratch_folder(spark)
    write_page_files(page_files(spark, data_dir), f"{folder}/{PAGES_SUBFOLDER}")
    return load.load_folder(spark, folder)


def load_chunks_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one chunk of files, resume the load in a new job, and return the stored chunks."""
    files_df = page_files(spark, data_dir)
    folder = create_scratch_folder(spark)
    ChunkedLoad(spark, folder).run(files_df, max_chunks=1)
    resumed_job = ChunkedLoad(spark, folder)
    resumed_job.run(files_df)
    return resumed_job.chunks().select(
        "chunk_no", "object_id", "file_name", "hit_pos", "title", "price", "seller_name"
    )


def site_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored catalog from fetched pages end to end: crawl, parse and deduplicate."""
    return load.load_site(
        *read_fetch_tables(spark, data_dir), shop.SITE_URL, create_scratch_folder(spark)
    )


def backfill_lost_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the saved pages from a later crawl and flag the recovered offers."""
    folder = create_scratch_folder(spark)
    CrawlStore(spark, folder).adopt_files(read_table(spark, data_dir, "page_files"))
    offers_df = load.backfill_catalog(
        read_table(spark, data_dir, "listing_pages"), folder
    )
    hit_columns = ("object_id", "file_name", "hit_pos", "title", "price", "seller_name")
    return offers_df.select(*hit_columns, "fetch_id", "is_recovered")


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a copy of the saved pages, update it from a later crawl, and refresh its catalog.

    Returns one row per offer in the old or new catalog, with its change type (added, updated,
    removed or unchanged), its previous price and its current hit.
    """
    folder = create_scratch_folder(spark)
    write_page_files(
        page_files(spark, data_dir), pages_folder := f"{folder}/{PAGES_SUBFOLDER}"
    )
    refresh.mirror_folder(spark, pages_folder, folder)
    load.load_crawl(spark, folder)
    refresh.recrawl(read_table(spark, data_dir, "listing_pages"), folder)
    offers_df = refresh.refresh_catalog(spark, folder)
    hit_columns = ("file_name", "hit_pos", "title", "price", "seller_name")
    return offers_df.select("object_id", "change_type", "old_price", *hit_columns)


def merge_catalog_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a load's batches into a validated, stored catalog with one row per offer."""
    return load.merge_batches(
        [_read_chunks(spark, data_dir)], create_scratch_folder(spark)
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new load into a copy of the stored catalog and report each offer's merge action."""
    folder = create_scratch_folder(spark)
    load.CatalogStore(spark, folder).versions.write(
        read_table(spark, data_dir, "stored_catalog")
    )
    return load.upsert_load(_read_chunks(spark, data_dir), folder)


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new load's additions, removals, price increases and price decreases per seller."""
    stored_df = read_table(spark, data_dir, "stored_catalog")
    return catalog.count_changes_by_seller(
        stored_df, catalog.merge_chunks_with_ids(_read_chunks(spark, data_dir))
    )


def missing_chunk_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog columns missing from some or all batches of a load, as a pre-merge check."""
    return catalog.find_missing_columns(_read_chunks(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the conflicting values lost by keeping only each offer's first row."""
    return catalog.count_duplicate_conflicts(_read_chunks(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three offer tables with different schemas by column name."""
    batches = [
        read_table(spark, data_dir, name).withColumn("batch", lit(name))
        for name in ("stored_catalog", "catalog_chunks", "product_hits")
    ]
    offer_columns = (
        "object_id",
        "seller_name",
        "price",
        "delivery_offers_min_fee",
        "n_topsales",
    )
    union_df = records.union_by_name(batches).select(
        "batch", *offer_columns, "chunk_no", "crawled_at"
    )
    return records.nans_to_null(union_df)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hits, promoting selected nested fields to columns and dropping unwanted fields."""
    return (
        _read_hits(spark, data_dir)
        .transform(records.hoist_paths, shop.FLATTENED_FIELD_PATHS)
        .transform(records.drop_fields, shop.DROPPED_FIELDS)
        .transform(records.flatten_structs)
        .transform(records.nans_to_null)
    )


def facets_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hits by ID and explode their attributes into label-value pairs in stored order."""
    facets_df = _read_hits(spark, data_dir).select("hit_id", "catalog_attribute_facet")
    deduplicated_df = deduplicate(facets_df, ["hit_id"], ["hit_id"])
    return records.explode_map(
        deduplicated_df, "catalog_attribute_facet", "label", "facet_value"
    )


def derive_hit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for each hit: clean title, minimum delivery fee, counts and main categories."""
    features = [
        column.alias(name) for name, column in hits.hit_feature_columns().items()
    ]
    return _read_hits(spark, data_dir).select("hit_id", *features)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hits, keeping the first hit for each offer in file order."""
    deduplicated_df = records.nans_to_null(
        hits.deduplicate_hits(_read_hits(spark, data_dir))
    )
    return deduplicated_df.select(
        "object_id", "hit_id", "file_name", "hit_pos", "title", "price", "seller_name"
    )


def hits_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from decoded hits: derive features, conform the schema and deduplicate."""
    return catalog.build_catalog_from_hits(_read_hits(spark, data_dir))


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_hits")


def _read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_chunks")
