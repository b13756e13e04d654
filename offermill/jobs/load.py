"""Load jobs: build and store the deduplicated product catalog from saved pages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if

from offermill import shop
from offermill.jobs.catalog_store import CatalogStore
from offermill.jobs.chunked_load import FILES_PER_CHUNK, ChunkedLoad
from offermill.jobs.crawl import CrawlStore, backfill, crawl
from offermill.operators import catalog, payloads
from offermill.operators.dedup import deduplicate
from offermill.operators.hits import deduplicate_hits
from offermill.operators.records import conform_to_schema, union_by_name
from offermill.schemas import CATALOG, CATALOG_CHUNKS, REJECTED_PAGES
from offermill.sources.page_files import PAGES_SUBFOLDER
from offermill.sources.scratch import materialize, materialize_with_stats, scratch_scope

_CRAWL_ORDER = ("file_name", "sub_category", "hit_pos")


def load_folder(
    spark: SparkSession,
    folder: str,
    rebuild: bool = False,
    *,
    narrow: bool = False,
    files_per_chunk: int = FILES_PER_CHUNK,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the catalog of the page files in ``folder/data``, built once and cached in ``folder``.

    An interrupted build resumes, reusing completed chunks whose files are unchanged.
    With ``narrow``, a new catalog's integer columns are downcast to the smallest types that fit.
    ``prepare`` may clean, validate or filter the files' ``file_text`` before it is parsed.
    """
    job = ChunkedLoad(spark, folder, files_per_chunk, prepare)
    if job.store.has_catalog() and not rebuild:
        return job.store.read()
    job.run_folder(f"{folder}/{PAGES_SUBFOLDER}")
    return job.publish(narrow)


@scratch_scope()
def load_crawl(spark: SparkSession, folder: str, *, narrow: bool = False) -> DataFrame:
    """Build and publish the catalog of the crawl in ``folder``, repairing only imported files."""
    offers = materialize(load_first_hits(spark, folder).select(*CATALOG.names))
    return CatalogStore(spark, folder).publish(offers, narrow)


def backfill_catalog(
    listing_pages: DataFrame, folder: str, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Backfill the crawl in ``folder`` from later fetches, then rebuild and publish its catalog.

    Returns the offers with the ``file_name``, ``hit_pos`` and ``fetch_id`` of their retained hit,
    and ``is_recovered``, which is true for offers that appear only on backfilled pages.
    """
    spark = listing_pages.sparkSession
    backfill(listing_pages, folder, max_pages)
    # At most two hits per offer remain, so window partitions stay small even for skewed keys.
    hits = load_first_hits(spark, folder, by=["is_backfill"])
    is_recovered = F.min("is_backfill").over(Window.partitionBy("object_id"))
    offers = materialize(
        deduplicate_hits(hits.withColumn("is_recovered", is_recovered), _CRAWL_ORDER)
    )
    CatalogStore(spark, folder).publish(offers.select(*CATALOG.names))
    return offers.select(
        *CATALOG.names, "file_name", "hit_pos", "fetch_id", "is_recovered"
    )


def load_site(
    nav_pages: DataFrame,
    listing_pages: DataFrame,
    site_url: str,
    folder: str,
    max_pages: int = shop.MAX_PAGES,
) -> DataFrame:
    """Crawl fetched pages into ``folder``, then build and publish their catalog there."""
    crawl(nav_pages, listing_pages, site_url, folder, max_pages)
    return load_crawl(nav_pages.sparkSession, folder)


def quarantine_files(files: DataFrame, folder: str) -> DataFrame:
    """Validate each file, quarantine the rejects, and return ``(file_name, outcome, n_hits)``."""
    quarantine = CatalogStore(files.sparkSession, folder).rejected_pages
    validated = materialize_with_stats(
        payloads.parse_payloads(
            payloads.extract_file_payloads(files), original="file_text"
        ).select(
            "file_name", "outcome", array_size("hits").alias("n_hits"), "original_text"
        ),
        n_accepted=count_if(~payloads.is_rejected()),
    )
    rejected = validated.df.where(payloads.is_rejected()).withColumnRenamed(
        "outcome", "reason"
    )
    quarantine.write(conform_to_schema(rejected, REJECTED_PAGES))

    n_processed = validated.totals["n_accepted"] + quarantine.read_last().count()
    n_files = files.count()
    if n_processed != n_files:
        raise RuntimeError(
            f"{n_processed} files were accepted or rejected, out of {n_files}"
        )
    return validated.df.drop("original_text")


@scratch_scope()
def merge_batches(batches: Sequence[DataFrame], folder: str) -> DataFrame:
    """Merge a load's batches, ordered by ``chunk_no`` and ``row_id``, and publish the catalog."""
    chunks = union_by_name(
        [conform_to_schema(batch, CATALOG_CHUNKS) for batch in batches]
    )
    store = CatalogStore(chunks.sparkSession, folder)
    return store.publish(materialize(catalog.merge_chunks(chunks)))


def upsert_load(chunks: DataFrame, folder: str) -> DataFrame:
    """Upsert a newer load into the stored catalog, and return its rows with their ``merge_action``.

    The result is published as a new version, so the previous one stays readable if the job fails.
    """
    store = CatalogStore(chunks.sparkSession, folder)
    existing = conform_to_schema(store.read(), CATALOG)
    merged = materialize(
        catalog.upsert_offers(existing, catalog.merge_chunks_with_ids(chunks))
    )
    store.rejected_rows.write(chunks.where(col("object_id").isNull()))
    store.publish(merged.drop("merge_action"))
    return merged


def load_first_hits(
    spark: SparkSession, folder: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write a crawl's rejected pages, and return the first hit per offer and ``by`` columns.

    Parsing is incremental: pages parsed by an earlier call are not parsed again.
    """
    rows = CrawlStore(spark, folder).parsed_pages()
    CatalogStore(spark, folder).rejected_pages.write(
        catalog.select_rejected_pages(rows)
    )
    return deduplicate(catalog.select_hits(rows), ["object_id", *by], _CRAWL_ORDER)
