"""Incrementally refresh a stored catalog as its pages are added, modified and deleted.

:func:`recrawl` and :func:`mirror_folder` update a crawl's page store from later fetches or from a
folder of files. :func:`refresh_catalog` then parses only the changed pages.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from offermill import shop
from offermill.functions.strict_json import SKIPPED_TYPE
from offermill.jobs.catalog_store import CatalogStore
from offermill.jobs.crawl import CrawlStore, to_payload_records
from offermill.jobs.load import load_first_hits
from offermill.operators import catalog, listings, payloads
from offermill.operators.joins import join_lookup
from offermill.operators.records import union_by_name
from offermill.schemas import CATALOG
from offermill.sources.page_files import (
    FILES_PER_TASK,
    FILE_LISTING_SCHEMA,
    list_page_files,
    with_file_text,
)
from offermill.sources.parts import PartFolder
from offermill.sources.scratch import materialize, materialize_with_stats, scratch_scope


@scratch_scope()
def recrawl(
    listing_pages: DataFrame, folder: str, max_pages: int = shop.MAX_PAGES
) -> int:
    """Apply a later crawl's fetches to the store; return the number of pages upserted or deleted.

    Each page in a sub-category's run of consecutive pages uses its earliest accepted fetch, which
    is upserted by file name if it parses and differs from the stored page. If the shop signals the
    end of pagination with an empty listing or a redirect, stored pages past that point are
    deleted. A run that ends without such a signal deletes nothing.
    """
    store = CrawlStore(listing_pages.sparkSession, folder)
    classified = materialize(
        listings.classify_fetches(listing_pages, max_pages).drop("html")
    )
    runs = materialize(
        listings.compute_page_runs_from_classified(classified, max_pages)
    )
    pages = listings.join_payloads(
        materialize_with_stats(listings.select_fetches_in_runs(classified, runs)),
        listing_pages,
    )
    scripts = pages.withColumnRenamed("payload", "script")
    parsed = payloads.parse_payloads(
        payloads.extract_results_array(scripts, "script"), SKIPPED_TYPE
    )
    valid_pages = parsed.where(~payloads.is_rejected()).withColumn(
        "payload", col("script")
    )
    candidates = materialize(
        to_payload_records(valid_pages, needs_repair=False, keep=["fetched_at"])
    )

    stored_digests = store.pages().select("file_name", "digest")
    earliest_fetches = listings.get_earliest_fetches(
        candidates.drop("payload"), ["file_name"]
    )
    changed = materialize_with_stats(
        earliest_fetches.join(stored_digests, stored_digests.columns, "anti").select(
            "fetch_id"
        )
    )
    stale_files = listings.find_files_past_last_page(stored_digests, runs, max_pages)
    deleted = materialize_with_stats(
        stale_files.join(earliest_fetches, "file_name", "anti")
    )
    if n_revised := changed.n_rows + deleted.n_rows:
        upserts = join_lookup(
            candidates, changed.df, "fetch_id", changed.n_bytes, "semi"
        )
        store.revise(union_by_name([upserts, deleted.df]), needs_repair=False)
    return n_revised


@scratch_scope()
def mirror_folder(spark: SparkSession, pages_folder: str, folder: str) -> int:
    """Sync the store with a folder of saved files; return the number of files upserted or deleted.

    A file counts as modified if its size or modification time has changed since the last call.
    Only new and modified files are read, and their pages are flagged for repair.
    """
    store = CrawlStore(spark, folder)
    snapshots = PartFolder(spark, f"{folder}/mirrored", FILE_LISTING_SCHEMA)
    listing = materialize(list_page_files(spark, pages_folder))
    previous_listing = snapshots.read_last()
    changed = materialize_with_stats(
        listing.join(previous_listing, FILE_LISTING_SCHEMA.names, "anti")
    )
    deleted = materialize_with_stats(
        previous_listing.join(listing, "file_name", "anti").select("file_name")
    )
    if n_revised := changed.n_rows + deleted.n_rows:
        n_tasks = max(math.ceil(changed.n_rows / FILES_PER_TASK), 1)
        files = with_file_text(changed.df.repartition(n_tasks), pages_folder)
        if store.is_empty():
            store.adopt_files(files)
        else:
            pages = files.withColumnRenamed("file_text", "payload")
            store.revise(union_by_name([pages, deleted.df]), needs_repair=True)
        snapshots.write(listing)
    return n_revised


def refresh_catalog(
    spark: SparkSession, folder: str, *, narrow: bool = False
) -> DataFrame:
    """Refresh the catalog in ``folder`` from its page store, and return the diff.

    Pages parsed by an earlier load are not parsed again. All their hits are cached, so if an
    offer's first hit is removed, its next hit is used. If any offer changes, a new catalog version
    is published with a change log; see :meth:`CatalogStore.changes`. Readers see the previous
    version until the new one is committed.

    Returns every offer in the old or new catalog, as :func:`catalog.diff_catalogs` does, with the
    ``file_name`` and ``hit_pos`` of the currently retained hit.
    """
    store = CatalogStore(spark, folder)
    offers = load_first_hits(spark, folder).select(*CATALOG.names, *catalog.FILE_ORDER)
    n_changed = count_if(col("change_type") != catalog.UNCHANGED)
    diff = materialize_with_stats(
        catalog.diff_catalogs(store.read(), offers), n_changed=n_changed
    )
    if diff.totals["n_changed"] or not store.has_catalog():
        current_offers = diff.df.where(col("change_type") != catalog.REMOVED)
        store.publish(current_offers.select(*CATALOG.names), narrow)
        store.record_changes(diff.df, store.versions.last_number())
    return diff.df
