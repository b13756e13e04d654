"""Crawl job: store payloads from tables of fetched pages and track completed work in a ledger."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, lit, when, xxhash64, zeroifnull

from offermill import shop
from offermill.operators import catalog, listings, navigation, payloads
from offermill.operators.records import conform_to_schema, union_by_name
from offermill.schemas import (
    CATALOG,
    CRAWL_LEDGER,
    BOOLEAN,
    INT,
    LONG,
    REJECTED_PAGES,
    STORED_PAYLOADS,
    STRING,
    make_struct,
)
from offermill.sources.filesystem import exists
from offermill.sources.key_index import KeyIndex
from offermill.sources.page_files import PAGES_SUBFOLDER, read_page_files
from offermill.sources.parts import PartFolder
from offermill.sources.scratch import materialize_with_stats, scratch_scope
from offermill.sources.tables import repartition_if_small

_PAGE_KEY_SCHEMA = make_struct(file_name=STRING, sub_category=STRING, page=INT)
_LINEAGE_SCHEMA = make_struct(
    sub_category=STRING, fetch_id=LONG, revision=LONG, is_backfill=BOOLEAN
)
_PARSED_PAGE_SCHEMA = make_struct(
    _LINEAGE_SCHEMA, REJECTED_PAGES, make_struct(hit_pos=INT), CATALOG
)


class CrawlStore:
    """Storage for a crawl: append-only tables whose parts are committed atomically.

    ``payloads`` holds the initial version of each page, with ``revision`` 0. A record in
    ``revisions`` supersedes all earlier records with the same file name, and is a tombstone if its
    payload is null. Deleted pages still count as stored, so replayed fetches cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.payloads = PartFolder(spark, f"{folder}/payloads", STORED_PAYLOADS)
        self.revisions = PartFolder(spark, f"{folder}/revisions", STORED_PAYLOADS)
        self.ledger = PartFolder(spark, f"{folder}/ledger", CRAWL_LEDGER)
        self._keys = KeyIndex(self.payloads, _PAGE_KEY_SCHEMA)
        self._revised_keys = KeyIndex(self.revisions, _PAGE_KEY_SCHEMA)

    def is_empty(self) -> bool:
        """Return True if no page has ever been stored."""
        return not (self.payloads.finished() or self.revisions.finished())

    def pages(self) -> DataFrame:
        """Return the latest revision of each page, excluding deleted pages."""
        records = self.payloads.read().union(self.revisions.read())
        return self._current(records).where(isnotnull("digest"))

    def parsed_pages(self) -> DataFrame:
        """Return all hits and rejects of :meth:`pages`, as parsed by :func:`catalog.parse_pages`.

        Results are cached alongside the pages, in parts numbered by the last source part they
        cover, so each call parses only the pages stored since the previous call.
        """
        parsed_dfs = []
        for source in (self.payloads, self.revisions):
            cache = PartFolder(
                source.spark, f"{source.path}.parsed", _PARSED_PAGE_SCHEMA
            )
            if (last_part := source.last_number()) > (
                last_parsed_part := cache.last_number()
            ):
                new_pages = source.read(after=last_parsed_part).where(
                    isnotnull("digest")
                )
                scripts = repartition_if_small(
                    new_pages, source.path
                ).withColumnRenamed("payload", "script")
                extracted = payloads.extract_results_array(scripts, "script")
                repaired = payloads.repair_escapes(extracted, col("needs_repair"))
                rows = catalog.parse_pages(
                    repaired, ["file_name", *_LINEAGE_SCHEMA.names], "script"
                )
                cache.write(rows, last_part)
            parsed_dfs.append(cache.read())
        return self._current(union_by_name(parsed_dfs))

    def stored_keys(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return the stored ``(file_name, sub_category, page)`` keys, optionally for some slots."""
        return self._keys.read(slots).union(self._revised_keys.read(slots))

    def lacking(
        self, pages: DataFrame, keys: Sequence[str] = ("file_name",)
    ) -> DataFrame:
        """Return the pages that are not stored yet, scanning only their index buckets.

        ``pages`` should have one row per key.
        """
        candidates = materialize_with_stats(pages, slots=self._keys.slots())
        return candidates.df.join(
            self.stored_keys(candidates.totals["slots"]), list(keys), "left_anti"
        )

    def add_fetches(
        self, selected_fetches: DataFrame, listing_pages: DataFrame
    ) -> None:
        """Store the payloads of new pages, identified by ``fetch_id`` in ``selected_fetches``."""
        selected = materialize_with_stats(selected_fetches)
        if selected.n_rows:
            self._add(
                listings.join_payloads(selected, listing_pages), needs_repair=False
            )

    @scratch_scope()
    def land(
        self, fetches: DataFrame, keys: Sequence[str], max_pages: int = shop.MAX_PAGES
    ) -> None:
        """Store the earliest accepted fetch of each new page."""
        earliest_fetches = listings.get_earliest_fetches(
            listings.filter_accepted_fetches(fetches, max_pages), keys
        )
        self.add_fetches(self.lacking(earliest_fetches, keys), fetches)

    def adopt_files(self, files: DataFrame) -> None:
        """Import a legacy crawl's files, flagged for repair, skipping file names already stored."""
        new_files = files.join(self.stored_keys(), "file_name", "left_anti")
        self._add(
            new_files.withColumnRenamed("file_text", "payload"), needs_repair=True
        )

    def revise(
        self, pages: DataFrame, needs_repair: bool, is_backfill: bool = False
    ) -> None:
        """Atomically upsert pages by file name. A null payload deletes the page."""
        part_number = self.revisions.last_number() + 1
        metadata = {
            "revision": lit(part_number + 1).cast(LONG),
            "is_backfill": lit(is_backfill),
        }
        self.revisions.write(
            to_payload_records(pages, needs_repair).withColumns(metadata), part_number
        )

    def record_finished(self, entries: DataFrame) -> None:
        """Append ``(tree_level, href)`` entries to the ledger."""
        self.ledger.write(conform_to_schema(entries, CRAWL_LEDGER))

    def _add(self, pages: DataFrame, needs_repair: bool) -> None:
        self.payloads.write(
            to_payload_records(pages, needs_repair), self._keys.catch_up()
        )
        self._keys.catch_up()

    def _current(self, records: DataFrame) -> DataFrame:
        """Filter to the latest ``revision`` of each ``file_name``."""
        latest_revisions = (
            self.revisions.read()
            .groupBy("file_name")
            .agg(F.max("revision").alias("latest"))
        )
        is_current = col("revision") == zeroifnull("latest")
        return (
            records.join(latest_revisions, "file_name", "left")
            .where(is_current)
            .select(records.columns)
        )


@scratch_scope()
def crawl(
    nav_pages: DataFrame,
    listing_pages: DataFrame,
    site_url: str,
    folder: str,
    max_pages: int = shop.MAX_PAGES,
) -> DataFrame:
    """Crawl links not yet completed in ``folder``'s ledger, and return the newly stored pages.

    Payloads are written before the ledger is updated. If a run fails in between, the next run
    treats the stored pages as present and completes the work without losing or duplicating any.
    """
    store = CrawlStore(nav_pages.sparkSession, folder)
    last_part = store.payloads.last_number()
    links = navigation.extract_tree_links(nav_pages)
    visits = materialize_with_stats(
        navigation.traverse_site(links, site_url, store.ledger.read())
    )
    if visits.n_rows:
        paths = navigation.get_sub_category_paths(visits.df)
        selected_fetches = listings.select_pages_to_store(
            paths, listing_pages, store.stored_keys(), max_pages
        )
        store.add_fetches(selected_fetches, listing_pages)
        store.record_finished(visits.df)
    return store.payloads.read(after=last_part)


def migrate_legacy_crawl(spark: SparkSession, legacy_folder: str, folder: str) -> None:
    """Migrate a legacy file-based crawl into ``folder`` so that :func:`crawl` can resume it.

    A legacy crawl keeps its pages in ``data`` and its completed links in a ``LEVEL.txt`` per level.
    """
    store = CrawlStore(spark, folder)
    store.adopt_files(read_page_files(spark, f"{legacy_folder}/{PAGES_SUBFOLDER}"))
    for level in navigation.LINK_SELECTORS_BY_LEVEL:
        if exists(spark, path := f"{legacy_folder}/{level}.txt"):
            entries = spark.read.text(path).select(lit(level), "value")
            store.record_finished(entries.toDF(*CRAWL_LEDGER.names))


def ingest_fetches(
    listing_pages: DataFrame,
    folder: str,
    keys: Sequence[str] = ("file_name",),
    max_pages: int = shop.MAX_PAGES,
) -> DataFrame:
    """Store the earliest accepted fetch of each new page, and return all stored pages.

    Unlike :func:`crawl`, this ignores the category tree and gaps between pages.
    """
    store = CrawlStore(listing_pages.sparkSession, folder)
    store.land(listing_pages, keys, max_pages)
    return store.pages()


@scratch_scope()
def backfill(
    listing_pages: DataFrame, folder: str, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Backfill missing and unparseable pages from a later crawl, and return the pages written.

    Each page uses its earliest accepted fetch that parses, and is left unchanged if there is none.
    Valid pages are never overwritten, so the backfill is idempotent.
    """
    store = CrawlStore(listing_pages.sparkSession, folder)
    last_part = store.revisions.last_number()
    outcome = when(every(isnotnull("reason")), F.min("reason")).otherwise(
        payloads.ACCEPTED
    )
    page_outcomes = (
        store.parsed_pages().groupBy("file_name").agg(outcome.alias("outcome"))
    )
    missing = materialize_with_stats(
        listings.find_missing_pages(page_outcomes, max_pages).select(*listings.PAGE_KEY)
    )
    if missing.n_rows:
        selected_fetches = materialize_with_stats(
            listings.find_parseable_fetches(missing, listing_pages, max_pages)
        )
        if selected_fetches.n_rows:
            pages = listings.join_payloads(selected_fetches, listing_pages)
            store.revise(pages, needs_repair=False, is_backfill=True)
    return store.revisions.read(after=last_part)


def to_payload_records(
    pages: DataFrame, needs_repair: bool, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert pages to stored payload records at revision 0.

    Equal digests imply equal hits. A null payload has a null digest.
    """
    digest = when(isnotnull("payload"), xxhash64("payload", lit(needs_repair)))
    metadata = {
        "needs_repair": needs_repair,
        "digest": digest,
        "revision": 0,
        "is_backfill": False,
    }
    records = pages.withColumns({name: lit(value) for name, value in metadata.items()})
    return conform_to_schema(records, STORED_PAYLOADS, keep)
