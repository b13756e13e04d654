"""Tests for backfilling missing or corrupt pages from a later crawl."""

import re
from datetime import timedelta

import pytest

from offermill import cli
from offermill.jobs.crawl import CrawlStore, backfill, ingest_fetches
from offermill.jobs.load import CatalogStore, backfill_catalog
from offermill.plans.loading import backfill_lost_pages
from offermill.schemas import CATALOG, LISTING_PAGES
from offermill.sources.parts import PartFolder
from tests import brute_force as brute
from tests.awkward_tables import write_tables
from tests.helpers import (
    BASE_TIME,
    assert_rows_equal,
    fetch,
    get_file_mtimes,
    make_hits_file,
    make_page_files_df,
    read_rows,
    shuffled_columns,
    table,
)


def make_listing_file(*ids):
    return make_hits_file(*({"objectID": object_id} for object_id in ids))


def make_refetch(fetch_id, page, script, **overrides):
    html = f"<div id=fragment-listing><script>{script}</script></div>"
    return fetch(fetch_id, "/oak", page, html=html, **overrides)


# The corrupt pages are synthetic. Pages 1 and 5 are missing; pages 3 and 4 cannot be parsed.
FILES = {
    "oak-page-2.json": make_listing_file("a", "b"),
    "oak-page-3.json": make_listing_file("lost")[:-30],
    "oak-page-4.json": "[]",
    "oak-page-6.json": make_listing_file(),
    "notes.txt": "",
}
FETCHES = [
    make_refetch(
        1, 1, make_listing_file("too late"), fetched_at=BASE_TIME + timedelta(hours=1)
    ),
    make_refetch(2, 1, make_listing_file("failed"), status=503),
    make_refetch(3, 1, make_listing_file("broken").replace("[{", "[{{")),
    make_refetch(4, 1, make_listing_file('says "hi"', "b")),
    make_refetch(5, 1, make_listing_file("loses the tie")),
    make_refetch(6, 2, make_listing_file("was readable")),
    make_refetch(7, 3, make_listing_file("a", None)),
    make_refetch(8, 4, make_listing_file("redirected"), final_url="/elm"),
    make_refetch(9, 6, make_listing_file("had no hits")),
    make_refetch(10, 7, make_listing_file("past the end")),
]
EXPECTED_OFFERS = [
    ('says "hi"', "oak-page-1.json", 0, 4, True),
    ("b", "oak-page-1.json", 1, 4, False),
    ("a", "oak-page-2.json", 0, None, False),
    (None, "oak-page-3.json", 1, 7, True),
]


@pytest.fixture
def store(spark, folder):
    store = CrawlStore(spark, f"{folder}/store")
    store.adopt_files(make_page_files_df(spark, FILES))
    return store


@pytest.fixture
def fetches(spark, folder):
    table(spark, FETCHES, LISTING_PAGES).write.parquet(f"{folder}/fetches")
    return spark.read.parquet(f"{folder}/fetches")


def test_backfill_is_idempotent_and_preserves_valid_pages(
    spark, folder, store, fetches
):
    def run_backfill():
        offers_df = backfill_catalog(fetches, f"{folder}/store")
        return offers_df.select(
            "object_id", "file_name", "hit_pos", "fetch_id", "is_recovered"
        )

    payload_mtimes = get_file_mtimes(store.payloads.path)
    assert_rows_equal(run_backfill(), EXPECTED_OFFERS)
    original_pages = [(name, True) for name in FILES if name != "oak-page-3.json"]
    backfilled_pages = [("oak-page-1.json", False), ("oak-page-3.json", False)]
    assert_rows_equal(
        store.pages().select("file_name", "needs_repair"),
        original_pages + backfilled_pages,
    )

    catalog_store = CatalogStore(spark, f"{folder}/store")
    assert (
        catalog_store.read().columns == CATALOG.names
        and catalog_store.read().count() == len(EXPECTED_OFFERS)
    )
    rejected_df = catalog_store.rejected_pages.read_last().select("file_name")
    assert_rows_equal(rejected_df, [("oak-page-4.json",), ("notes.txt",)])

    revision_mtimes = get_file_mtimes(store.revisions.path)
    assert_rows_equal(run_backfill(), EXPECTED_OFFERS)
    assert get_file_mtimes(store.revisions.path) == revision_mtimes
    assert get_file_mtimes(store.payloads.path) == payload_mtimes


def test_backfill_does_not_shuffle_html_and_is_preserved_by_later_ingest(
    folder, store, fetches, as_if_large, monkeypatch
):
    shuffled_cols = set()
    original_write = PartFolder.write

    def spy_write(part_folder, df, number=None):
        shuffled_cols.update(shuffled_columns(df))
        return original_write(part_folder, df, number)

    monkeypatch.setattr(PartFolder, "write", spy_write)
    assert_rows_equal(
        backfill(fetches, f"{folder}/store").select("page", "fetch_id"),
        [(1, 4), (3, 7)],
    )
    assert "fetch_id" in shuffled_cols and "html" not in shuffled_cols
    ingested_df = (
        ingest_fetches(fetches, f"{folder}/store").select("page", "fetch_id").dropna()
    )
    assert_rows_equal(ingested_df, [(1, 4), (3, 7), (7, 10)])


def test_cli_reports_recovered_offer_count(folder, store, fetches, capsys):
    fetches.write.parquet(f"{folder}/later/listing_pages.parquet")
    cli.main(["backfill", f"{folder}/later", f"{folder}/store"])
    assert "2 of 4 offers were recovered" in capsys.readouterr().out


def test_backfill_returns_no_rows_for_empty_store(spark, folder):
    write_tables(folder, {})
    assert backfill_lost_pages(spark, folder).count() == 0


def test_backfill_matches_sequential_reference(spark, data_dir):
    pages, max_pages = {}, {}
    for file in read_rows(data_dir, "page_files"):
        name = file["file_name"]
        status, hits = brute.parse_payload(
            brute.repair_payload(brute.extract_payload(file["file_text"]))
        )
        if status == "accepted":
            pages[name] = None, hits
        if match := re.fullmatch(r"(?s)(.*)-page-([1-9][0-9]{0,2}|1000)\.json", name):
            max_pages[f"/{match[1]}"] = max(
                max_pages.get(f"/{match[1]}", 0), int(match[2])
            )
    existing_ids = {
        brute.get_typed_field(hit, str, "objectID")
        for _, hits in pages.values()
        for hit in hits
    }

    for key, accepted in brute.group_accepted_by_page(
        read_rows(data_dir, "listing_pages")
    ).items():
        for refetch in accepted:
            status, hits = brute.parse_payload(
                brute.extract_payload("\n".join(brute.extract_scripts(refetch["html"])))
            )
            if status == "accepted" and key[1] <= max_pages.get(key[0], 0):
                pages.setdefault(brute.file_name(*key), (refetch["fetch_id"], hits))

    expected = {}
    for name, (fetch_id, hits) in sorted(pages.items()):
        for position, hit in enumerate(hits):
            object_id, seller = (
                brute.get_typed_field(hit, str, key)
                for key in ("objectID", "seller_name")
            )
            row = (
                object_id,
                name,
                position,
                seller,
                fetch_id,
                object_id not in existing_ids,
            )
            expected.setdefault(object_id, row)
    assert_rows_equal(
        backfill_lost_pages(spark, data_dir).drop("title", "price"), expected.values()
    )
