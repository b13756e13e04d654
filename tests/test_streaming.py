"""Tests for late-arriving data, job restarts and batch replay."""

import math
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from offermill.schemas import LISTING_PAGES, PRODUCT_HITS
from offermill.sources.page_files import list_page_files
from offermill.sources.tables import read_table_stream
from offermill.streaming.fetches import (
    FetchHealthJob,
    PaginationProgressJob,
    PayloadLandingJob,
)
from offermill.streaming.offers import CatalogIngest, LatestOffers, SellerEncodings
from tests.helpers import (
    BASE_TIME,
    assert_rows_equal,
    fetch,
    make_hits_file,
    table,
    collect_tuples,
)

LAST_YEAR = BASE_TIME - timedelta(days=365)


class StreamingJobHarness:
    """Feed rows to a streaming job, recreating it for each delivery to simulate a restart."""

    def __init__(self, spark, folder, job_class, schema):
        self.spark = spark
        self.folder = folder
        self.job_class = job_class
        self.schema = schema

    @property
    def job(self):
        return self.job_class(self.spark, self.folder)

    def deliver(self, *rows):
        """Process the rows, simulate a crash before the commit, and assert replay is idempotent."""
        input_dir = f"{self.folder}/inbox"
        table(self.spark, rows, self.schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        self.job.catch_up(read_table_stream(self.spark, input_dir, self.schema))
        rows_before_replay = collect_tuples(self.job.result())
        delete_last_commit(self.folder)
        self.job.catch_up(read_table_stream(self.spark, input_dir, self.schema))
        assert_rows_equal(self.job.result(), rows_before_replay)
        return self.job.result()


def delete_last_commit(folder):
    commit = max(Path(folder).glob("checkpoints/*/commits/[0-9]*"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def make_hit(hit_id, object_id, price, crawled_at=BASE_TIME):
    columns = ("hit_id", "object_id", "price", "crawled_at", "seller_name")
    return dict(zip(columns, (hit_id, object_id, price, crawled_at, "Acme")))


def test_late_page_fills_pagination_gap(spark, folder):
    harness = StreamingJobHarness(spark, folder, PaginationProgressJob, LISTING_PAGES)
    early_fetches = [fetch(page, "/oak", page) for page in (1, 3, 4)]
    assert_rows_equal(
        harness.deliver(*early_fetches, fetch(9, "/oak", 2, status=503)),
        [("/oak", 1, 2, 2, 4)],
    )
    late_fetches = [fetch(10, "/oak", 2), fetch(11, "/oak", 1, status=404)]
    assert_rows_equal(harness.deliver(*late_fetches), [("/oak", 4, 0, 5, 6)])


def test_late_fetch_is_counted_in_its_event_time_window(spark, folder):
    harness = StreamingJobHarness(spark, folder, FetchHealthJob, LISTING_PAGES)
    harness.deliver(fetch(1, "/oak", 1, fetched_at=LAST_YEAR), fetch(2, "/oak", 0))
    hourly_df = harness.deliver(
        fetch(3, "/oak", 1, fetched_at=LAST_YEAR.replace(minute=59), html="")
    )
    assert_rows_equal(
        hourly_df, [(LAST_YEAR, 2, 1, 1, 0, 0, 0), (BASE_TIME, 1, 0, 0, 0, 0, 1)]
    )


def test_landed_page_is_never_overwritten(spark, folder):
    harness = StreamingJobHarness(spark, folder, PayloadLandingJob, LISTING_PAGES)
    harness.deliver(fetch(5, "/oak", 1), fetch(6, "/oak", 2, status=None))
    landed_df = harness.deliver(
        fetch(1, "/oak", 1, fetched_at=LAST_YEAR), fetch(7, "/oak", 2)
    )
    assert_rows_equal(landed_df.select("page", "fetch_id"), [(1, 5), (2, 7)])


def test_late_hit_updates_first_seen_without_overwriting_newer_hit(spark, folder):
    harness = StreamingJobHarness(spark, folder, LatestOffers, PRODUCT_HITS)
    harness.deliver(
        make_hit(1, "a", 5.0),
        make_hit(2, "a", math.nan),
        make_hit(3, None, 1.0),
        make_hit(4, "b", 1.0),
    )
    harness.deliver(make_hit(9, "a", 4.0, LAST_YEAR))
    offers_df = harness.deliver(make_hit(1, "a", 5.0), make_hit(5, "b", 2.0)).drop(
        "seller_name", "on_sale"
    )

    assert_rows_equal(
        offers_df,
        [("a", 2, None, LAST_YEAR, BASE_TIME), ("b", 5, 2.0, BASE_TIME, BASE_TIME)],
    )
    assert_rows_equal(harness.job.rejected_hits.read().select("hit_id"), [(3,)])


def test_redelivered_hits_are_deduplicated_across_restarts(spark, folder):
    harness = StreamingJobHarness(spark, folder, SellerEncodings, PRODUCT_HITS)
    hit = make_hit(1, "a", 10.0)
    assert_rows_equal(
        harness.deliver(hit, hit, make_hit(2, "a", math.inf)), [("Acme", 2, 10.0)]
    )
    assert_rows_equal(
        harness.deliver(hit, make_hit(3, "a", -4.0, LAST_YEAR)), [("Acme", 3, 3.0)]
    )


def test_late_file_takes_precedence_when_its_name_sorts_first(spark, folder):
    input_dir = Path(folder, "inbox")
    input_dir.mkdir()
    job = CatalogIngest(spark, folder)

    def ingest_files(**files):
        for name, text in files.items():
            (input_dir / name).write_text(text)
        query = job.ingest(str(input_dir), files_per_batch=2)
        return [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    def make_offer_file(object_id, price):
        return make_hits_file({"objectID": object_id, "price": price})

    assert ingest_files(
        b=make_offer_file("1", 2), c=make_offer_file("2", 3), d="[]"
    ) == [2, 1]
    assert ingest_files(a=make_offer_file("1", 1), e=make_offer_file("2", 5)) == [2]
    delete_last_commit(folder)
    ingest_files(f="", _g=make_offer_file("3", 7), **{"h:i": make_offer_file("3", 8)})
    assert ingest_files(_g="not read again") == []

    assert_rows_equal(
        job.result().select("object_id", "price"), [("1", 1.0), ("2", 3.0), ("3", 7.0)]
    )
    assert_rows_equal(
        job.hits.parts.read().select("file_name"), zip([*"abce", "_g", "h:i"])
    )
    assert_rows_equal(
        job.rejects(), [("d", "no_payload", "[]"), ("f", "no_payload", "")]
    )


def test_ingest_processes_only_listed_files_exactly_once(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for name in "ab":
        (input_dir / name).write_text(make_hits_file({"objectID": name}))
    job = CatalogIngest(spark, str(tmp_path))
    job.ingest(
        str(input_dir),
        listing=list_page_files(spark, str(input_dir)).where("file_name = 'b'"),
    )
    assert_rows_equal(job.result().select("object_id"), zip("b"))
    job.ingest(str(input_dir))
    assert_rows_equal(job.hits.parts.read().select("object_id"), zip("ab"))


def test_backlog_is_sharded_across_lanes_and_ingested_exactly_once(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for price, name in enumerate("bcde", start=2):
        (input_dir / name).write_text(make_hits_file({"objectID": "1", "price": price}))
    (input_dir / "f").write_text("[]")
    CatalogIngest(spark, str(tmp_path)).ingest(str(input_dir), files_per_batch=2)

    (input_dir / "a").write_text(make_hits_file({"objectID": "1", "price": 1}))
    delete_last_commit(tmp_path / "lanes" / "1")
    (job := CatalogIngest(spark, str(tmp_path))).ingest(
        str(input_dir), files_per_batch=2
    )

    first_lane_df, second_lane_df = (
        lane.hits.parts.read().select("file_name") for lane in job.lanes()
    )
    assert_rows_equal(first_lane_df.union(second_lane_df), zip("abcde"))
    assert_rows_equal(job.result().select("object_id", "price"), [("1", 1.0)])
    assert_rows_equal(job.rejects(), [("f", "no_payload", "[]")])
    batch_sizes = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("arrivals/*.parquet")
    ]
    assert max(batch_sizes) == 2 and sum(batch_sizes) == 6
