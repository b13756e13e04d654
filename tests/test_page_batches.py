"""Tests that Python workers hold only a few megabytes of pages at a time, using synthetic pages."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, expr, length, lit, rpad

from offermill import shop
from offermill.operators import listings, navigation, payloads
from offermill.session import PAGE_BATCH_BYTES, limit_arrow_batch_size, session_options
from offermill.sources.page_files import write_page_files
from tests.helpers import collect_tuples

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_BYTES, N_PAGES = 100_000, 80
SMALL_BATCH_BYTES = PAGE_BATCH_BYTES + 2 * PAGE_BYTES


@pytest.fixture
def largest_batch(spark, tmp_path, monkeypatch):
    """Set Spark's default batch limit and yield a function returning the largest UDF input in bytes."""
    original_arrow_udf = arrow_udf

    def spy_arrow_udf(func, return_type):
        def record_batch_size(batch: pa.Array) -> pa.Array:
            (tmp_path / str(batch.nbytes)).touch()
            return func(batch)

        return original_arrow_udf(record_batch_size, return_type)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    with session_options(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        yield lambda: max(int(path.name) for path in tmp_path.iterdir())


def make_large_pages_df(spark, prefix, column_name="html"):
    text = concat(lit(prefix), rpad(col("id").cast("string"), PAGE_BYTES, "x"))
    fetch_exprs = ["id AS fetch_id", "1 AS page", "200 AS status", "'/a' AS final_url"]
    pages = spark.range(N_PAGES, numPartitions=1).withColumn(column_name, text)
    return pages.selectExpr(*fetch_exprs, "'/a' AS sub_category", column_name)


@pytest.mark.parametrize(
    ("own", "limit"),
    [("512KB", 2**19), ("1g", PAGE_BATCH_BYTES), ("9000000", PAGE_BATCH_BYTES)],
)
def test_configured_batch_limit_is_never_increased(spark, own, limit):
    with session_options(spark, {MAX_BATCH_BYTES_KEY: own}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(limit)


def test_fallback_parser_uses_small_batches(spark, largest_batch):
    parsed = payloads.parse_payloads(make_large_pages_df(spark, "[{", "payload"))
    assert collect_tuples(parsed.select("outcome")) == [(payloads.BAD_JSON,)] * N_PAGES
    assert largest_batch() < SMALL_BATCH_BYTES


def test_fetches_are_classified_in_small_batches(spark, largest_batch):
    classified = listings.classify_fetches(
        make_large_pages_df(spark, '<div class="products-no-results">')
    )
    assert (
        collect_tuples(classified.select("verdict"))
        == [(listings.NO_RESULTS,)] * N_PAGES
    )
    assert largest_batch() < SMALL_BATCH_BYTES


@pytest.mark.parametrize(
    "extract", [navigation.page_values, navigation.first_page_values]
)
def test_links_are_extracted_in_small_batches(spark, largest_batch, extract):
    pages = make_large_pages_df(spark, '<div><ul><li><ul><li><a href="/g">').select(
        "fetch_id", "html"
    )
    assert [
        row[-1] for row in extract(pages, group=shop.GROUP_LINK_SELECTOR).collect()
    ] == ["/g"] * N_PAGES
    assert largest_batch() < SMALL_BATCH_BYTES


def test_payloads_are_extracted_in_small_batches_without_truncation(
    spark, largest_batch
):
    extracted = listings.extract_payload(
        make_large_pages_df(spark, '<div id="fragment-listing"><script>')
    )
    assert (
        collect_tuples(extracted.select(length("payload"))) == [(PAGE_BYTES,)] * N_PAGES
    )
    assert largest_batch() < SMALL_BATCH_BYTES


def test_large_batch_is_converted_to_python_strings_incrementally(
    spark, tmp_path, monkeypatch
):
    original_arrow_udf = arrow_udf

    def spy_arrow_udf(func, return_type):
        def record_peak_memory(batch: pa.Array) -> pa.Array:
            # Trigger Arrow's lazy pandas import first so it doesn't count toward the batch's memory.
            pa.array([])
            tracemalloc.start()
            result = func(batch)
            (tmp_path / str(tracemalloc.get_traced_memory()[1])).touch()
            tracemalloc.stop()
            return result

        return original_arrow_udf(record_peak_memory, return_type)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    extracted = listings.extract_payload(
        make_large_pages_df(spark, '<div id="fragment-listing"><script>')
    )
    with session_options(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        rows = collect_tuples(extracted.select("fetch_id", "payload"))
    assert rows == [(n, str(n).ljust(PAGE_BYTES, "x")) for n in range(N_PAGES)]
    assert max(int(path.name) for path in tmp_path.iterdir()) < PAGE_BATCH_BYTES


def test_write_page_files_uses_small_batches_and_leaves_no_temp_files(spark, tmp_path):
    files = make_large_pages_df(spark, "é", "file_text").withColumn(
        "file_name", expr("string(fetch_id)")
    )
    with session_options(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        write_page_files(files.repartition(3), str(tmp_path))
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(PAGE_BATCH_BYTES)
    written = {
        path.name: path.read_bytes().decode() for path in tmp_path.glob("[0-9]*")
    }
    assert written == dict(collect_tuples(files.select("file_name", "file_text")))
    assert not list(tmp_path.glob(".offermill/drafts/*"))
