"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from offermill.operators import listings
from offermill.plans import crawling, encoding, loading, marketplace, parsing, profiling
from offermill.sources import tables
from offermill.sources.scratch import materialize_with_stats
from tests.helpers import get_physical_plan, shuffled_columns


@pytest.fixture
def plan(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES_PER_CORE", 0)
    return lambda query: get_physical_plan(query(spark, awkward_dir))


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.mark.parametrize(
    "query",
    [
        parsing.repair_payloads,
        loading.flatten_records,
        loading.derive_hit_features,
        loading.union_batches,
        encoding.convert_column_types,
        encoding.count_encode,
    ],
)
def test_row_level_transforms_use_no_shuffles_or_python_udfs(plan, query):
    assert count_shuffles(plan_text := plan(query)) == 0 and "Python" not in plan_text


def test_parsing_does_not_shuffle_and_sends_only_fallback_payloads_to_python(plan):
    plan_text = plan(parsing.explode_hits)
    (python_operator,) = [
        operator for operator in plan_text.splitlines() if "Python" in operator
    ]
    assert count_shuffles(plan_text) == 0 and set(
        re.findall(r"(\w+)#", python_operator)
    ) == {"_refused", "pythonUDF0"}


@pytest.mark.parametrize(
    "query",
    [
        marketplace.seller_summary,
        parsing.pages_to_refetch,
        parsing.parse_error_context,
        crawling.repeated_listing_pages,
    ],
)
def test_payload_is_extracted_and_parsed_once(plan, query):
    plan_text = plan(query)
    assert sum("rawResults" in operator for operator in plan_text.splitlines()) == 1
    assert plan_text.count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        crawling.extract_page_values,
        crawling.extract_first_value,
        crawling.extract_listing_payload,
        crawling.pagination_prefix,
        crawling.repeated_listing_pages,
    ],
)
def test_html_is_scanned_once(plan, query):
    assert plan(query).count("select(") == 1


def test_deduplication_applies_partial_group_limit_before_single_shuffle(plan):
    post_shuffle, pre_shuffle = plan(loading.hits_to_catalog).split("Exchange ")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle)
    assert "thumbnails" not in post_shuffle.replace("n_thumbnails", "")


def test_scans_prune_unused_columns(plan):
    plan_text = plan(profiling.approx_seller_products)
    assert (
        "struct<crawled_at:timestamp_ntz,object_id:string,seller_name:string>"
        in plan_text
    )
    assert "html" not in plan(crawling.page_requests)


def test_html_is_not_shuffled_when_many_pages_are_selected(
    spark, awkward_dir, as_if_large
):
    fetches = tables.read_table(spark, awkward_dir, "listing_pages")
    earliest_fetches = listings.get_earliest_fetches(
        listings.filter_accepted_fetches(fetches)
    )
    shuffled = shuffled_columns(
        listings.join_payloads(materialize_with_stats(earliest_fetches), fetches)
    )
    assert "payload" in shuffled and "html" not in shuffled | shuffled_columns(
        earliest_fetches
    )
