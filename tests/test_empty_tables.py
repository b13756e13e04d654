"""Test that multi-step queries handle empty input tables."""

import pytest

from offermill.plans import crawling, loading, marketplace, parsing, profiling, streams
from tests.awkward_tables import write_tables
from tests.helpers import assert_matches_sql
from tests.test_queries_against_sql import REFERENCE_SQL_BY_QUERY


@pytest.fixture
def empty_dir(folder):
    write_tables(folder, {})
    return folder


@pytest.mark.parametrize(
    "query",
    [
        crawling.redirect_chains,
        parsing.scan_page_files,
        parsing.hit_field_census,
        loading.load_catalog,
        loading.load_chunks_resume,
        loading.missing_chunk_columns,
        loading.duplicate_conflicts,
        profiling.table_summary,
        profiling.profile_floats,
        profiling.profile_drift,
        profiling.mark_categoricals,
        profiling.screen_price_fields,
        marketplace.seller_concentration,
        marketplace.product_families,
        streams.stream_latest_offers,
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir), empty_dir, REFERENCE_SQL_BY_QUERY[query]
    )


@pytest.mark.parametrize(
    "query", [crawling.category_tree, crawling.link_depth, loading.site_to_catalog]
)
def test_query_returns_no_rows_for_empty_site(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
