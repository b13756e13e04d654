"""Check each query expressible in SQL against DuckDB's result on the same tables."""

import pytest

from offermill.plans import (
    auditing,
    auditing_sql,
    crawling,
    crawling_sql,
    encoding,
    encoding_sql,
    loading,
    loading_sql,
    marketplace,
    marketplace_sql,
    parsing,
    parsing_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    crawling.page_requests: crawling_sql.PAGE_REQUESTS,
    crawling.redirect_chains: crawling_sql.REDIRECT_CHAINS,
    parsing.scan_page_files: parsing_sql.SCAN_PAGE_FILES,
    parsing.slice_payloads: parsing_sql.SLICE_PAYLOADS,
    parsing.repair_payloads: parsing_sql.REPAIR_PAYLOADS,
    parsing.parse_or_reject: parsing_sql.PARSE_OR_REJECT,
    parsing.explode_hits: parsing_sql.EXPLODE_HITS,
    parsing.pages_to_refetch: parsing_sql.PAGES_TO_REFETCH,
    parsing.unrepaired_escapes: parsing_sql.UNREPAIRED_ESCAPES,
    parsing.hit_field_census: parsing_sql.HIT_FIELD_CENSUS,
    loading.load_catalog: loading_sql.LOAD_CATALOG,
    loading.load_chunks_resume: loading_sql.LOAD_CHUNKS_RESUME,
    loading.merge_catalog_chunks: loading_sql.MERGE_CATALOG_CHUNKS,
    loading.catalog_upsert: loading_sql.CATALOG_UPSERT,
    loading.catalog_diff: loading_sql.CATALOG_DIFF,
    loading.missing_chunk_columns: loading_sql.MISSING_CHUNK_COLUMNS,
    loading.duplicate_conflicts: loading_sql.DUPLICATE_CONFLICTS,
    loading.union_batches: loading_sql.UNION_BATCHES,
    loading.flatten_records: loading_sql.FLATTEN_RECORDS,
    loading.facets_to_pairs: loading_sql.FACETS_TO_PAIRS,
    loading.derive_hit_features: loading_sql.DERIVE_HIT_FEATURES,
    loading.dedup_keep_first: loading_sql.DEDUP_KEEP_FIRST,
    loading.hits_to_catalog: loading_sql.HITS_TO_CATALOG,
    profiling.catalog_summary: profiling_sql.CATALOG_SUMMARY,
    profiling.table_summary: profiling_sql.TABLE_SUMMARY,
    profiling.profile_counts: profiling_sql.PROFILE_COUNTS,
    profiling.profile_floats: profiling_sql.PROFILE_FLOATS,
    profiling.profile_dates: profiling_sql.PROFILE_DATES,
    profiling.value_frequencies: profiling_sql.VALUE_FREQUENCIES,
    profiling.top_values: profiling_sql.TOP_VALUES,
    profiling.profile_drift: profiling_sql.PROFILE_DRIFT,
    profiling.mark_categoricals: profiling_sql.MARK_CATEGORICALS,
    profiling.downcast_integers: profiling_sql.DOWNCAST_INTEGERS,
    profiling.column_correlations: profiling_sql.COLUMN_CORRELATIONS,
    profiling.screen_price_fields: profiling_sql.SCREEN_PRICE_FIELDS,
    marketplace.seller_summary: marketplace_sql.SELLER_SUMMARY,
    marketplace.seller_concentration: marketplace_sql.SELLER_CONCENTRATION,
    marketplace.category_rollup: marketplace_sql.CATEGORY_ROLLUP,
    marketplace.model_price_spread: marketplace_sql.MODEL_PRICE_SPREAD,
    marketplace.product_families: marketplace_sql.PRODUCT_FAMILIES,
    marketplace.attribute_coverage: marketplace_sql.ATTRIBUTE_COVERAGE,
    marketplace.category_overlap: marketplace_sql.CATEGORY_OVERLAP,
    marketplace.price_history: marketplace_sql.PRICE_HISTORY,
    encoding.build_features: encoding_sql.BUILD_FEATURES,
    encoding.convert_column_types: encoding_sql.CONVERT_COLUMN_TYPES,
    encoding.count_encode: encoding_sql.COUNT_ENCODE,
    encoding.mean_encode: encoding_sql.MEAN_ENCODE,
    encoding.cross_validate_encoders: encoding_sql.CROSS_VALIDATE_ENCODERS,
    streams.incremental_ingest: loading_sql.LOAD_CATALOG,
    streams.stream_latest_offers: streams_sql.LATEST_OFFERS,
    streams.stream_encoder_stats: streams_sql.SELLER_ENCODINGS,
    auditing.price_outliers: auditing_sql.PRICE_OUTLIERS,
    auditing.name_variants: auditing_sql.NAME_VARIANTS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])
