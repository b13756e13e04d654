"""Schema definitions for the crawl tables and the catalog."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING_ARRAY = ArrayType(STRING)


def make_struct(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``schemas``, appending ``fields`` as nullable fields."""
    inherited = [field for schema in schemas for field in schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


NAV_PAGES = make_struct(
    fetch_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    request_url=STRING,
    final_url=STRING,
    status=INT,
    html=STRING,
)
LISTING_PAGES = make_struct(NAV_PAGES, sub_category=STRING, page=INT)
CRAWL_LEDGER = make_struct(tree_level=STRING, href=STRING)
PAGE_FILES = make_struct(file_name=STRING, file_text=STRING)
CV_CURVES = make_struct(trial_id=LONG, fold=INT, boost_round=INT, l2=DOUBLE)

STORED_PAYLOADS = make_struct(
    group_href=STRING,
    category_href=STRING,
    sub_category=STRING,
    page=INT,
    file_name=STRING,
    fetch_id=LONG,
    payload=STRING,
    needs_repair=BOOLEAN,
    digest=LONG,
    revision=LONG,
    is_backfill=BOOLEAN,
)
REJECTED_PAGES = make_struct(file_name=STRING, reason=STRING, original_text=STRING)

CATALOG = make_struct(
    object_id=STRING,
    model_id=LONG,
    article_id=LONG,
    title=STRING,
    price=DOUBLE,
    vat_rate=DOUBLE,
    ecopart=DOUBLE,
    discount=DOUBLE,
    delivery_offers_min_fee=DOUBLE,
    ranking_score_v1=DOUBLE,
    seller_name=STRING,
    seller_country_id=LONG,
    brand_name=STRING,
    rating=DOUBLE,
    rating_count=LONG,
    unit_type=STRING,
    unit_price=DOUBLE,
    min_quantity=DOUBLE,
    models_count=LONG,
    categories_l0=STRING,
    categories_l1=STRING,
    categories_l2=STRING,
    categories_last=STRING,
    n_categories_l0=INT,
    n_categories_l1=INT,
    n_categories_l2=INT,
    n_thumbnails=INT,
    n_attributes=INT,
    n_topsales=INT,
    has_brand_image=BOOLEAN,
    has_free_delivery=BOOLEAN,
    has_relay_delivery=BOOLEAN,
    has_1day_delivery=BOOLEAN,
    on_sale=BOOLEAN,
    indexable=BOOLEAN,
)
CATALOG_CHUNKS = make_struct(make_struct(row_id=LONG, chunk_no=LONG), CATALOG)
CATALOG_CHANGES = make_struct(
    make_struct(change_type=STRING, old_price=DOUBLE), CATALOG
)

_AMOUNT_TYPE = make_struct(as_float=DOUBLE)
_TAXED_AMOUNT_TYPE = make_struct(with_vat=_AMOUNT_TYPE, without_vat=_AMOUNT_TYPE)

PRODUCT_HITS = make_struct(
    hit_id=LONG,
    crawled_at=TIMESTAMP_NTZ,
    sub_category=STRING,
    file_name=STRING,
    hit_pos=INT,
    object_id=STRING,
    model_id=LONG,
    article_id=LONG,
    title=STRING,
    price=DOUBLE,
    vat_rate=DOUBLE,
    ecopart=DOUBLE,
    discount=DOUBLE,
    ranking_score_v1=DOUBLE,
    seller_id=LONG,
    seller_name=STRING,
    seller_country_id=LONG,
    brand_name=STRING,
    rating=DOUBLE,
    rating_count=LONG,
    unit_type=STRING,
    unit_price=DOUBLE,
    min_quantity=DOUBLE,
    models_count=LONG,
    has_free_delivery=BOOLEAN,
    has_relay_delivery=BOOLEAN,
    has_1day_delivery=BOOLEAN,
    on_sale=BOOLEAN,
    indexable=BOOLEAN,
    energy_efficiency=STRING,
    brand_image_path=STRING,
    thumbnails=STRING_ARRAY,
    catalog_attribute_facet=MapType(STRING, STRING),
    categories=make_struct(
        l0=STRING_ARRAY, l1=STRING_ARRAY, l2=STRING_ARRAY, last=STRING_ARRAY
    ),
    banner=make_struct(categories=STRING_ARRAY),
    delivery_offers=make_struct(min_fee=_AMOUNT_TYPE, min_time_fee=_AMOUNT_TYPE),
    prices=make_struct(
        main_price=DOUBLE,
        secondary_price=DOUBLE,
        per_item=make_struct(
            unit=STRING,
            actual_price=_TAXED_AMOUNT_TYPE,
            retail_price=_TAXED_AMOUNT_TYPE,
        ),
    ),
)

TABLE_SCHEMAS = {
    "nav_pages": NAV_PAGES,
    "listing_pages": LISTING_PAGES,
    "crawl_ledger": CRAWL_LEDGER,
    "page_files": PAGE_FILES,
    "product_hits": PRODUCT_HITS,
    "stored_catalog": CATALOG,
    "catalog_chunks": CATALOG_CHUNKS,
    "cv_curves": CV_CURVES,
}
