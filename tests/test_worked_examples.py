"""Test queries against hand-computed results on small synthetic inputs, including corrupt rows."""

from datetime import timedelta
from math import inf, nan

import pytest

from offermill.plans import (
    auditing,
    crawling,
    encoding,
    loading,
    marketplace,
    parsing,
    profiling,
)
from tests.awkward_tables import write_tables
from tests.helpers import BASE_TIME, assert_rows_equal, make_hits_file, make_page_file

BASE_URL = "https://shop.example"
DAY = timedelta(days=1)


@pytest.fixture
def run(spark, folder):
    def run_query(query, **tables):
        write_tables(folder, tables)
        return query(spark, folder)

    return run_query


def make_rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_file_rows(files):
    return make_rows("file_name file_text", *files.items())


def offers(columns, *values):
    return [
        {"object_id": str(i), **row}
        for i, row in enumerate(make_rows(columns, *values))
    ]


def hits(columns, *values):
    metadata_rows = (
        {"hit_id": i, "file_name": "f", "hit_pos": i} for i in range(len(values))
    )
    return [
        metadata | row for metadata, row in zip(metadata_rows, offers(columns, *values))
    ]


def test_page_requests(run):
    fetches = make_rows(
        "sub_category page", ("/a", 2), ("/a", 2), ("b c", -4), ("/z", 1500)
    )
    requests_df = run(crawling.page_requests, listing_pages=fetches)
    expected = [
        ("/a", 1, f"{BASE_URL}/a", "a-page-1.json", 0),
        ("/a", 2, f"{BASE_URL}/a?page=2", "a-page-2.json", 2),
        ("/a", 3, f"{BASE_URL}/a?page=3", "a-page-3.json", 0),
        ("b c", 1, f"{BASE_URL}b c", " c-page-1.json", 0),
        ("/z", 1000, f"{BASE_URL}/z?page=1000", "z-page-1000.json", 0),
    ]
    assert_rows_equal(requests_df.where("sub_category <> '/z' OR page > 999"), expected)


def test_pages_to_refetch(run):
    files = {
        "a-page-2.json": make_hits_file(),
        "a-page-4.json": make_page_file("[{"),
        "a-page-07.json": "",
    }
    files |= {
        "b-page-9-page-1.json": "[]",
        "c-page-1001.json": "",
        "d-page-1.json": make_page_file("[]"),
    }
    expected = [
        ("/a", 1, "missing", f"{BASE_URL}/a"),
        ("/a", 3, "missing", f"{BASE_URL}/a?page=3"),
        ("/a", 4, "bad_json", f"{BASE_URL}/a?page=4"),
        ("/b-page-9", 1, "no_payload", f"{BASE_URL}/b-page-9"),
        ("/d", 1, "no_hits_list", f"{BASE_URL}/d"),
    ]
    assert_rows_equal(
        run(parsing.pages_to_refetch, page_files=make_file_rows(files)), expected
    )


def test_unrepaired_escapes(run):
    files = {
        "a": make_page_file(r"\x86 \\x86 \\\x86 \x82 \x8A"),
        "B": make_page_file(r"\x86 \U0001F600 \xZZ"),
    }
    expected = [(r"\x86", 3, 2, "B"), (r"\x8A", 1, 1, "a"), (r"\U0001F600", 1, 1, "B")]
    assert_rows_equal(
        run(
            parsing.unrepaired_escapes,
            page_files=make_file_rows(files | {"c": r"\x9a"}),
        ),
        expected,
    )


def test_hit_field_census(run):
    hits_json = (
        '{"a":1,"a":"1","a.b":[]},{"a":null},{"a":{"b":1},"c":true},{"c":1.5},{},7'
    )
    field_counts_df = run(
        parsing.hit_field_census,
        page_files=make_file_rows({"f": make_page_file(f'[{{"hits":[{hits_json}]}}]')}),
    )
    expected = [
        ("a", 2, 1, 1, 0, 0, 0, 1),
        ("a.b", 4, 0, 0, 0, 0, 1, 0),
        ("c", 3, 0, 0, 1, 1, 0, 0),
    ]
    assert_rows_equal(field_counts_df, expected)


def test_catalog_diff(run):
    old_rows = offers(
        "seller_name price", ("A", 5.0), ("A", 5.0), ("A", 5.0), (None, 1.0)
    )
    new_rows = make_rows(
        "chunk_no row_id object_id seller_name price",
        (1, 0, "0", "A", 1.0),
        (0, 9, "0", "B", 6.0),
        (0, 1, "1", "A", nan),
        (0, 2, "2", "A", 4.0),
        (0, 3, "new", None, 1.0),
        (0, 4, None, "C", 1.0),
    )
    expected = [("A", 0, 0, 2, 0, 1), ("B", 0, 0, 1, 1, 0), (None, 1, 1, 0, 0, 0)]
    assert_rows_equal(
        run(loading.catalog_diff, stored_catalog=old_rows, catalog_chunks=new_rows),
        expected,
    )


def test_missing_chunk_columns(run):
    chunks = make_rows(
        "chunk_no title price",
        (7, "", nan),
        (7, None, None),
        (3, "", 0.0),
        (9, "", nan),
    )
    report_df = run(loading.missing_chunk_columns, catalog_chunks=chunks)
    expected = [
        ("title", 3, 0, 0, None, False),
        ("price", 3, 2, 3, 7, False),
        ("rating", 3, 3, 4, 3, True),
    ]
    assert_rows_equal(
        report_df.where("column_name IN ('title', 'price', 'rating')"), expected
    )


def test_duplicate_conflicts(run):
    chunks = make_rows(
        "chunk_no row_id object_id title price",
        (0, 5, "a", "x", nan),
        (1, 1, "a", "X", None),
        (1, 2, "a", None, 2.0),
        (0, 3, "b", "y", 1.0),
        (0, 4, "b", "y", 3.0),
        (0, 6, None, "p", 1.0),
        (0, 7, None, "q", 2.0),
    )
    report_df = run(loading.duplicate_conflicts, catalog_chunks=chunks)
    expected = [("title", 2, 1, 0), ("price", 2, 2, 1), ("rating", 0, 0, 0)]
    assert_rows_equal(
        report_df.where("n_differing_rows > 0 OR column_name = 'rating'"), expected
    )


def test_union_batches(run):
    union_df = run(
        loading.union_batches,
        stored_catalog=offers("price n_topsales", (nan, 2)),
        catalog_chunks=offers("chunk_no delivery_offers_min_fee", (4, inf)),
        product_hits=hits(
            "crawled_at delivery_offers", (BASE_TIME, {"min_fee": {"as_float": 1.0}})
        )
        * 2,
    )
    expected = [
        ("stored_catalog", "0", None, None, None, 2, None, None),
        ("catalog_chunks", "0", None, None, inf, None, 4, None),
        *[("product_hits", "0", None, None, None, None, None, BASE_TIME)] * 2,
    ]
    assert_rows_equal(union_df, expected)


def test_facets_to_pairs(run):
    facets = hits(
        "catalog_attribute_facet", ([("z ", "[1]"), ("a", None)],), ([],), (None,)
    )
    pairs_df = run(loading.facets_to_pairs, product_hits=facets * 2)
    assert_rows_equal(pairs_df, [(0, 0, "z ", "[1]"), (0, 1, "a", None)])


def test_profile_dates(run):
    max_timestamp = BASE_TIME + timedelta(microseconds=1)
    fetches = make_rows(
        "fetched_at", (max_timestamp,), (BASE_TIME,), (BASE_TIME,), (None,)
    )
    expected = [
        ("nav_pages", "fetched_at", 3, BASE_TIME, max_timestamp),
        ("listing_pages", "fetched_at", 0, None, None),
        ("product_hits", "crawled_at", 0, None, None),
    ]
    assert_rows_equal(
        run(profiling.profile_dates, nav_pages=fetches, listing_pages=fetches[3:]),
        expected,
    )


def test_value_frequencies(run):
    catalog = offers(
        "model_id on_sale price", (9, True, 1.0), (10, True, 1.0), *[(None,) * 3] * 2
    )
    expected = [
        ("model_id", "10", 1, 0.25, 1),
        ("model_id", "9", 1, 0.25, 2),
        ("on_sale", "True", 2, 0.5, 1),
    ]
    frequencies_df = run(profiling.value_frequencies, stored_catalog=catalog)
    assert_rows_equal(frequencies_df.where("column_name <> 'object_id'"), expected)


def test_top_values(run):
    brands = ["b", "b", "b", "a", "", None, None, None]
    sellers = ["s"] * 4 + ["long" * 12] * 3 + ["t"]
    catalog = offers(
        "categories_l2 brand_name seller_name",
        *zip("g" * 8, brands, sellers),
        (None, None, "é" * 52),
    )
    expected = [
        ("g", "brand_name", "b (38%),  (12%), a (12%)", 3),
        ("g", "seller_name", "s (50%)", 1),
        (None, "brand_name", "", 0),
        (None, "seller_name", "é" * 52 + " (100%)", 1),
    ]
    assert_rows_equal(run(profiling.top_values, stored_catalog=catalog), expected)


def test_profile_drift(run):
    old_rows = offers("seller_name", ("A",), ("gone",), (None,), ("A",))
    new_rows = offers("seller_name", ("A",), ("a",), ("a",), ("",), (None,))
    drift_df = run(
        profiling.profile_drift, stored_catalog=old_rows, catalog_chunks=new_rows
    )
    expected = [("seller_name", 0.25, 0.2, 2, 1, 3), ("model_id", 1.0, 1.0, 0, 0, 0)]
    assert_rows_equal(
        drift_df.where("column_name IN ('seller_name', 'model_id')"), expected
    )


def test_column_correlations(run):
    values = [(1.0, 1.0, 20.0), (2.0, 3.0, nan), (3.0, 2.0, 20.0), (inf, 5.0, None)]
    correlations_df = run(
        profiling.column_correlations,
        stored_catalog=offers("price rating vat_rate", *values),
    )
    expected = [
        ("price", "rating", 3, 0.5),
        ("price", "vat_rate", 2, None),
        ("rating", "vat_rate", 2, None),
    ]
    assert_rows_equal(correlations_df.where("n_pairs > 0"), expected)


def test_screen_price_fields(run):
    values = [(1.0, 4.0, 7.0), (2.0, 2.0, 7.0), (3.0, 0.0, nan), (None, 9.0, None)]
    price_rows = [
        (price, {"main_price": a, "secondary_price": b}) for price, a, b in values
    ]
    report_df = run(
        profiling.screen_price_fields,
        product_hits=hits("price prices", *price_rows, (5.0, None)),
    )
    expected = [
        ("prices.main_price", 0.2, 3, -1.0),
        ("prices.secondary_price", 0.6, 2, None),
    ]
    assert_rows_equal(report_df.where("missing_share < 1"), expected)


def test_seller_summary(run):
    columns = "objectID seller_name brand_name price"
    first_hits = make_rows(
        columns, ("1", "A", "x", 5), ("2", "A", "x", -1), (None, "A", None, None)
    )
    later_hits = make_rows(
        columns, ("1", "B", "y", 9), ("3", None, "y", None), (None, "B", "y", 9)
    )
    file_rows = make_file_rows(
        {
            "p-10": make_hits_file(*first_hits),
            "p-2": make_hits_file(*later_hits),
            "p-3": "[]",
        }
    )
    assert_rows_equal(
        run(marketplace.seller_summary, page_files=file_rows),
        [("A", 3, 1, 2.0), (None, 1, 1, None)],
    )


def test_seller_concentration(run):
    values = [("z", "b"), ("z", "a"), ("z", None), ("a", None), ("B", "c"), (None, "c")]
    ranked_df = run(
        marketplace.seller_concentration,
        stored_catalog=offers("seller_name categories_l0", *values),
    )
    assert_rows_equal(
        ranked_df,
        [
            ("z", 3, 1, 0.6, 0.6, "a"),
            ("B", 1, 2, 0.2, 0.8, "c"),
            ("a", 1, 3, 0.2, 1.0, None),
        ],
    )


def test_category_rollup(run):
    catalog = offers(
        "categories_l0 categories_l1 seller_name price has_free_delivery",
        ("a", "b", "S", 1.0, True),
        ("a", "b", "S", 2.0, None),
        ("a", None, "T", 9.0, False),
        (None, None, None, nan, False),
    )
    expected = [
        (0, None, None, None, 4, 2, 4.0, 2.0, 0.25),
        (1, "a", None, None, 3, 2, 4.0, 2.0, 1 / 3),
        *[(depth, "a", "b", None, 2, 1, 1.5, 1.5, 0.5) for depth in (2, 3)],
        *[(depth, "a", None, None, 1, 1, 9.0, 9.0, 0.0) for depth in (2, 3)],
        *[(depth, None, None, None, 1, 0, None, None, 0.0) for depth in (1, 2, 3)],
    ]
    assert_rows_equal(
        run(marketplace.category_rollup, stored_catalog=catalog), expected
    )


def test_model_price_spread(run):
    valid_offers = [("9", 1, "A", 2.0), ("10", 1, "a", 2.0), ("c", 1, "A", 7.0)]
    invalid_offers = [("d", 1, "B", 0.0), ("e", 1, None, 1.0), ("f", 1, "B", inf)]
    excluded_model_offers = [
        ("g", 2, "A", 1.0),
        ("h", 2, "A", 2.0),
        ("i", 0, "A", 1.0),
        ("j", 0, "B", 2.0),
    ]
    catalog = make_rows(
        "object_id model_id seller_name price",
        *valid_offers,
        *invalid_offers,
        *excluded_model_offers,
    )
    assert_rows_equal(
        run(marketplace.model_price_spread, stored_catalog=catalog),
        [(1, 3, 2, 2.0, 7.0, "10", "a")],
    )


def test_product_families(run):
    connected = [("9", 1, 5), ("10", 2, 5), ("8", 2, 6), ("7", None, 6), ("6", 1, None)]
    isolated = [("a", 0, None), ("b", 0, None), ("c", 5, 1)]
    catalog = make_rows("object_id model_id article_id", *connected, *isolated)
    expected = [(row[0], "10", 5) for row in connected] + [
        (row[0], row[0], 1) for row in isolated
    ]
    assert_rows_equal(
        run(marketplace.product_families, stored_catalog=catalog), expected
    )


def test_attribute_coverage(run):
    hit_rows = hits(
        "object_id categories catalog_attribute_facet",
        ("a", {"l0": [" g\xa0", "h"]}, [("colour", "red"), ("size", None)]),
        ("a", {"l0": ["g"]}, [("later", "x")]),
        ("b", {"l0": ["g"]}, [("colour", "")]),
        ("c", {"l0": ["g"]}, [("colour", None)]),
        ("d", {"l0": ["g"]}, None),
        ("e", None, [("colour", "red")]),
    )
    expected = [
        ("g", "colour", 3, 0.75, 2, ""),
        ("g", "size", 1, 0.25, 0, None),
        (None, "colour", 1, 1.0, 1, "red"),
    ]
    assert_rows_equal(
        run(marketplace.attribute_coverage, product_hits=hit_rows), expected
    )


def test_category_overlap(run):
    labels_by_id = {
        "1": ["a", " a", "B", None, ""],
        "2": ["a"],
        "3": ["c", "a", "B"],
        "4": None,
    }
    values = [
        (object_id, {"l2": labels})
        for object_id, labels in [*labels_by_id.items(), ("2", ["a", "later"])]
    ]
    expected = [
        ("B", "a", 2, 2, 3, 2 / 3),
        ("B", "c", 1, 2, 1, 0.5),
        ("a", "c", 1, 3, 1, 1 / 3),
    ]
    assert_rows_equal(
        run(
            marketplace.category_overlap,
            product_hits=hits("object_id categories", *values),
        ),
        expected,
    )


def test_price_history(run):
    observations = [(1.0, 3), (1.0, 0), (nan, 1), (1.0, 2), (2.0, 3), (1.0, 3)]
    hit_rows = hits(
        "object_id price crawled_at",
        *[
            ("a", price, BASE_TIME + day_offset * DAY)
            for price, day_offset in observations
        ],
        (None, 1.0, BASE_TIME),
    )
    changed_at = BASE_TIME + 3 * DAY
    expected = [
        ("a", 1, 1.0, BASE_TIME, changed_at, 3),
        ("a", 2, 2.0, changed_at, changed_at, 1),
        ("a", 3, 1.0, changed_at, None, 1),
    ]
    assert_rows_equal(
        run(marketplace.price_history, product_hits=hit_rows + hit_rows[:2]), expected
    )


def test_cross_validate_encoders(run):
    values = [
        (0, "A", 2.0),
        (5, "A", 4.0),
        (1, "A", 9.0),
        (6, "B", 1.0),
        (11, None, 2.0),
        (2, "A", nan),
    ]
    errors_df = run(
        encoding.cross_validate_encoders,
        catalog_chunks=make_rows("row_id seller_name price", *values),
    )
    expected = [
        ("seller_name", 0, 2, 0, (49 + 25) / 2),
        ("seller_name", 1, 3, 2, (36 + 1 + 4) / 3),
    ]
    assert_rows_equal(errors_df.where("column_name = 'seller_name'"), expected)


def test_price_outliers(run):
    prices = [0.49, 0.5, 8.0, 12.0, 200.0, 201.0, 0.0, nan, inf]
    catalog = offers(
        "categories_last price", *[(None, price) for price in prices], ("bare", -1.0)
    )
    expected = [
        ("0", None, 0.49, 10.0),
        ("5", None, 201.0, 10.0),
        ("6", None, 0.0, 10.0),
        ("9", "bare", -1.0, None),
    ]
    assert_rows_equal(run(auditing.price_outliers, stored_catalog=catalog), expected)


def test_name_variants(run):
    sellers = ["Le Bois", "Le Bois", "lebois ", "Le Bain", None]
    catalog = offers(
        "seller_name brand_name", *zip(sellers, ["ab", "AB", "Le Bois", None, None])
    )
    expected = [("seller_name", "lebois ", 1, "Le Bois"), ("brand_name", "ab", 1, "AB")]
    assert_rows_equal(run(auditing.name_variants, stored_catalog=catalog), expected)
