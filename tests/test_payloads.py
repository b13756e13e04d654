"""Tests for payload validation and decoding. The corrupted pages are synthetic."""

import json

import pytest
from pyspark.sql.functions import regexp_replace

from offermill.operators import payloads
from offermill.operators.catalog import build_catalog_from_files, parse_pages
from offermill.operators.hits import decode_hits
from offermill.plans import parsing
from offermill.schemas import CATALOG
from tests import brute_force as brute
from tests.helpers import (
    assert_rows_equal,
    make_page_file,
    make_page_files_df,
    read_rows,
    table,
    collect_tuples,
)


def get_parse_outcomes(spark, payload_texts):
    files = make_page_files_df(
        spark, {text: make_page_file(text) for text in payload_texts}
    )
    parsed = payloads.parse_payloads(payloads.extract_file_payloads(files))
    return dict(collect_tuples(parsed.select("file_name", "outcome")))


def parse_catalog_row(spark, hit_json):
    files = make_page_files_df(
        spark, {"a": make_page_file(f'[{{"hits":[{hit_json}]}}]')}
    )
    return build_catalog_from_files(files).first().asDict()


def test_payload_must_be_exactly_one_json_value(spark):
    valid = '[{"hits":[]}]'
    malformed = [
        "",
        " ",
        valid + "]",
        valid + ",1",
        valid + "] junk",
        valid[:-1],
        '[{"hits":[1,]}]',
    ]
    malformed += [
        "[{'hits':[]}]",
        "[{hits:[]}]",
        '[{"hits":[NaN]}]',
        '[{"hits":[01]}]',
        '["a\tb"]',
    ]
    malformed += [r'[{"hits":[]},"\x86"]', r'[{"hits":["x\\\\"]}]', '[{"hits":[]}/**/]']
    assert get_parse_outcomes(spark, malformed) == dict.fromkeys(malformed, "bad_json")


def test_decodes_hits_from_valid_pages_exceeding_parser_limits(spark):
    def make_page(unused_value):
        return make_page_file(
            f'[{{"hits":[{{"x":{unused_value},"objectID":"[1","price":1.{"5" * 1001}}}]}}]'
        )

    deeply_nested = '[{"a":' * 3000 + "%s" + "}]" * 3000
    long_key = f'{{"{"k" * 50_001}%s" :1}}'
    valid = [
        deeply_nested % '"]"',
        "[" * 1001 + "]" * 1001,
        "9" * 1001,
        long_key % "",
        f'"{"s" * 21_000_000}"',
    ]
    malformed = [
        deeply_nested % "1,",
        deeply_nested % "[}",
        deeply_nested[:-1] % 1,
        "0" * 1001,
        long_key % r"\q",
        "1]}],[{",
    ]
    files = make_page_files_df(
        spark, {str(n): make_page(value) for n, value in enumerate(valid + malformed)}
    )
    hits = decode_hits(payloads.extract_file_payloads(files), ["file_name"])
    expected = [(str(n), "[1", 14 / 9) for n in range(len(valid))]
    assert_rows_equal(hits.select("file_name", "object_id", "price"), expected)


def test_oversized_keys_and_values_are_preserved(spark):
    long_id = "é" * 21_000_000
    long_key = "k" * 50_001
    hit = {
        "objectID": long_id,
        "catalog_attribute_facet": {long_key + "a": 1, long_key + "b": 2},
    }
    payload = json.dumps([{"hits": [hit, {long_key: [1]}]}], ensure_ascii=False)
    files = make_page_files_df(spark, {"a": make_page_file(payload)})
    offers = dict(
        collect_tuples(
            build_catalog_from_files(files).select("object_id", "n_attributes")
        )
    )
    assert offers == {long_id: 2, None: 0}
    field_stats = payloads.field_census(payloads.extract_file_payloads(files))
    assert_rows_equal(
        field_stats.where("n_array > 0").select("field_name"), [(long_key,)]
    )


def test_fallback_parser_matches_spark_parser(spark, data_dir):
    pages = payloads.extract_file_payloads(parsing.page_files(spark, data_dir))
    # Force the fallback by appending a number too long for Spark's parser. Extra results are ignored.
    padded_payload = regexp_replace("payload", r"\}\]$", f"}},{'9' * 1001}]")
    fallback_pages = pages.withColumn("payload", padded_payload)
    for transform in (
        lambda df: parse_pages(df, ["file_name"], "file_text"),
        payloads.field_census,
    ):
        assert_rows_equal(transform(fallback_pages), collect_tuples(transform(pages)))


def test_validates_json_syntax_at_any_nesting_depth(spark):
    deeply_nested = (
        '[{"hits":[{"x":'
        + '[{"a":' * 50_000
        + "%s"
        + "}]" * 50_000
        + ',"objectID":"1"}]}]'
    )
    texts = [deeply_nested % inner for inner in (r'"]\""', "1,", "[}", "[", "1]", '"')]
    parsed = payloads.with_hit_ids(table(spark, zip(texts), "payload string")).drop(
        "payload"
    )
    assert collect_tuples(parsed) == [("accepted", ["1"]), *[("bad_json", None)] * 5]


def test_last_hits_key_of_first_result_must_hold_a_list(spark):
    missing_hits = [
        "null",
        "[]",
        '{"hits":[]}',
        '[[{"hits":[]}]]',
        '[5,{"hits":[]}]',
        '[{"Hits":[]}]',
    ]
    missing_hits += ['[{"hits":[],"hits":5}]', '[{"hits":"[]"}]']
    valid = ['[{"hits":5,"hits":[]}]', ' [{"hits":[1]},5]\n']
    expected = dict.fromkeys(missing_hits, "no_hits_list") | dict.fromkeys(
        valid, "accepted"
    )
    assert get_parse_outcomes(spark, expected) == expected


def test_raw_titles_are_repaired_before_parsing(spark):
    expected_titles = {
        r'Tuyau 1/2\\" laiton': "Tuyau 1/2 laiton",
        r"d\'angle": "d'angle",
        r"caf\x82 c\x9cur": "café coeur",
        r"10\xa0mm\x99": "10 mm",
        r"chaise\U0001fa91": "chaise_",
        r"a\\nb": r"a\nb",
        r"\x83\x85\x87\x88\x8a\x8b\x8c\x92\x9d\x9e\U001000b6": "âàçàè__'oeu'",
        r"\x80\x81\x84\x89\x8d\x8e\x8f\x90\x91\x93\x94\x95\x96\x97\x98\x9f\xad": "",
        r"\U0010fc00\U0010fc01\U0010fc04\U0010fc07\U0010fc08\U0010fc09\U0010fc14": "_______",
    }
    files = {
        raw: make_page_file(f'[{{"hits":[{{"title":"{raw}"}}]}}]')
        for raw in expected_titles
    }
    hits = decode_hits(
        payloads.extract_file_payloads(make_page_files_df(spark, files)), ["file_name"]
    )
    assert dict(collect_tuples(hits.select("file_name", "title"))) == expected_titles


@pytest.mark.parametrize("nested", [False, True])
def test_converts_hit_with_nested_or_dotted_list_fields_to_catalog_row(spark, nested):
    categories = {
        "l0": [" Jardin", "Jardin", "Jardin"],
        "l1": [],
        "last": ["Table ronde "],
    }
    tags = ["topSales_12", "new", "x_topSales", "topsales"]
    hit = {
        "objectID": "a1",
        "title": "\t Table ronde ",
        "price": 130,
        "seller_id": 7,
        "brand_image_path": "",
        "thumbnails": ["t1", None],
        "catalog_attribute_facet": {"colour": ["red"], "size": 2},
        "delivery_offers": {"min_fee": {"as_float": 0.0}},
    }
    if nested:
        hit |= {
            "categories": categories,
            "banner": {"categories": tags},
            "categories.l0": None,
        }
    else:
        hit |= {f"categories.{key}": value for key, value in categories.items()}
        hit |= {"banner.categories": tags, "categories": {"l1": ["ignored"]}}
    assert parse_catalog_row(spark, json.dumps(hit)) == dict.fromkeys(CATALOG.names) | {
        "object_id": "a1",
        "title": "Table ronde",
        "price": 130.0,
        "delivery_offers_min_fee": 0.0,
        "categories_l0": "Jardin",
        "categories_last": "Table ronde",
        "n_categories_l0": 2,
        "n_categories_l1": 0,
        "n_categories_l2": 0,
        "n_thumbnails": 2,
        "n_attributes": 2,
        "n_topsales": 2,
        "has_brand_image": False,
    }


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    invalid_scalars = {
        "objectID": 1,
        "price": "9.9",
        "rating": True,
        "model_id": 1.5,
        "on_sale": "true",
    }
    invalid_scalars |= {"title": ["a"], "article_id": 2**63, "indexable": 1}
    invalid_containers = {
        "thumbnails": {"a": 1},
        "catalog_attribute_facet": [1],
        "delivery_offers": [],
    }
    row = parse_catalog_row(
        spark,
        json.dumps(invalid_scalars | invalid_containers | {"seller_name": "Acme"}),
    )
    assert {name: value for name, value in row.items() if value} == {
        "seller_name": "Acme"
    }


def test_decodes_only_requested_fields(spark):
    hit = '{"objectID":"a","title":"t","price":2,"banner.categories":["x"]}'
    pages = payloads.extract_file_payloads(
        make_page_files_df(spark, {"f": make_page_file(f'[{{"hits":[{hit},7]}}]')})
    )
    hits = decode_hits(pages, [], only=["price", "banner"])
    assert set(hits.columns) == {"hit_pos", "object_id", "price", "banner"}
    actual = hits.select("hit_pos", "object_id", "price", hits["banner.categories"][0])
    assert_rows_equal(actual, [(0, "a", 2.0, "x"), (1, None, None, None)])
    with pytest.raises(ValueError, match="colour"):
        decode_hits(pages, [], only=["colour"])


def test_catalog_from_files_matches_sequential_load(spark, data_dir):
    files = sorted(
        read_rows(data_dir, "page_files"), key=lambda file: file["file_name"]
    )
    expected = brute.build_catalog(
        brute.repair_payload(brute.extract_payload(file["file_text"])) for file in files
    )
    assert_rows_equal(
        build_catalog_from_files(parsing.page_files(spark, data_dir)), expected
    )


def test_error_context_surrounds_the_syntax_error(spark):
    payload_by_file = {
        "escape": '["' + "é" * 50 + r"\x86" + "b" * 50 + '"]',
        "nan": '["NaN",NaN]',
        "empty": "",
        "deep": "[" * 2000 + "]" * 2000,
        "deep and cut off": "[" * 100_000,
        "fine": "[]",
    }
    files = make_page_files_df(
        spark, {name: make_page_file(text) for name, text in payload_by_file.items()}
    )
    errors = payloads.find_syntax_errors(payloads.extract_file_payloads(files))
    expected = [
        ("escape", 52, "é" * 40, r"\x86" + "b" * 36),
        ("nan", 7, '["NaN",', "NaN]"),
        ("empty", 0, "", ""),
        ("deep and cut off", None, None, None),
    ]
    assert_rows_equal(
        errors.select("file_name", "error_pos", "text_before", "text_after"), expected
    )


def test_reports_error_context_for_every_file_with_malformed_json(spark, data_dir):
    files = read_rows(data_dir, "page_files")
    payload_by_file = {
        file["file_name"]: brute.repair_payload(
            brute.extract_payload(file["file_text"])
        )
        for file in files
    }
    errors = parsing.parse_error_context(spark, data_dir).collect()
    malformed_files = [
        name
        for name, text in payload_by_file.items()
        if brute.parse_payload(text)[0] == "bad_json"
    ]
    assert sorted(row.file_name for row in errors) == sorted(malformed_files)
    for row in errors:
        text, position = payload_by_file[row.file_name], row.error_pos
        assert (row.text_before, row.text_after) == (
            text[:position][-40:],
            text[position:][:40],
        )
