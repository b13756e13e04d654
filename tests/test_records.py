import pytest

from offermill.operators import records
from offermill.operators.catalog import InvalidCatalogError, validate_schema
from offermill.operators.hits import to_catalog_rows, add_missing_hit_fields
from offermill.schemas import CATALOG
from tests.helpers import assert_rows_equal, table

NESTED_SCHEMA = "id int, a struct<b: struct<c: double>, d: array<int>>"


@pytest.fixture
def nested(spark):
    return table(
        spark,
        [(1, {"b": {"c": 0.0}, "d": []}), (2, {"b": None}), (3, None)],
        NESTED_SCHEMA,
    )


def test_hoist_paths_preserves_zero_and_ignores_unknown_paths(nested):
    hoisted = records.hoist_paths(
        nested, {"c": "a.b.c", "other": "a.b.c.e", "gone": "z"}
    )
    assert_rows_equal(hoisted.drop("a"), [(1, 0.0), (2, None), (3, None)])


def test_drop_fields_removes_columns_and_nested_fields_and_ignores_missing_names(
    nested,
):
    result = records.drop_fields(nested, ["id", "url", "a.b.c", "a.z"])
    assert result.dtypes == [("a", "struct<d:array<int>>")]


def test_flatten_structs_is_recursive_and_preserves_arrays(nested):
    flattened = records.flatten_structs(nested)
    assert flattened.columns == ["id", "a_b_c", "a_d"]
    assert_rows_equal(flattened, [(1, 0.0, []), (2, None, None), (3, None, None)])


def test_flatten_structs_coalesces_dotted_column_and_nested_field(spark):
    df = table(spark, [(1, None), (None, {"b": 2})], "`a.b` int, a struct<b: int>")
    flattened = records.flatten_structs(df)
    assert flattened.columns == ["a_b"]
    assert_rows_equal(flattened, [(1,), (2,)])


def test_hits_with_missing_fields_produce_full_catalog_schema(spark):
    schema = "object_id string, price int, categories struct<l0: array<string>>"
    hits = table(spark, [("a", 3, {"l0": ["x"]})], schema)
    offers = to_catalog_rows(add_missing_hit_fields(hits))
    validate_schema(offers)
    populated = {
        name: value for name, value in offers.first().asDict().items() if value
    }
    assert populated == {
        "object_id": "a",
        "price": 3.0,
        "categories_l0": "x",
        "n_categories_l0": 1,
    }


def test_catalog_columns_must_match_in_name_type_and_order(spark):
    offers = table(spark, [], CATALOG)
    wrong_type_df = offers.withColumn("price", offers.price.cast("float"))
    for invalid_df in (
        offers.drop("price"),
        wrong_type_df,
        offers.select(*sorted(offers.columns)),
    ):
        with pytest.raises(InvalidCatalogError):
            validate_schema(invalid_df)
