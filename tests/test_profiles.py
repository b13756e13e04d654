import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, lit, sha2, unhex

from offermill.operators import compaction, profile
from offermill.plans import profiling, profiling_sql
from offermill.session import session_options
from offermill.sources.tables import write_table
from tests.helpers import assert_rows_equal, read_rows, run_sql, table, collect_tuples


@pytest.fixture
def eight_rows(spark):
    columns = [
        [0.25, 1.0, 2.0, 4.0, 4.0, 10.0, math.nan, None],
        [*"aaaaab", None, None],
        [1] * 6 + [200] * 2,
        [datetime(2024, 1, day) for day in range(1, 9)],
    ]
    return table(
        spark, zip(*columns), "price double, brand string, n bigint, ts timestamp_ntz"
    )


def get_column_descriptions(df, **options):
    return dict(
        collect_tuples(
            profile.summarize(df, **options).select("column_name", "description")
        )
    )


def test_report_describes_each_column_type_in_schema_order(eight_rows):
    assert profile.format_summary_report(eight_rows).splitlines() == [
        "8 rows, 4 columns",
        "column | nulls | uniques |           type | description",
        " price |     2 |       5 |         double | [min=0.2, q50%=3.0, max=10.0]",
        " brand |     2 |       2 |         string | a (62%), b (12%)",
        "     n |     0 |       2 |         bigint | 1 (75%), 200 (25%)",
        "    ts |     0 |       8 |  timestamp_ntz | [2024-01-01 00:00:00 to 2024-01-08 00:00:00]",
    ]


def test_descriptions_are_shortened_to_fit_report_width(eight_rows):
    expected = {
        "price": "q50%=3.0",
        "brand": "a (62%), b (12%)",
        "n": "1 (75%)",
        "ts": "",
    }
    assert get_column_descriptions(eight_rows, width=60) == expected
    assert get_column_descriptions(eight_rows, width=59)["brand"] == "a (62%)"
    assert set(get_column_descriptions(eight_rows, width=20).values()) == {""}


def test_summary_supports_arbitrary_column_names_and_scalar_types(spark):
    schema = "`a.b` float, `it``s` boolean, day date, t timestamp_ntz, d decimal(4,2), "
    schema += "huge double, bare double, never timestamp"
    row = (
        0.5,
        True,
        date(2024, 1, 2),
        datetime(2024, 1, 2, 3, 4, 5, 600),
        Decimal("1.50"),
        1e23,
    )
    assert get_column_descriptions(table(spark, [(*row, None, None)], schema)) == {
        "a.b": "[min=0.5, q50%=0.5, max=0.5]",
        "it`s": "True (100%)",
        "day": "[2024-01-02 to 2024-01-02]",
        "t": "[2024-01-02 03:04:05.000600 to 2024-01-02 03:04:05.000600]",
        "d": "1.50 (100%)",
        "huge": "q50%=99999999999999991611392.0",
        "bare": "[min=nan, q50%=nan, max=nan]",
        "never": "[NaT to NaT]",
    }


def test_summary_requires_a_flat_dataframe(spark):
    with pytest.raises(TypeError, match="DataFrame"):
        profile.summarize([{"a": 1}])
    with pytest.raises(ValueError, match="flat"):
        profile.summarize(table(spark, [], "tags array<string>"))


def test_categorical_metadata_is_persisted_without_changing_values(spark, tmp_path):
    rows = list(zip("aaabbbcc", "aabbccdd", [None] * 8, [1] * 8))
    df = table(spark, rows, "`th.ree` string, four string, no string, n int")
    stored = write_table(
        compaction.mark_categorical_columns(df), str(tmp_path / "marked")
    )
    assert compaction.get_categorical_columns(stored) == ["th.ree", "no"]
    assert_rows_equal(stored, rows)


def test_integers_are_losslessly_downcast_to_narrowest_type(spark, tmp_path):
    expected = {
        (0, 127): ("uint8", "tinyint"),
        (0, 255): ("uint8", "smallint"),
        (-1, 127): ("int8", "tinyint"),
        (-1, 128): ("int16", "smallint"),
        (0, 65535): ("uint16", "int"),
        (0, 2**32): ("uint64", "bigint"),
        (-(2**63), 2**63 - 1): ("int64", "bigint"),
        (None, None): (None, "bigint"),
    }
    rows = list(zip(*expected))
    df = table(spark, rows, ", ".join(f"c{n} bigint" for n in range(len(expected))))
    assert {
        row[1:3]: row[3:] for row in collect_tuples(compaction.integer_report(df))
    } == expected

    stored = write_table(
        compaction.downcast_integer_columns(df), str(tmp_path / "narrow")
    )
    assert [dtype for _, dtype in stored.dtypes] == [
        dtype for _, dtype in expected.values()
    ]
    assert_rows_equal(stored, rows)


def test_estimated_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(data_dir, profiling_sql.PROFILE_COUNTS).to_pylist()
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(profiling.approx_profile_counts(spark, data_dir))
    }
    assert actual.keys() == {row["column_name"] for row in exact}
    for row in exact:
        n_rows, n_nulls, estimate = actual[row["column_name"]]
        assert (n_rows, n_nulls) == (row["n_rows"], row["n_nulls"])
        assert estimate == pytest.approx(row["n_uniques"], rel=0.05)


def test_approximate_medians_are_observed_values_within_rank_tolerance(spark, data_dir):
    hits = read_rows(data_dir, "product_hits")
    actual = collect_tuples(profiling.approx_profile_floats(spark, data_dir))
    assert len(actual) == 8
    for name, n_values, minimum, median, maximum in actual:
        values = [
            hit[name]
            for hit in hits
            if hit[name] is not None and not math.isnan(hit[name])
        ]
        assert (n_values, minimum, maximum) == (
            len(values),
            min(values or [None]),
            max(values or [None]),
        )
        assert median in (values or [None])
        counts_by_side = Counter(value < median for value in values if value != median)
        assert max(counts_by_side.values(), default=0) <= 0.501 * n_values + 1


def test_approx_top_values_includes_all_frequent_values_and_excludes_rare_values(
    spark, data_dir
):
    hits = read_rows(data_dir, "product_hits")
    counts = Counter(
        (name, hit[name]) for hit in hits for name in profiling.FREQUENT_VALUE_COLUMNS
    )
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(profiling.approx_top_values(spark, data_dir))
    }
    frequent_values = {
        key for key, n in counts.items() if key[1] is not None and n >= 0.01 * len(hits)
    }
    assert frequent_values <= actual.keys()
    for key, estimate in actual.items():
        assert key[1] is not None and counts[key] >= 0.005 * len(hits)
        assert estimate == pytest.approx(counts[key], abs=0.001 * len(hits))


def test_weekly_offer_estimates_are_within_ten_percent(spark, data_dir):
    reference_sql = """
    WITH hits AS (
        SELECT seller_name, date_trunc('week', crawled_at)::DATE AS week, object_id
        FROM product_hits WHERE seller_name IS NOT NULL AND object_id IS NOT NULL
    )
    SELECT seller_name, week, count(*) AS n_rows, count(DISTINCT object_id) AS in_week, (
        SELECT count(DISTINCT object_id) FROM hits earlier
        WHERE earlier.seller_name = hits.seller_name AND earlier.week <= hits.week
    ) AS so_far
    FROM hits GROUP BY seller_name, week
    """
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(profiling.approx_seller_products(spark, data_dir))
    }
    assert actual == {
        (row["seller_name"], row["week"]): (
            row["n_rows"],
            pytest.approx(row["in_week"], rel=0.1),
            pytest.approx(row["so_far"], rel=0.1),
        )
        for row in run_sql(data_dir, reference_sql).to_pylist()
    }


def test_summary_uses_small_input_partitions_regardless_of_session_config(
    spark, folder, monkeypatch
):
    hash_bytes = concat(
        *[unhex(sha2(concat("id", lit(f"-{n}")), 512)) for n in range(8)]
    )
    spark.range(36_000, numPartitions=1).select(
        hash_bytes.alias("noise")
    ).write.parquet(f"{folder}/t")
    partition_counts = []
    original_value_counts = profile.value_counts

    def spy_value_counts(df, columns):
        partition_counts.append(df.select("*").rdd.getNumPartitions())
        return original_value_counts(df, columns)

    monkeypatch.setattr(profile, "value_counts", spy_value_counts)
    single_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_options(spark, single_partition_conf):
        summary = profile.summarize(spark.read.parquet(f"{folder}/t"))
        assert {
            option: spark.conf.get(option) for option in single_partition_conf
        } == single_partition_conf
    assert partition_counts == [2] and summary.first().n_uniques == 36_000
