"""Helpers for building test data, comparing results, and inspecting query plans and files."""

import json
import math
import re
import uuid
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from offermill.schemas import PAGE_FILES
from offermill.sources.tables import create_small_table

BASE_TIME = datetime(2024, 6, 3, 12)


def table(spark, rows, schema):
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_table(spark, rows, schema)


def make_page_files_df(spark, files):
    return table(spark, files.items(), PAGE_FILES)


def make_page_file(results):
    """Return the contents of a saved page file that embeds the given results array."""
    return f"""['window.listing={{"rawResults":{results},"state":{{"page":0}}}};']"""


def make_hits_file(*hits):
    return make_page_file(json.dumps([{"hits": hits}]))


def fetch(fetch_id, sub_category, page, **overrides):
    """Build a successful listing page fetch record with one hit, then apply ``overrides``."""
    script = make_hits_file({"objectID": f'fetch "{fetch_id}"'})
    return {
        "fetch_id": fetch_id,
        "fetched_at": BASE_TIME,
        "final_url": sub_category,
        "status": 200,
        "html": f"<div id=fragment-listing><script>{script}</script></div>",
        "sub_category": sub_category,
        "page": page,
    } | overrides


def collect_tuples(df):
    return _arrow_to_tuples(df.toArrow())


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring order and float rounding."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, _arrow_to_tuples(expected))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df):
    """Return the names of the columns that are shuffled in the DataFrame's physical plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def count_jobs(spark, action):
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def get_file_mtimes(directory):
    """Map each file under ``directory`` to its modification time, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row):
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
