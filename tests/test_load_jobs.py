"""Tests for persisting, reusing and resuming catalog loads."""

import os
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import arrow_udf, col, raise_error, when

from offermill.jobs import load
from offermill.jobs.chunked_load import ChunkedLoad
from offermill.operators.catalog import InvalidCatalogError, build_catalog_from_files
from offermill.operators.compaction import get_categorical_columns, storage_report
from offermill.operators.records import conform_to_schema
from offermill.schemas import CATALOG, CATALOG_CHUNKS, STRING
from tests.helpers import (
    assert_rows_equal,
    count_jobs,
    get_file_mtimes,
    make_hits_file,
    make_page_files_df,
    get_physical_plan,
    shuffled_columns,
    table,
    collect_tuples,
)


def offer(object_id, price):
    return {"objectID": object_id, "price": price, "seller_name": "Acme"}


FILES = {
    "a.json": make_hits_file(offer("1", 1), offer("2", 2), offer(None, 3)),
    "b.json": "[]",
    "c.json": "",
    "d.json": make_hits_file(),
    "e.json": make_hits_file(offer("2", 4), offer("3", 5), offer("3", 6)),
}
EXPECTED_PRICES = [("1", 1.0), ("2", 2.0), (None, 3.0), ("3", 5.0)]
EXPECTED_REJECTS = [("b.json", "no_payload", "[]"), ("c.json", "no_payload", "")]


def select_prices(catalog_df):
    return catalog_df.select("object_id", "price")


def save_files(folder, files):
    Path(folder, "data").mkdir(exist_ok=True)
    for name, text in files.items():
        Path(folder, "data", name).write_text(text)


def simulate_uncommitted_write(part_folder):
    """Delete the latest part's ``_SUCCESS`` marker to simulate a crash just before commit."""
    Path(
        part_folder.finished()[part_folder.last_number()].removeprefix("file:"),
        "_SUCCESS",
    ).unlink()


@pytest.fixture
def chunk_writes(monkeypatch):
    """Capture the DataFrames written by chunked loads, one per write job."""
    written_dfs = []
    original_write = ChunkedLoad._write

    def spy_write(job, df):
        written_dfs.append(df)
        original_write(job, df)

    monkeypatch.setattr(ChunkedLoad, "_write", spy_write)
    return written_dfs


def test_reuses_stored_catalog_unless_rebuild_is_forced(spark, folder):
    save_files(folder, FILES)
    catalog_df = load.load_folder(spark, folder)
    assert_rows_equal(select_prices(catalog_df), EXPECTED_PRICES)
    assert_rows_equal(
        load.CatalogStore(spark, folder).rejected_pages.read_last(), EXPECTED_REJECTS
    )

    save_files(folder, {"f.json": make_hits_file(offer("4", 7))})
    reused_df = load.load_folder(spark, folder)
    assert_rows_equal(select_prices(reused_df), EXPECTED_PRICES)
    assert "seller_name" in get_categorical_columns(reused_df)
    assert "object_id" not in get_categorical_columns(reused_df)
    assert_rows_equal(
        select_prices(load.load_folder(spark, folder, rebuild=True)),
        [*EXPECTED_PRICES, ("4", 7.0)],
    )


def test_ignores_uncommitted_catalog_version(spark, folder):
    store = load.CatalogStore(spark, folder)
    store.publish(table(spark, [{"object_id": "partial"}], CATALOG))
    simulate_uncommitted_write(store.versions)
    save_files(folder, FILES)
    assert_rows_equal(select_prices(load.load_folder(spark, folder)), EXPECTED_PRICES)


@pytest.mark.parametrize("repeated", ["a", None])
def test_publish_rejects_duplicate_ids(spark, folder, repeated):
    store = load.CatalogStore(spark, folder)
    with pytest.raises(InvalidCatalogError, match="repeat"):
        store.publish(table(spark, [{"object_id": repeated}] * 2, CATALOG))
    assert not store.has_catalog()


def test_quarantines_rejected_files_with_raw_text(spark, folder):
    classified_df = load.quarantine_files(make_page_files_df(spark, FILES), folder)
    assert_rows_equal(
        classified_df.select("file_name", "n_hits"), zip(FILES, [3, None, None, 0, 3])
    )
    assert_rows_equal(
        load.CatalogStore(spark, folder).rejected_pages.read_last(), EXPECTED_REJECTS
    )


def test_merge_batches_unions_by_name_and_preserves_nulls(spark, folder):
    base_schema = "chunk_no long, row_id long, object_id string"
    first_df = table(spark, [(0, 9, "a")], base_schema)
    second_df = table(
        spark, [(5, 1, 1, "a"), (6, 1, 2, "b")], f"price int, {base_schema}"
    )
    assert_rows_equal(
        select_prices(load.merge_batches([second_df, first_df], folder)),
        [("a", None), ("b", 6.0)],
    )


def test_upsert_is_atomic_and_idempotent_and_quarantines_null_ids(spark, folder):
    store = load.CatalogStore(spark, folder)
    initial_rows = [("a", 1.0), ("b", 2.0)]
    store.publish(
        conform_to_schema(
            table(spark, initial_rows, "object_id string, price double"), CATALOG
        )
    )
    incoming_df = table(
        spark, enumerate(["b", "c", None]), "row_id long, object_id string"
    )
    chunks_df = conform_to_schema(incoming_df, CATALOG_CHUNKS)

    def run_upsert():
        return dict(
            collect_tuples(
                load.upsert_load(chunks_df, folder).select("object_id", "merge_action")
            )
        )

    run_upsert()
    simulate_uncommitted_write(store.versions)
    assert_rows_equal(select_prices(store.read()), initial_rows)
    assert run_upsert() == {"a": "kept", "b": "updated", "c": "inserted"}
    assert run_upsert() == {"a": "kept", "b": "unchanged", "c": "unchanged"}
    assert_rows_equal(
        select_prices(store.read()), [("a", 1.0), ("b", None), ("c", None)]
    )
    assert_rows_equal(store.rejected_rows.read_last().select("row_id"), [(2,)])


def test_resumed_load_does_not_read_or_rewrite_committed_chunks(spark, folder):
    files_df = make_page_files_df(spark, FILES).repartition(2)
    job = ChunkedLoad(spark, folder, files_per_chunk=2)
    assert job.run(files_df, max_chunks=2) == [0, 1]
    with pytest.raises(RuntimeError, match="unfinished"):
        job.publish()

    committed_mtimes = get_file_mtimes(folder)
    guarded_text = when(files_df.file_name == "e.json", files_df.file_text).otherwise(
        raise_error("read")
    )
    assert job.run(files_df.withColumn("file_text", guarded_text)) == [2]
    assert not job.run(files_df)
    assert committed_mtimes.items() < get_file_mtimes(folder).items()

    expected = [(0, "1"), (0, "2"), (0, None), (2, "2"), (2, "3")]
    assert_rows_equal(job.chunks().select("chunk_no", "object_id"), expected)
    assert_rows_equal(job.publish(), collect_tuples(build_catalog_from_files(files_df)))
    assert_rows_equal(job.store.rejected_pages.read_last(), EXPECTED_REJECTS)


def test_retries_partial_chunk_and_keeps_chunk_assignments_when_files_arrive_late(
    spark, folder
):
    job = ChunkedLoad(spark, folder, files_per_chunk=3)
    job.run(make_page_files_df(spark, FILES), max_chunks=1)
    # A task writes its file under _temporary and moves it into place only once it is complete.
    (part_file,) = Path(job.chunks_path).glob("*/*.parquet")
    (part_file.parent / "_temporary").mkdir()
    os.truncate(part_file.rename(part_file.parent / "_temporary" / part_file.name), 100)

    assert job.run(
        make_page_files_df(spark, FILES | {"0.json": make_hits_file(offer("3", 9))})
    ) == [0, 1, 2]
    assert_rows_equal(
        job.chunks().groupBy("chunk_no").count(), [(0, 3), (1, 2), (2, 1)]
    )
    assert_rows_equal(select_prices(job.publish()), [*EXPECTED_PRICES[:3], ("3", 9.0)])


def test_chunk_failure_is_isolated_and_raw_text_is_not_shuffled(
    spark, folder, as_if_large, chunk_writes
):
    def inject_read_errors(*names):
        text = when(col("file_name").isin(*names), raise_error("unreadable"))
        return files_df.withColumn("file_text", text.otherwise(col("file_text")))

    make_page_files_df(spark, FILES).write.parquet(f"{folder}/files")
    files_df = spark.read.parquet(f"{folder}/files")
    with pytest.raises(PySparkException, match="unreadable"):
        ChunkedLoad(spark, folder, files_per_chunk=2).run(inject_read_errors("e.json"))

    job = ChunkedLoad(spark, folder, files_per_chunk=2)
    committed_mtimes = get_file_mtimes(folder)
    assert job.run(inject_read_errors(*list(FILES)[:4])) == [2]
    assert committed_mtimes.items() < get_file_mtimes(folder).items()
    assert_rows_equal(select_prices(job.publish()), EXPECTED_PRICES)
    shuffled_cols = set().union(*map(shuffled_columns, chunk_writes))
    assert "object_id" in shuffled_cols and not {"file_text", "payload"} & shuffled_cols


@pytest.mark.parametrize("from_table", [False, True])
def test_job_and_scan_counts_do_not_grow_with_chunk_count(
    spark, folder, chunk_writes, from_table
):
    files = {f"{n:02}.json": make_hits_file(offer(str(n % 7), n)) for n in range(30)}
    save_files(folder, files)
    make_page_files_df(spark, files).write.parquet(f"{folder}/table")

    def run_and_count_jobs(files_per_chunk):
        job = ChunkedLoad(spark, f"{folder}/{files_per_chunk}", files_per_chunk)
        source = (
            spark.read.parquet(f"{folder}/table") if from_table else f"{folder}/data"
        )
        n_jobs = count_jobs(
            spark, lambda: (job.run if from_table else job.run_folder)(source)
        )
        assert (
            len(list(Path(job.chunks_path).glob("*/*.parquet")))
            == 30 // files_per_chunk
        )
        assert job.chunks().count() == min(30, 7 * 30 // files_per_chunk)
        return n_jobs

    assert (
        run_and_count_jobs(10) == pytest.approx(run_and_count_jobs(1), abs=1)
        and len(chunk_writes) == 2
    )
    assert get_physical_plan(chunk_writes[1]).count("file_text:string>") == from_table
    assert ("object_id" in shuffled_columns(chunk_writes[1])) == from_table


def test_task_commits_chunk_even_if_job_fails(spark, folder, monkeypatch):
    def fail_after_other_chunks_commit(names):
        chunks_dir = Path(folder, "loads/0/chunks")
        deadline = time.monotonic() + 120
        while "e.json" in names.to_pylist():
            if (
                len(list(chunks_dir.glob("*/*.parquet"))) == 2
                or time.monotonic() > deadline
            ):
                raise OSError("late failure")
            time.sleep(0.05)
        return names

    def prepare(df):
        return df.withColumn(
            "file_name", arrow_udf(fail_after_other_chunks_commit, STRING)("file_name")
        )

    monkeypatch.setattr(ChunkedLoad, "_store_up_to_fault", lambda *_: None)
    save_files(folder, FILES)
    with pytest.raises(PySparkException, match="late failure"):
        ChunkedLoad(spark, folder, 2, prepare).run_folder(f"{folder}/data")
    assert ChunkedLoad(spark, folder, 2).unfinished() == [2]


def test_reprocesses_only_chunks_with_modified_or_deleted_files(spark, folder):
    save_files(
        folder,
        FILES | {"f.json": make_hits_file(offer("4", 7)), "g.json": make_hits_file({})},
    )
    job = ChunkedLoad(spark, folder, files_per_chunk=2)
    assert job.run_folder(f"{folder}/data") == [0, 1, 2, 3]

    save_files(folder, {"a.json": FILES["a.json"].replace('"price": 1', '"price": 9')})
    for name in ("f.json", "g.json"):
        Path(folder, "data", name).unlink()
    assert job.run_folder(
        f"{folder}/data", max_chunks=0
    ) == [] and job.unfinished() == [0, 2]
    catalog_df = load.load_folder(spark, folder, rebuild=True, files_per_chunk=2)
    assert_rows_equal(select_prices(catalog_df), [("1", 9.0), *EXPECTED_PRICES[1:]])


def test_deduplicates_chunk_writes_and_treats_empty_chunk_as_complete(spark, folder):
    job = ChunkedLoad(spark, folder, 2, prepare=lambda df: df.where("file_name < 'e'"))
    job.run(make_page_files_df(spark, FILES))
    for part_file in list(Path(job.chunks_path).glob("*/*.parquet")):
        shutil.copy(part_file, part_file.with_stem(f"{part_file.stem}-again"))
    assert_rows_equal(select_prices(job.publish()), EXPECTED_PRICES[:3])
    assert_rows_equal(job.store.rejected_pages.read_last(), EXPECTED_REJECTS)


def test_load_folder_resumes_reads_special_file_names_and_downcasts_integers(
    spark, folder
):
    special_name_files = {
        "_a-page-1.json": make_hits_file(offer("8", 8)),
        "z:[1]{*} %41.json": make_hits_file(offer("9", 9)),
    }
    save_files(folder, FILES | special_name_files)
    assert ChunkedLoad(spark, folder, 2).run_folder(f"{folder}/data", max_chunks=1) == [
        0
    ]
    # Preserve size and mtime so the change is visible only if the committed chunk is re-read.
    original_stat = Path(folder, "data", "a.json").stat()
    save_files(folder, {"a.json": "?" * original_stat.st_size})
    os.utime(
        Path(folder, "data", "a.json"),
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )

    catalog_df = load.load_folder(spark, folder, narrow=True, files_per_chunk=2)
    assert_rows_equal(
        select_prices(catalog_df), [*EXPECTED_PRICES, ("8", 8.0), ("9", 9.0)]
    )
    assert dict(catalog_df.dtypes)["n_thumbnails"] == "tinyint"


def test_load_resumes_after_prepare_failure_and_compacts_catalog(spark, folder):
    def load_with_failing_files(*names):
        text = when(col("file_name").isin(*names), raise_error("refused"))
        text = text.otherwise(col("file_text"))
        options = {"narrow": True, "files_per_chunk": 2}
        return load.load_folder(
            spark,
            folder,
            prepare=lambda df: df.withColumn("file_text", text),
            **options,
        )

    # Deduplication drops the second hit for offer 3, so its model_id must not widen the column type.
    hits = [{"objectID": "3", "model_id": -129}, {"objectID": "3", "model_id": 2**40}]
    save_files(folder, FILES | {"e.json": make_hits_file(*hits)})
    with pytest.raises(PySparkException, match="refused"):
        load_with_failing_files("e.json")
    report = {
        row[0]: row[1:]
        for row in collect_tuples(
            storage_report(load_with_failing_files(*list(FILES)[:4]))
        )
    }
    assert report.keys() == set(CATALOG.names)
    assert report["object_id"] == (0, 4, 1, 3, None, None, "string", False)
    assert report["model_id"] == (1, 4, 3, 1, -129, -129, "smallint", False)
    assert report["article_id"] == (2, 4, 4, 0, None, None, "bigint", False)
    assert report["seller_name"] == (10, 4, 1, 1, None, None, "string", True)
