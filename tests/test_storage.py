import os
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offermill.schemas import LONG, make_struct
from offermill.sources import key_index, page_files, scratch
from offermill.sources.filesystem import exists
from offermill.sources.page_files import read_page_files, write_page_files
from offermill.sources.parts import PartFolder, TieredParts
from tests.helpers import assert_rows_equal, get_file_mtimes, make_page_files_df, table


def test_part_writes_are_atomic_and_idempotent(spark, tmp_path):
    parts = PartFolder(spark, str(tmp_path), make_struct(id=LONG))
    assert parts.last_number() == -1 and parts.read().count() == 0

    assert parts.write(spark.range(2)) and parts.write(spark.range(10, 12))
    next(tmp_path.glob("part-*1-*/_SUCCESS")).unlink()
    assert_rows_equal(parts.read(), [(0,), (1,)])

    assert parts.write(spark.range(20, 21), 1) and not parts.write(
        spark.range(30, 31), 1
    )
    assert_rows_equal(parts.read(), [(0,), (1,), (20,)])
    assert_rows_equal(parts.read_last(), [(20,)])


def test_compaction_reduces_parts_read_without_rewriting_old_tiers(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def make_batch(part_number):
        return table(spark, [(part_number % 2, part_number)], schema)

    schema = make_struct(key=LONG, n=LONG)
    totals = TieredParts(spark, str(tmp_path / "totals"), schema, sum_by_key)
    for part_number in range(10):
        totals.write(make_batch(part_number), part_number)
    # Simulate a crash during compaction: the source parts are still read, and replay compacts them.
    next(tmp_path.glob("totals.tiers/1/*/_SUCCESS")).unlink()
    assert_rows_equal(totals.read(), [(0, 20), (1, 25)])
    assert not totals.write(make_batch(9), 9)

    mtimes_before = get_file_mtimes(tmp_path)
    while (part_number := totals.next_number()) < 32:
        totals.write(make_batch(part_number), part_number)
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert_rows_equal(totals.read(), [(0, 240), (1, 256)])
    active = {Path(uri).parent.name for uri in totals.read().inputFiles()}
    superseded = {Path(path).name for path in totals.superseded()}
    assert (len(active), len(superseded), active & superseded) == (5, 30, set())


def test_read_page_files_reads_all_files_and_preserves_names(spark, tmp_path):
    files = {"a+b%20c&d.json": "one\r\ntwo\n", "é x.json": "", "Copy": "é", "copy": "é"}
    files |= {
        "_a-page-1.json": "a",
        ".b-page-1.json": "b",
        "_empty": "",
        "a:b-page-1.json": "c",
    }
    files |= {
        "encoded~x%41-page-1.json": "d",
        ".x.crc": "e",
        "f._COPYING_": "f",
        "_SUCCESS": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / os.fsdecode(b"caf\xe9")).write_text("not UTF-8")
    (tmp_path / "sub-folder").mkdir()
    assert_rows_equal(
        read_page_files(spark, str(tmp_path)),
        [*files.items(), (r"caf\xe9", "not UTF-8")],
    )


@pytest.mark.parametrize("arrow_opens", [True, False])
def test_hidden_files_are_copied_only_when_arrow_cannot_open_them(
    spark, tmp_path, monkeypatch, arrow_opens
):
    monkeypatch.setattr(page_files, "_NAMES_PER_BATCH", 2)
    monkeypatch.setattr(page_files, "_BYTES_PER_BATCH", 2)
    hidden = {
        "_a+%41 é.json": "é\r\n",
        ".b.gz": "b",
        "_empty": "",
        "_c?#": "c",
        "d._COPYING_": "d",
    }
    files = {**hidden, "plain.json": "plain"}
    (pages_dir := tmp_path / "my 100% pages").mkdir()
    for name, text in files.items():
        (pages_dir / name).write_bytes(text.encode())
    write_page_files(
        make_page_files_df(spark, renamed := {"": "no name", "a/b": ""}), str(pages_dir)
    )
    files |= renamed
    if arrow_opens:
        monkeypatch.setattr(
            page_files, "copy", lambda *_: pytest.fail("a page was copied")
        )
        monkeypatch.setattr(
            page_files, "files_in", lambda *_: pytest.fail("the driver listed")
        )
    else:
        monkeypatch.setattr(page_files, "_arrow_uri", lambda path: f"other{path}")
    assert_rows_equal(read_page_files(spark, str(pages_dir)), files.items())

    listing_df = page_files.list_page_files(spark, str(pages_dir)).coalesce(1)
    contents_df = page_files.with_file_text(listing_df, str(pages_dir)).select(
        "file_name", "file_text", "n_bytes"
    )
    assert_rows_equal(
        contents_df, [(name, text, len(text.encode())) for name, text in files.items()]
    )


def test_file_deleted_after_listing_has_null_text(spark, tmp_path):
    for name in ("gone", "kept"):
        (tmp_path / name).write_text(name)
    files_df = read_page_files(spark, str(tmp_path))
    (tmp_path / "gone").unlink()
    assert_rows_equal(files_df, [("gone", None), ("kept", "kept")])


def test_arbitrary_file_names_round_trip_without_path_traversal(spark, tmp_path):
    valid_names = [
        "plain+%41.json",
        "_a",
        ".b",
        "d:e",
        "f.gz",
        "g._COPYING_",
        "encoded~%41",
        "[h]\n",
    ]
    files = {
        name: name
        for name in [*valid_names, "../c", "", "..", ".offermill", "\0", "é" * 128]
    }
    write_page_files(make_page_files_df(spark, files), str(tmp_path / "my pages"))
    write_page_files(
        make_page_files_df(spark, dict.fromkeys(files, "later")),
        str(tmp_path / "my pages"),
    )
    assert_rows_equal(read_page_files(spark, str(tmp_path / "my pages")), files.items())
    assert [path.name for path in tmp_path.iterdir()] == ["my pages"]
    assert all(
        (tmp_path / "my pages" / name).read_text() == name for name in valid_names
    )


def test_key_index_prunes_buckets_for_small_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 50)
    parts = PartFolder(
        spark, str(tmp_path / "rows"), make_struct(id=LONG, unindexed=LONG)
    )
    for start, stop in pairwise([*range(0, 501, 50), 1200]):
        parts.write(spark.range(start, stop, 1, 1).withColumn("unindexed", col("id")))
    # Nothing is indexed yet, which simulates a crash between writing a part and indexing it.
    index = key_index.KeyIndex(parts, make_struct(id=LONG))
    assert_rows_equal(index.read(), zip(range(1200)))
    assert len(index.read().inputFiles()) == 16 + 16

    batch_df = table(spark, zip([7, 900, 5000]), "id long")
    pruned_index_df = index.read(batch_df.agg(index.slots()).first()[0])
    assert_rows_equal(batch_df.join(pruned_index_df, "id", "anti"), [(5000,)])
    assert len(pruned_index_df.inputFiles()) <= 3 + 3


def test_materialize_with_stats_counts_rows_and_uncompressed_bytes(spark):
    df = table(spark, [("x" * 1000, 1), (None, 5)], "text string, n int")
    materialized = scratch.materialize_with_stats(df, most=F.max("n"))
    assert (materialized.n_rows, materialized.totals) == (2, {"most": 5})
    assert 1000 < materialized.n_bytes < 1200
    shared_dir = Path(scratch.shared_folder(spark).removeprefix("file:"))
    assert all(str(shared_dir) in uri for uri in materialized.df.inputFiles())


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    before = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        inside = scratch.create_scratch_folder(spark)
    after = scratch.create_scratch_folder(spark)
    assert [exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
