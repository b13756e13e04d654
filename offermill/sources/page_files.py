"""Read and write folders of UTF-8 files, one per page, as ``(file_name, file_text)`` tables.

Spark's file sources keep the full listing on the driver, skip empty files and names starting with
'_' or '.', and fail on names containing a colon. This module instead streams the listing into a
DataFrame, and each task opens the files referenced by its rows. Every file in the folder is treated
as a page regardless of its name; subfolders are not.
"""

import math
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from hashlib import sha256
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from offermill.schemas import BINARY, LONG, PAGE_FILES, STRING, make_struct
from offermill.session import limit_arrow_batch_size
from offermill.sources.filesystem import (
    copy,
    exists,
    files_in,
    escape_glob,
    ensure_folder,
    qualify_path,
)
from offermill.sources.scratch import materialize_with_stats, create_scratch_folder
from offermill.sources.tables import create_small_table

PAGES_SUBFOLDER = "data"
FILES_PER_TASK = 1000

# Paths are relative to the folder and stored as bytes because file names may not be valid UTF-8.
_DIR_ENTRY_SCHEMA = make_struct(path=BINARY, n_bytes=LONG, modified_ns=LONG)
FILE_LISTING_SCHEMA = make_struct(make_struct(file_name=STRING), _DIR_ENTRY_SCHEMA)

_NAMES_PER_BATCH = 20_000
_BYTES_PER_BATCH = 4 * 1024 * 1024

# Subfolder reserved for the writer. A page with an invalid file name is stored in 'renamed' under
# the hash of that name, and the file with the same hash in 'names' holds the original name.
_INTERNAL_FOLDER = ".offermill"
_INVALID_NAME_PATTERN = re.compile(rb"(?s)\A(?:\.{0,2}|\.offermill|.{256,})\Z|[/\x00]")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as a single row."""
    listing = materialize_with_stats(list_page_files(spark, folder))
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(listing.n_rows / FILES_PER_TASK),
    )
    return with_file_text(listing.df.repartition(n_tasks), folder).select(
        PAGE_FILES.names
    )


def list_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files as ``FILE_LISTING_SCHEMA`` rows without opening them.

    Materialize the result before reusing it. Invalid UTF-8 bytes are escaped in ``file_name``.
    """
    listing = _list_entries(spark, folder)
    if not exists(spark, f"{folder}/{_INTERNAL_FOLDER}/renamed"):
        return listing

    def build_path(subfolder: str) -> Column:
        return concat(lit(f"{_INTERNAL_FOLDER}/{subfolder}/"), "file_name").cast(BINARY)

    name_files = _list_entries(
        spark, f"{folder}/{_INTERNAL_FOLDER}/renamed"
    ).withColumn("path", build_path("names"))
    renamed_files = with_file_text(name_files, folder).withColumn(
        "path", build_path("renamed")
    )
    return listing.union(
        renamed_files.select(coalesce("file_text", lit("")), *_DIR_ENTRY_SCHEMA.names)
    )


def with_file_text(listing: DataFrame, folder: str) -> DataFrame:
    """Add ``file_text`` to a batch or streaming file listing; null if the file no longer exists.

    Each task reads the files in its partition in batches of a few megabytes.
    """
    if not is_arrow_readable(listing.sparkSession, folder):
        return _join_scanned_text(listing, folder)
    uri = _arrow_uri(qualify_path(listing.sparkSession, folder))

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        open_file = _make_file_opener(uri)
        contents = []
        n_bytes = 0
        for path in (path for paths in batches for path in paths.to_pylist()):
            if n_bytes >= _BYTES_PER_BATCH:
                yield pa.array(contents, pa.binary())
                contents, n_bytes = [], 0
            content = None
            with suppress(FileNotFoundError), open_file(path) as stream:
                n_bytes += len(content := stream.read())
            contents.append(content)
        if contents:
            yield pa.array(contents, pa.binary())

    return listing.withColumn(
        "file_text", arrow_udf(read_files, BINARY)("path").cast(STRING)
    )


def is_arrow_readable(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can open the folder. If not, :func:`with_file_text` uses a join."""
    try:
        filesystem, path = fs.FileSystem.from_uri(
            _arrow_uri(qualify_path(spark, folder))
        )
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def write_page_files(files: DataFrame, folder: str) -> None:
    """Write each row as a file from the executors, skipping files that already exist.

    Each file is written to a temporary path and then renamed, so streaming readers never see a
    partial page and task retries are idempotent.
    """
    uri = _arrow_uri(qualify_path(files.sparkSession, folder))
    ensure_folder(files.sparkSession, f"{folder}/{_INTERNAL_FOLDER}/drafts")
    limit_arrow_batch_size(files.sparkSession)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        with _writer(uri) as write_file:
            for batch in batches:
                for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                    is_invalid_on_hdfs = b":" in name and uri.startswith("hdfs")
                    if not (is_invalid_on_hdfs or _INVALID_NAME_PATTERN.search(name)):
                        write_file(name.decode(), content.as_py())
                        continue
                    for subfolder, data in (
                        ("names", name),
                        ("renamed", content.as_py()),
                    ):
                        filesystem.create_dir(f"{root}/{_INTERNAL_FOLDER}/{subfolder}")
                        write_file(
                            f"{_INTERNAL_FOLDER}/{subfolder}/{sha256(name).hexdigest()}",
                            data,
                        )
                yield batch.select(["name"])

    contents = files.selectExpr(
        "binary(file_name) AS name", "binary(file_text) AS content"
    )
    contents.mapInArrow(write_batches, make_struct(name=BINARY)).write.format(
        "noop"
    ).mode("append").save()


def _list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List a mounted folder in one task, or stage a remote listing to Parquet in batches."""
    uri = _arrow_uri(qualify_path(spark, folder))
    if not uri.startswith("file:"):
        staging_dir = create_scratch_folder(spark)
        for batch in batched(files_in(spark, folder), _NAMES_PER_BATCH):
            rows = [(name, name.encode(), *metadata) for name, *metadata in batch]
            create_small_table(spark, rows, FILE_LISTING_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(staging_dir)
        return spark.read.schema(FILE_LISTING_SCHEMA).parquet(staging_dir)

    def scan_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batched(
            _scan_mounted_files(fs.FileSystem.from_uri(uri)[1]), _NAMES_PER_BATCH
        ):
            yield pa.record_batch([*map(list, zip(*batch))], FILE_LISTING_SCHEMA.names)

    return spark.range(1, numPartitions=1).mapInArrow(scan_folder, FILE_LISTING_SCHEMA)


def _scan_mounted_files(root: str) -> Iterator[tuple[str, bytes, int, int]]:
    with os.scandir(root.encode()) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_file():
                    name, status = (
                        entry.name.decode(errors="backslashreplace"),
                        entry.stat(),
                    )
                    yield name, entry.name, status.st_size, status.st_mtime_ns


def _make_file_opener(uri: str) -> Callable[[bytes], BinaryIO]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    if uri.startswith("file:"):
        return lambda path: open(f"{root}/".encode() + path, "rb")
    return lambda path: filesystem.open_input_stream(
        f"{root}/{path.decode()}", compression=None
    )


@contextmanager
def _writer(uri: str) -> Iterator[Callable[[str, bytes], None]]:
    """Yield a function that writes a temporary file and renames it, skipping existing paths."""
    filesystem, root = fs.FileSystem.from_uri(uri)

    def write_remote(path: str, content: bytes) -> None:
        if filesystem.get_file_info(f"{root}/{path}").type == fs.FileType.NotFound:
            temp_path = f"{root}/{_INTERNAL_FOLDER}/drafts/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            filesystem.move(temp_path, f"{root}/{path}")

    if not uri.startswith("file:"):
        yield write_remote
        return

    # Creating a file locks its parent folder, so each task uses its own to avoid lock contention.
    with tempfile.TemporaryDirectory(
        dir=f"{root}/{_INTERNAL_FOLDER}/drafts".encode()
    ) as temp_dir:

        def write_mounted(path: str, content: bytes) -> None:
            if not os.path.exists(destination := f"{root}/{path}".encode()):
                with open(temp_path := temp_dir + b"/page", "wb") as stream:
                    stream.write(content)
                os.replace(temp_path, destination)

        yield write_mounted


def _arrow_uri(path: str) -> str:
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", path
    ).groups()
    return f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(uri_path)}"


def _join_scanned_text(listing: DataFrame, folder: str) -> DataFrame:
    """Join the listing to a ``binaryFile`` scan, using renamed copies of files Spark would skip."""
    spark = listing.sparkSession
    staging_dir = create_scratch_folder(listing.sparkSession)
    for name, *_ in files_in(spark, folder):
        if name.startswith(("_", ".")) or name.endswith("._COPYING_"):
            copy(spark, f"{folder}/{name}", f"{staging_dir}/-{name}-")

    def read_contents(
        path: str, name_pattern: str = "(.*)", prefix: str = ""
    ) -> DataFrame:
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        join_key = concat(
            lit(prefix), regexp_extract(file_name, f"(?s){name_pattern}", 1)
        )
        files = spark.read.format("binaryFile").load(escape_glob(path))
        return files.select(join_key.cast(BINARY).alias("path"), "content")

    contents = read_contents(folder).union(read_contents(staging_dir, "-(.*)-"))
    for subfolder in (f"{_INTERNAL_FOLDER}/names/", f"{_INTERNAL_FOLDER}/renamed/"):
        if exists(spark, f"{folder}/{subfolder}"):
            contents = contents.union(
                read_contents(f"{folder}/{subfolder}", prefix=subfolder)
            )
    text = coalesce(col("content").cast(STRING), when(col("n_bytes") == 0, ""))
    return listing.join(contents, "path", "left").select(
        *listing.columns, text.alias("file_text")
    )
