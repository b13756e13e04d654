"""Chunked catalog load that resumes from its completed chunks after a restart."""

import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    concat_ws,
    count_if,
    floor,
    isnotnull,
    isnull,
    max_by,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from offermill.jobs.catalog_store import CatalogStore
from offermill.operators import catalog
from offermill.operators.dedup import deduplicate_within_partitions
from offermill.operators.hits import deduplicate_hits
from offermill.operators.joins import can_broadcast, join_lookup
from offermill.operators.ordering import with_global_row_number
from offermill.operators.payloads import extract_file_payloads
from offermill.operators.records import conform_to_schema
from offermill.schemas import CATALOG, INT, LONG, REJECTED_PAGES, make_struct
from offermill.sources.filesystem import ensure_folder
from offermill.sources.page_files import (
    FILE_LISTING_SCHEMA,
    is_arrow_readable,
    list_page_files,
    with_file_text,
)
from offermill.sources.parts import PartFolder
from offermill.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
    scratch_scope,
)
from offermill.sources.tables import create_small_table

FILES_PER_CHUNK = 1000

# Above this number of chunks, tasks process multiple chunks.
MAX_TASKS = 100_000

# Maximum number of file name ranges pushed down to a table scan.
MAX_NAME_RANGES = 64

# Each task writes a single file and commits it directly, even if the job later fails.
_TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
    "maxRecordsPerFile": 0,
}

_PLAN_SCHEMA = make_struct(FILE_LISTING_SCHEMA, chunk_no=LONG)
_VERSION_SCHEMA = make_struct(chunk_no=LONG, stamp=LONG)
_TASK_SCHEMA = make_struct(_VERSION_SCHEMA, task=INT)
_ROW_SCHEMA = make_struct(
    _VERSION_SCHEMA, REJECTED_PAGES, make_struct(hit_pos=INT), CATALOG
)

# Estimated in-memory size of a lookup table row, excluding any file name.
_ROW_BYTES = 80

# Maps chunks and their planned files to parsed rows, keeping each chunk in a single partition.
type _Parser = Callable[[Sequence[Row], DataFrame], DataFrame]


class ChunkedLoad:
    """Resumable load that builds a folder's next catalog version in chunks.

    Files are assigned to chunks once, in name order, and the plan is persisted. Files that arrive
    later go into new chunks, so existing assignments are stable. Each chunk is written with a
    ``stamp``, a hash of its files' names, sizes and modification times, and is reprocessed if any
    of those files is modified or deleted.

    A single Spark job writes all pending chunks, and each task commits its own output. If the job
    fails, the chunks before the failing one are still written, using a logarithmic number of jobs.
    ``prepare`` may transform or filter the files before parsing, and must preserve their columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files_per_chunk: int = FILES_PER_CHUNK,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.files_per_chunk = files_per_chunk
        self.prepare = prepare
        self.store = CatalogStore(spark, folder)
        work_dir = f"{folder}/loads/{self.store.versions.last_number() + 1}"
        self.plan = PartFolder(spark, f"{work_dir}/plan", _PLAN_SCHEMA)
        self.chunks_path = f"{work_dir}/chunks"

    @scratch_scope()
    def run_folder(self, folder: str, max_chunks: int | None = None) -> list[int]:
        """Process a folder's pending chunks, up to ``max_chunks``, and return their numbers.

        Each task reads, parses and writes its chunk's files without a shuffle, so even a driver
        failure loses only the chunks in progress.
        """

        def parse_chunks(chunks: Sequence[Row], planned_files: DataFrame) -> DataFrame:
            rows = self._parsed(
                with_file_text(_repartition_by_task(planned_files, chunks), folder),
                _TASK_SCHEMA.names,
            )
            return (
                rows
                if is_arrow_readable(self.spark, folder)
                else _repartition_by_task(rows, chunks)
            )

        return self._run(list_page_files(self.spark, folder), parse_chunks, max_chunks)

    @scratch_scope()
    def run(self, files: DataFrame, max_chunks: int | None = None) -> list[int]:
        """Like :meth:`run_folder`, but for a table of files whose contents are assumed immutable.

        The table is scanned once, filtered to the chunks' file name ranges, and only parsed rows
        are shuffled. No chunk is committed until that scan finishes, so run long loads in
        increments of ``max_chunks``.
        """

        def parse_chunks(chunks: Sequence[Row], planned_files: DataFrame) -> DataFrame:
            assignments = planned_files.select("file_name", *_TASK_SCHEMA.names)
            files_in_range = files.where(_file_name_range_filter(chunks))
            if can_broadcast(sum(chunk.n_bytes for chunk in chunks)):
                rows = self._parsed(
                    files_in_range.join(broadcast(assignments), "file_name"),
                    _TASK_SCHEMA.names,
                )
            else:
                rows = self._parsed(files_in_range, []).join(assignments, "file_name")
            return _repartition_by_task(rows, chunks)

        return self._run(
            conform_to_schema(files.select("file_name"), FILE_LISTING_SCHEMA),
            parse_chunks,
            max_chunks,
        )

    def unfinished(self) -> list[int]:
        """Return the numbers of planned chunks that are not yet written or whose files changed."""
        return [chunk.chunk_no for chunk in self._pending()]

    def chunks(self) -> DataFrame:
        """Return the stored hits with their ``chunk_no``, source location and catalog columns."""
        return catalog.select_hits(
            self._current_rows(materialize_with_stats(self._progress()))
        )

    @scratch_scope()
    def publish(self, narrow: bool = False) -> DataFrame:
        """Merge the stored chunks into the folder's catalog, and return it."""
        progress = materialize_with_stats(
            self._progress(), n_unfinished=count_if(isnull("copy"))
        )
        if progress.totals["n_unfinished"]:
            raise RuntimeError(
                "the load has unfinished chunks; run it to the end first"
            )
        rows = self._current_rows(progress)
        self.store.rejected_pages.write(catalog.select_rejected_pages(rows))
        offers = deduplicate_hits(catalog.select_hits(rows), catalog.FILE_ORDER).select(
            *CATALOG.names
        )
        return self.store.publish(materialize(offers), narrow)

    def _run(
        self, listing: DataFrame, parse_chunks: _Parser, max_chunks: int | None
    ) -> list[int]:
        self._update_plan(listing)
        chunks = self._pending()[:max_chunks]
        try:
            self._store(chunks, parse_chunks)
        except (PySparkException, Py4JJavaError):
            self._store_up_to_fault(chunks, parse_chunks)
            raise
        return [chunk.chunk_no for chunk in chunks]

    def _store_up_to_fault(
        self, candidates: Sequence[Row], parse_chunks: _Parser
    ) -> None:
        """Bisect to write the chunks before the failing one, since a failed task aborts its job."""
        while (
            len(candidates) > 1
            and len(candidates := sorted({*candidates} & {*self._pending()})) > 1
        ):
            midpoint = math.ceil(len(candidates) / 2)
            try:
                self._store(candidates[:midpoint], parse_chunks)
                candidates = candidates[midpoint:]
            except (PySparkException, Py4JJavaError):
                candidates = candidates[:midpoint]

    def _store(self, chunks: Sequence[Row], parse_chunks: _Parser) -> None:
        if not chunks:
            return
        task_rows = [
            (chunk.chunk_no, chunk.stamp, task) for task, chunk in enumerate(chunks)
        ]
        tasks = create_small_table(self.spark, task_rows, _TASK_SCHEMA)
        n_bytes = _ROW_BYTES * len(chunks)
        rows = parse_chunks(
            chunks, join_lookup(self._planned(), tasks, "chunk_no", n_bytes, "inner")
        )
        dedup_keys = [
            "chunk_no",
            "object_id",
            catalog.hitless_page_key(catalog.FILE_ORDER),
        ]
        self._write(deduplicate_within_partitions(rows, dedup_keys, catalog.FILE_ORDER))
        if self.prepare:
            # Write completion markers, since a chunk whose files were all filtered out has no rows.
            self._write(tasks.coalesce(1))

    def _write(self, rows: DataFrame) -> None:
        writer = conform_to_schema(rows, _ROW_SCHEMA).write.options(
            **_TASK_COMMIT_OPTIONS
        )
        writer.parquet(f"{self.chunks_path}/{uuid.uuid4().hex}")

    def _parsed(self, files: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        pages = extract_file_payloads(self.prepare(files) if self.prepare else files)
        return catalog.parse_pages(pages, [*passthrough_cols, "file_name"], "file_text")

    def _update_plan(self, listing: DataFrame) -> None:
        """Write a new plan if files were added, deleted or modified, keeping chunk assignments."""
        current, previous = col("now"), col("before")
        listed_files = listing.select(
            "file_name", struct(*FILE_LISTING_SCHEMA.names).alias("now")
        )
        planned_files = self._planned().withColumn(
            "before", struct(*FILE_LISTING_SCHEMA.names)
        )
        file_diff = materialize_with_stats(
            listed_files.join(planned_files, "file_name", "full").select(
                "now", "before", "chunk_no"
            ),
            n_new=count_if(previous.isNull()),
            n_changed=count_if(~current.eqNullSafe(previous)),
            n_chunks=zeroifnull(F.max("chunk_no") + 1),
        )
        plan = file_diff.df.dropna().select("now.*", "chunk_no")
        if file_diff.totals["n_new"]:
            new_files = with_global_row_number(
                file_diff.df.where(previous.isNull()).select("now.*"),
                ["file_name"],
                "n",
            )
            chunk_no = file_diff.totals["n_chunks"] + floor(
                col("n") / self.files_per_chunk
            )
            plan = plan.union(new_files.select(*FILE_LISTING_SCHEMA.names, chunk_no))
        if file_diff.totals["n_changed"]:
            self.plan.write(plan)

    def _planned(self) -> DataFrame:
        return self.plan.read(after=self.plan.last_number() - 1)

    def _pending(self) -> list[Row]:
        """Return one row per pending chunk, ordered by chunk number."""
        return sorted(self._progress().where(isnull("copy")).collect())

    def _progress(self) -> DataFrame:
        """Return each planned chunk's stamp, file name range and selected stored ``copy``, if any.

        A task may commit after its job is aborted, so a chunk can be written more than once.
        """
        files_by_chunk = self._planned().groupBy("chunk_no")
        chunks = files_by_chunk.agg(
            bit_xor(xxhash64(*FILE_LISTING_SCHEMA.names)).alias("stamp"),
            F.min("file_name").alias("first_name"),
            F.max("file_name").alias("last_name"),
            F.sum(_ROW_BYTES + octet_length("file_name")).alias("n_bytes"),
        )
        preferred_copy = max_by("copy", struct(isnotnull("file_name"), "copy")).alias(
            "copy"
        )
        stored_chunks = (
            self._stored_rows().groupBy(*_VERSION_SCHEMA.names).agg(preferred_copy)
        )
        return chunks.join(stored_chunks, _VERSION_SCHEMA.names, "left")

    def _stored_rows(self) -> DataFrame:
        reader = self.spark.read.schema(_ROW_SCHEMA).option("recursiveFileLookup", True)
        rows = reader.parquet(ensure_folder(self.spark, self.chunks_path))
        return rows.withColumn(
            "copy", concat_ws(":", "chunk_no", "_metadata.file_name")
        )

    def _current_rows(self, progress: MaterializedTable) -> DataFrame:
        copies = progress.df.select("copy")
        rows = join_lookup(
            self._stored_rows(), copies, "copy", progress.n_bytes, "semi"
        )
        return rows.drop("stamp", "copy")


def _repartition_by_task(df: DataFrame, chunks: Sequence[Row]) -> DataFrame:
    return df.repartitionById(min(len(chunks), MAX_TASKS), "task")


def _file_name_range_filter(chunks: Sequence[Row]) -> Column:
    """Build a pushdown predicate with one file name range per run of consecutive chunks.

    Adjacent runs are merged as needed to stay within ``MAX_NAME_RANGES``.
    """
    consecutive_chunks = groupby(
        enumerate(chunks), lambda item: item[1].chunk_no - item[0]
    )
    runs = [
        [name for _, c in run for name in (c.first_name, c.last_name)]
        for _, run in consecutive_chunks
    ]
    groups = batched(runs, math.ceil(len(runs) / MAX_NAME_RANGES))
    ranges = [(min(map(min, group)), max(map(max, group))) for group in groups]
    return reduce(or_, [col("file_name").between(*bounds) for bounds in ranges])
