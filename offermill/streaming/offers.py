"""Streaming jobs that maintain offers, offer statistics and price predictions."""

import math
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offermill.functions.numbers import finite_or_null
from offermill.jobs.modelling import load_model
from offermill.ml.offer_models import with_price_label
from offermill.operators import catalog
from offermill.operators.hits import deduplicate_hits
from offermill.operators.payloads import extract_file_payloads
from offermill.operators.records import nans_to_null
from offermill.schemas import (
    CATALOG,
    DOUBLE,
    BOOLEAN,
    TIMESTAMP_NTZ,
    INT,
    LONG,
    PRODUCT_HITS,
    REJECTED_PAGES,
    STRING,
    make_struct,
)
from offermill.sources.filesystem import glob, ensure_folder
from offermill.sources.page_files import (
    FILE_LISTING_SCHEMA,
    list_page_files,
    with_file_text,
)
from offermill.sources.parts import TieredParts
from offermill.sources.scratch import materialize_with_stats, scratch_scope
from offermill.sources.tables import UNLIMITED_FILE_AGE
from offermill.streaming.base import StreamJob, UpsertTable

FILES_PER_BATCH = 1000

# Each task writing the arrival log ends with a partial batch, so give each task many batches.
_BATCHES_PER_WRITER = 100

# Limit the lane count: the driver plans every lane's batches, and lane startup costs about a batch.
MAX_WRITE_PARTITIONS = 16
_MIN_BATCHES_PER_PARTITION = 2


class CatalogIngest(StreamJob):
    """Incrementally build the catalog from a stream of page files.

    Each hit is stored with its source file and position. As in a batch load, deduplication keeps
    the first hit by file name regardless of arrival order, so the stream is stateless.

    A stream runs one micro-batch at a time, which is too little work to saturate a cluster. A
    backlog is therefore sharded across concurrent queries, called lanes: this job and further
    instances under its ``lanes`` folder. Each file belongs to exactly one lane; :meth:`result`
    and :meth:`rejects` read from all lanes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = make_struct(make_struct(file_name=STRING, hit_pos=INT), CATALOG)
        self.hits = UpsertTable(
            spark, f"{folder}/ingested_hits", schema, self._first_hits
        )
        self.rejected_pages = TieredParts(
            spark, f"{folder}/ingest_rejects", REJECTED_PAGES
        )

    @scratch_scope()
    def ingest(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        listing: DataFrame | None = None,
    ) -> StreamingQuery:
        """Ingest all new files in a folder, regardless of name, and return the first lane's query.

        New file names are appended to per-lane arrival logs, one log file per batch, and each lane
        streams its own log. Callers that know which files have arrived can pass a ``listing`` in
        the format of :func:`list_page_files` to avoid listing the whole folder.
        """
        if listing is None:
            file_names = list_page_files(self.spark, input_dir)
        else:
            file_names = listing.dropDuplicates(["file_name"])
        n_active_lanes = self._log_new(file_names, files_per_batch)
        lanes = self.lanes()
        cores = self.spark.sparkContext.defaultParallelism
        n_tasks = min(
            math.ceil(cores / (n_active_lanes or len(lanes))), files_per_batch
        )

        queries = []
        with ExitStack() as stack:
            for lane in lanes:
                files = with_file_text(lane._arrivals(n_tasks), input_dir)
                queries.append(lane.start(files, availableNow=True))
                stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()
        return queries[0]

    def lanes(self) -> list[Self]:
        """Return this job and any additional lanes created so far to process a backlog."""
        folders = glob(self.spark, f"{self.folder}/lanes/*")
        return [self, *(type(self)(self.spark, folder) for folder in folders)]

    def rejects(self) -> DataFrame:
        """Return the rejected files from all lanes, each with its rejection reason and text."""
        paths = [path for lane in self.lanes() for path in lane.rejected_pages.paths()]
        return self.rejected_pages.parts.read_paths(paths)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed_df = catalog.parse_pages(
            extract_file_payloads(stream), ["file_name"], "file_text"
        )
        return parsed_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        paths = [path for lane in self.lanes() for path in lane.hits.paths()]
        return self._first_hits(self.hits.parts.read_paths(paths)).select(
            *CATALOG.names
        )

    def _lane(self, lane_id: int) -> Self:
        return (
            type(self)(self.spark, f"{self.folder}/lanes/{lane_id}")
            if lane_id
            else self
        )

    def _log(self) -> str:
        return ensure_folder(self.spark, f"{self.folder}/arrivals")

    def _log_new(self, file_names: DataFrame, files_per_batch: int) -> int:
        """Distribute unlogged file names across lane logs and return the number of lanes used."""
        logged_files = self.spark.read.schema(FILE_LISTING_SCHEMA).parquet(
            *[lane._log() for lane in self.lanes()]
        )
        batch = floor(monotonically_increasing_id() / files_per_batch)
        new_files = materialize_with_stats(
            file_names.join(logged_files, "file_name", "left_anti").withColumn(
                "_batch", batch
            )
        )
        n_batches = math.ceil(new_files.n_rows / files_per_batch)
        cores = self.spark.sparkContext.defaultParallelism
        n_lanes = min(
            math.ceil(n_batches / _MIN_BATCHES_PER_PARTITION),
            2 * cores,
            MAX_WRITE_PARTITIONS,
        )
        for lane_id in range(n_lanes):
            lane_files = new_files.df.where(col("_batch") % n_lanes == lane_id).drop(
                "_batch"
            )
            n_writers = math.ceil(n_batches / n_lanes / _BATCHES_PER_WRITER)
            writer = lane_files.coalesce(n_writers).write.option(
                "maxRecordsPerFile", files_per_batch
            )
            writer.mode("append").parquet(self._lane(lane_id)._log())
        return n_lanes

    def _arrivals(self, n_tasks: int) -> DataFrame:
        reader = self.spark.readStream.schema(FILE_LISTING_SCHEMA)
        file_names = reader.options(
            maxFilesPerTrigger=1, maxFileAge=UNLIMITED_FILE_AGE
        ).parquet(self._log())
        return file_names.repartition(n_tasks) if n_tasks > 1 else file_names

    def _store(self, parsed_df: DataFrame, batch_id: int) -> None:
        parsed_df.persist()
        try:
            self.rejected_pages.write(
                catalog.select_rejected_pages(parsed_df), batch_id
            )
            self.hits.upsert(catalog.select_hits(parsed_df), batch_id)
        finally:
            parsed_df.unpersist()

    @staticmethod
    def _first_hits(hits: DataFrame) -> DataFrame:
        return deduplicate_hits(hits, catalog.FILE_ORDER)


class LatestOffers(StreamJob):
    """Track each offer's latest hit and first-seen time. Hits without an id are quarantined.

    The merge uses only max and min, so it tolerates late, duplicate and replayed hits.
    """

    schema = make_struct(
        object_id=STRING,
        hit_id=LONG,
        seller_name=STRING,
        price=DOUBLE,
        on_sale=BOOLEAN,
        first_seen=TIMESTAMP_NTZ,
        last_seen=TIMESTAMP_NTZ,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.offers = UpsertTable(
            spark, f"{folder}/latest_offers", self.schema, self._merge
        )
        self.rejected_hits = TieredParts(spark, f"{folder}/rejected_hits", PRODUCT_HITS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.offers.read()

    def _store(self, hits: DataFrame, batch_id: int) -> None:
        has_id = col("object_id").isNotNull()
        crawled_at = col("crawled_at")
        updates = hits.where(has_id).withColumns(
            {"first_seen": crawled_at, "last_seen": crawled_at}
        )
        self.rejected_hits.write(hits.where(~has_id), batch_id)
        self.offers.upsert(self._merge(nans_to_null(updates)), batch_id)

    def _merge(self, updates: DataFrame) -> DataFrame:
        latest_hit = F.max(
            struct("last_seen", "hit_id", "seller_name", "price", "on_sale")
        )
        return (
            updates.groupBy("object_id")
            .agg(latest_hit.alias("newest"), F.min("first_seen").alias("first_seen"))
            .select("object_id", "first_seen", "newest.*")
            .select(*self.schema.names)
        )


class SellerEncodings(StreamJob):
    """Maintain per-seller count and mean price encodings, deduplicating hits by ``hit_id``.

    A hit may be redelivered at any time, so ids are never evicted. This state grows with the
    stream and is stored off-heap in RocksDB. Each batch adds its new hits' totals to the table.
    """

    columns = ("hit_id", "seller_name", "price")
    options = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = make_struct(
            seller_name=STRING, n_hits=LONG, n_prices=LONG, price_sum=DOUBLE
        )
        self.totals = UpsertTable(
            spark, f"{folder}/seller_totals", schema, self._add_up
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        hits = stream.where(col("seller_name").isNotNull()).select(*self.columns)
        return hits.dropDuplicates(["hit_id"]).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            "seller_name",
            col("n_hits").alias("seller_name_count"),
            zeroifnull(try_divide("price_sum", "n_prices")).alias(
                "seller_name_price_average"
            ),
        )

    def _store(self, hits: DataFrame, batch_id: int) -> None:
        price = finite_or_null(col("price"))
        new_hits = hits.withColumns(
            {
                "n_hits": lit(1),
                "n_prices": price.isNotNull().cast(INT),
                "price_sum": price,
            }
        )
        self.totals.upsert(self._add_up(new_hits), batch_id)

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_hits", "n_prices", "price_sum")]
        return totals.groupBy("seller_name").agg(*sums)


class PriceScoring(StreamJob):
    """Append a price prediction for each incoming catalog row, loading the model only once."""

    schema = make_struct(row_id=LONG, chunk_no=LONG, label=DOUBLE, prediction=DOUBLE)

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = load_model(spark, model_path)
        self.predictions = TieredParts(spark, f"{folder}/predictions", self.schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = self.model.transform(with_price_label(stream)).select(
            *self.schema.names
        )
        return scored_df.writeStream.foreachBatch(self.predictions.write)

    def result(self) -> DataFrame:
        return self.predictions.read()
