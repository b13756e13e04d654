"""Shared building blocks for streaming jobs: lifecycle management and an upsert table.

No job uses a watermark, because late-arriving crawl rows are still valid and must not be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offermill.operators.dedup import deduplicate
from offermill.schemas import LONG, make_struct
from offermill.session import session_options
from offermill.sources.parts import TieredParts


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in one folder.

    Restarting it with the same folder and source resumes from the checkpoint.
    """

    options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        checkpoint = f"{self.folder}/checkpoints/{type(self).__name__}"
        with session_options(self.spark, self.options):
            return (
                self.writer(stream)
                .trigger(**trigger)
                .start(checkpointLocation=checkpoint)
            )

    def catch_up(self, stream: DataFrame) -> StreamingQuery:
        """Process all available data, then stop."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query


class UpsertTable(TieredParts):
    """A keyed merge-on-read table on plain Parquet, where each batch writes only changed rows.

    Each batch is stored as a part, and ``merge`` reduces rows to the current record for each key.
    """

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, skipping the write if it is already committed."""
        if not self.write(df, batch_id):
            # Evaluate the replayed batch anyway, or the stream's state would not advance.
            df.write.format("noop").mode("append").save()


class RunningAggregate(StreamJob):
    """A job that maintains an aggregate in Spark's state store and upserts changes into a table."""

    schema: StructType
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        path = f"{folder}/tables/{type(self).__name__}"
        self.table = UpsertTable(
            spark, path, make_struct(self.schema, batch_id=LONG), self._newest
        )

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate a streaming or static DataFrame into the columns of ``schema``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            updates.withColumn("batch_id", lit(batch_id).cast(LONG)), batch_id
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return deduplicate(df, self.keys, [desc("batch_id")])
