"""Replay a stored table through a streaming job to compute its output for a past crawl.

Every row is delivered exactly once and unchanged. Rows are randomly split into batches and the
job is restarted between them, simulating the out-of-order data and restarts of a live stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from offermill.session import session_options
from offermill.sources.filesystem import glob, move
from offermill.sources.page_files import write_page_files
from offermill.sources.scratch import create_scratch_folder
from offermill.sources.tables import read_table_stream
from offermill.streaming.base import StreamJob
from offermill.streaming.offers import CatalogIngest

N_MICRO_BATCHES = 3


def replay_table(
    job: StreamJob, table: DataFrame, n_batches: int = N_MICRO_BATCHES
) -> DataFrame:
    """Replay a table through the job as Parquet files and return the job's result."""
    spark = job.spark
    input_dir = create_scratch_folder(job.spark)
    # Streaming shuffle partitions are never coalesced, and a replay needs no headroom for growth.
    n_partitions = spark.sparkContext.defaultParallelism
    with session_options(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        for index, batch_dir in enumerate(_write_micro_batches(table, n_batches)):
            move(spark, batch_dir, f"{input_dir}/delivery-{index}")
            job.catch_up(read_table_stream(spark, input_dir, table.schema))
    return job.result()


def replay_files(
    job: CatalogIngest, files: DataFrame, n_batches: int = N_MICRO_BATCHES
) -> DataFrame:
    """Replay ``(file_name, file_text)`` rows through the job as files and return its result."""
    input_dir = create_scratch_folder(job.spark)
    for batch_dir in _write_micro_batches(files, n_batches):
        write_page_files(
            job.spark.read.schema(files.schema).parquet(batch_dir), input_dir
        )
        job.ingest(input_dir)
    return job.result()


def _write_micro_batches(table: DataFrame, n_batches: int) -> list[str]:
    """Randomly split the table into one folder per batch in a single pass and return the paths."""
    path = f"{create_scratch_folder(table.sparkSession)}/deliveries"
    batched_df = table.withColumn("delivery", floor(rand(seed=0) * n_batches))
    batched_df.write.partitionBy("delivery").parquet(path)
    return glob(table.sparkSession, f"{path}/delivery=*")
