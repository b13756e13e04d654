"""Spark session creation and configuration."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A row can hold an entire page, so the default batch of 4,096 rows could take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording a Python call site for every expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A worker holds several copies of each page batch: Arrow buffers, Python strings and results.
PAGE_BATCH_BYTES = 2 * 1024 * 1024


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options. Other sessions are also supported."""
    builder = SparkSession.builder.appName("offermill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_OPTIONS, **(options or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_capped_size_option(spark: SparkSession, option: str, max_bytes: int) -> str:
    """Return a size option's value in bytes, capped at ``max_bytes`` if larger or unlimited."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(option).lower()
    ).groups()
    configured_bytes = int(number) * 1024 ** "bkmgtp".index(unit)
    return str(configured_bytes if 0 < configured_bytes < max_bytes else max_bytes)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``PAGE_BATCH_BYTES`` plus at most one page.

    This is only available as a session setting that is read at execution time, so it is left set.
    """
    option = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(option, get_capped_size_option(spark, option, PAGE_BATCH_BYTES))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options, restoring their previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[Result](
    spark: SparkSession, steps: Iterable[Callable[[], Result]], max_workers: int = 32
) -> list[Result]:
    """Run independent steps in a thread pool, overlapping short Spark jobs to reduce idle time.

    Steps are consumed lazily as workers become available. Once a failure is detected, running
    steps finish and no more are submitted.
    """
    futures, running = [], set()
    with ThreadPoolExecutor(max_workers) as pool:
        for step in steps:
            if len(running) == max_workers:
                done, running = wait(running, return_when=FIRST_COMPLETED)
                if any(future.exception() for future in done):
                    break
            futures.append(pool.submit(inheritable_thread_target(spark)(step)))
            running.add(futures[-1])
    return [future.result() for future in futures]
