"""Streaming jobs that process fetched listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    size,
    sort_array,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from offermill import shop
from offermill.jobs.crawl import CrawlStore
from offermill.operators.listings import (
    PAGE_KEY,
    FETCH_OUTCOMES,
    is_accepted,
    classify_fetches,
)
from offermill.schemas import TIMESTAMP_NTZ, INT, LONG, STRING, make_struct
from offermill.streaming.base import RunningAggregate, StreamJob


class PayloadLandingJob(StreamJob):
    """Store one payload per page, taken from the first batch with an accepted fetch of that page.

    Pages are deduplicated against the store itself, so the job is stateless and replaying a batch
    is idempotent.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return CrawlStore(self.spark, self.folder).pages()

    def _store(self, fetches: DataFrame, _batch_id: int) -> None:
        CrawlStore(fetches.sparkSession, self.folder).land(fetches, PAGE_KEY)


class PaginationProgressJob(RunningAggregate):
    """Track each sub-category's consecutive accepted pages and the next page to request.

    The state is the set of accepted page numbers per sub-category, bounded by the page limit.
    """

    schema = make_struct(
        sub_category=STRING, n_pages=INT, n_waiting=INT, next_page=INT, n_fetches=LONG
    )
    keys = ["sub_category"]

    def aggregate(self, df: DataFrame) -> DataFrame:
        accepted_pages = sort_array(collect_set(when(is_accepted(), col("page"))))
        n_pages = col("n_pages")
        return (
            classify_fetches(df)
            .groupBy("sub_category")
            .agg(accepted_pages.alias("good"), count("*").alias("n_fetches"))
            .withColumn(
                "n_pages", size(F.filter("good", lambda page, index: page == index + 1))
            )
            .withColumn("n_waiting", size("good") - n_pages)
            .withColumn("next_page", when(n_pages < shop.MAX_PAGES, n_pages + 1))
            .select(*self.schema.names)
        )


class FetchHealthJob(RunningAggregate):
    """Count fetches by outcome in hourly tumbling windows."""

    schema = make_struct(
        hour_start=TIMESTAMP_NTZ,
        n_fetches=LONG,
        **{f"n_{outcome}": LONG for outcome in FETCH_OUTCOMES},
    )
    keys = ["hour_start"]

    def aggregate(self, df: DataFrame) -> DataFrame:
        counts = [
            count_if(col("verdict") == outcome).alias(f"n_{outcome}")
            for outcome in FETCH_OUTCOMES
        ]
        return (
            classify_fetches(df)
            .groupBy(window("fetched_at", "1 hour"))
            .agg(count("*").alias("n_fetches"), *counts)
            .withColumn("hour_start", col("window.start"))
            .select(*self.schema.names)
        )
