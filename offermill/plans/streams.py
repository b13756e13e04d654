"""Queries that replay a stored table through a streaming job and return the job's final table."""

from pyspark.sql import DataFrame, SparkSession

from offermill.ml.offer_models import SCORING_ROUNDS
from offermill.plans.crawling import STORED_PAGE_COLUMNS
from offermill.plans.modelling import saved_price_model
from offermill.sources.scratch import create_scratch_folder
from offermill.sources.tables import read_table
from offermill.streaming.fetches import (
    FetchHealthJob,
    PaginationProgressJob,
    PayloadLandingJob,
)
from offermill.streaming.offers import (
    CatalogIngest,
    LatestOffers,
    PriceScoring,
    SellerEncodings,
)
from offermill.streaming.replay import replay_files, replay_table


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the catalog incrementally from page files that arrive in any order."""
    job = CatalogIngest(spark, create_scratch_folder(spark))
    return replay_files(job, read_table(spark, data_dir, "page_files"))


def stream_land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one payload per page from the fetch stream, never overwriting an existing payload."""
    job = PayloadLandingJob(spark, create_scratch_folder(spark))
    payloads = replay_table(job, read_table(spark, data_dir, "listing_pages"))
    return payloads.select(*STORED_PAGE_COLUMNS)


def stream_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sub-category's consecutive valid pages and next page from out-of-order fetches."""
    job = PaginationProgressJob(spark, create_scratch_folder(spark))
    return replay_table(job, read_table(spark, data_dir, "listing_pages"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a running crawl's listing fetches by hour and outcome."""
    job = FetchHealthJob(spark, create_scratch_folder(spark))
    return replay_table(job, read_table(spark, data_dir, "listing_pages"))


def stream_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's latest price and seller, handling late and duplicate hits."""
    job = LatestOffers(spark, create_scratch_folder(spark))
    return replay_table(job, read_table(spark, data_dir, "product_hits"))


def stream_encoder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the per-seller count and mean price lookups from a stream of hits."""
    job = SellerEncodings(spark, create_scratch_folder(spark))
    return replay_table(
        job, read_table(spark, data_dir, "product_hits").select(*job.columns)
    )


def stream_predict_prices(
    spark: SparkSession, data_dir: str, n_rounds: int = SCORING_ROUNDS
) -> DataFrame:
    """Predict exactly one price for each row of a load that arrives in micro-batches."""
    job = PriceScoring(
        spark,
        create_scratch_folder(spark),
        saved_price_model(spark, data_dir, n_rounds),
    )
    return replay_table(job, read_table(spark, data_dir, "catalog_chunks"))
