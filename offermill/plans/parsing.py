"""Queries over saved page files: each parsing step from raw text to hits, plus error diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length

from offermill import shop
from offermill.jobs.load import quarantine_files
from offermill.operators import payloads
from offermill.operators.hits import decode_hits
from offermill.operators.listings import build_refetch_list
from offermill.operators.ordering import with_global_row_number
from offermill.sources.page_files import read_page_files, write_page_files
from offermill.sources.scratch import materialize, create_scratch_folder
from offermill.sources.tables import read_table


def page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved page files table, partitioned for parsing on all cores."""
    return read_table(spark, data_dir, "page_files", spread=True)


def scan_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved pages to a folder, then list its files in load order with their sizes."""
    folder = create_scratch_folder(spark)
    write_page_files(page_files(spark, data_dir), folder)
    sizes_df = read_page_files(spark, folder).select(
        "file_name",
        length("file_text").cast("bigint").alias("n_chars"),
        octet_length("file_text").cast("bigint").alias("n_bytes"),
    )
    numbered_df = with_global_row_number(
        materialize(sizes_df), ["file_name"], "file_no"
    )
    return numbered_df.select("file_name", "file_no", "n_chars", "n_bytes")


def slice_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw results array between the start and end markers of each file."""
    files_df = read_table(spark, data_dir, "page_files")
    return payloads.extract_results_array(files_df, "file_text").select(
        "file_name", "payload"
    )


def repair_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's results array with incorrectly escaped quotes and characters repaired."""
    return _load_payloads(spark, data_dir).select(
        "file_name", col("payload").alias("repaired")
    )


def parse_or_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's parse outcome and hit count; write unparseable files to a rejects table."""
    return quarantine_files(page_files(spark, data_dir), create_scratch_folder(spark))


def parse_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed file's JSON error with 40 characters of context on either side."""
    errors_df = payloads.find_syntax_errors(_load_payloads(spark, data_dir))
    return errors_df.select(
        "file_name", "error", "error_pos", "text_before", "text_after"
    )


def explode_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the payloads into one row per hit, with its source file and position."""
    fields = ["object_id", "title", "price", "seller_name"]
    hits_df = decode_hits(_load_payloads(spark, data_dir), ["file_name"], only=fields)
    return hits_df.select("file_name", "hit_pos", *fields)


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pages to refetch because their file is missing from the page sequence or unparseable."""
    return build_refetch_list(
        payloads.parse_payloads(_load_payloads(spark, data_dir)), shop.SITE_URL
    )


def unrepaired_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count escape sequences with no repair rule, to show which new rule would fix the most pages."""
    return payloads.count_unrepaired_escapes(_load_payloads(spark, data_dir))


def hit_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile hit fields and their JSON types to detect sparse fields and schema drift."""
    return payloads.field_census(_load_payloads(spark, data_dir))


def _load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.extract_file_payloads(page_files(spark, data_dir))
