"""Build, validate, merge and compare catalogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from offermill.functions.aggregates import weighted_count_if
from offermill.functions.numbers import finite_or_null
from offermill.operators.dedup import deduplicate
from offermill.operators.hits import (
    HIT_ORDER,
    to_catalog_rows,
    add_missing_hit_fields,
    decode_hits,
    deduplicate_hits,
)
from offermill.operators.joins import join_lookup
from offermill.operators.payloads import extract_file_payloads
from offermill.operators.records import conform_to_schema, nans_to_null, union_by_name
from offermill.schemas import CATALOG, REJECTED_PAGES
from offermill.sources.scratch import materialize_with_stats
from offermill.sources.tables import create_name_table

FILE_ORDER = ("file_name", "hit_pos")
CHUNK_ORDER = ("chunk_no", "row_id")
OFFER_FIELDS = [name for name in CATALOG.names if name != "object_id"]

ADDED = "added"
UPDATED = "updated"
UNCHANGED = "unchanged"
REMOVED = "removed"


class InvalidCatalogError(ValueError):
    """Raised when a DataFrame is not valid for storage as a catalog."""


def validate_schema(catalog: DataFrame) -> None:
    """Raise unless the column names, order and types exactly match the catalog schema."""
    expected = [(field.name, field.dataType.simpleString()) for field in CATALOG]
    if catalog.dtypes != expected:
        mismatched = sorted(set(catalog.dtypes) ^ set(expected))
        raise InvalidCatalogError(
            f"not the catalog's columns: {mismatched or 'wrong order'}"
        )


def parse_pages(
    pages: DataFrame, keep_cols: Sequence[str], original_col: str
) -> DataFrame:
    """Parse ``payload`` once into catalog rows and rejected pages, to be stored and then split."""
    hits = decode_hits(pages, keep_cols, original_col)
    return to_catalog_rows(hits, [*keep_cols, "reason", "original_text", "hit_pos"])


def hitless_page_key(order: Sequence[str]) -> Column:
    """Build a key for :func:`parse_pages` rows: null for hits, unique per page without hits."""
    return when(col("hit_pos").isNull(), struct(*order))


def select_hits(parsed_df: DataFrame) -> DataFrame:
    """Return the hits from the output of :func:`parse_pages`."""
    return parsed_df.where(col("hit_pos").isNotNull()).drop("reason", "original_text")


def select_rejected_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected pages from the output of :func:`parse_pages`."""
    return parsed_df.where(col("reason").isNotNull()).select(*REJECTED_PAGES.names)


def build_catalog_from_files(files: DataFrame) -> DataFrame:
    """Build a catalog from saved page files, with a single shuffle of already reduced rows."""
    rows = to_catalog_rows(
        decode_hits(extract_file_payloads(files), ["file_name"]), FILE_ORDER
    )
    return deduplicate_hits(rows, FILE_ORDER).select(*CATALOG.names)


def build_catalog_from_hits(hits: DataFrame) -> DataFrame:
    """Build a catalog from decoded hits, reducing their array fields before the only shuffle."""
    offers = deduplicate_hits(
        to_catalog_rows(add_missing_hit_fields(hits), HIT_ORDER)
    ).select(*CATALOG.names)
    validate_schema(offers)
    return offers


def merge_chunks(chunks: DataFrame) -> DataFrame:
    """Keep each offer's first row across a load's chunks, without filling nulls from duplicates."""
    return nans_to_null(
        deduplicate(chunks, ["object_id"], CHUNK_ORDER).select(*CATALOG.names)
    )


def merge_chunks_with_ids(chunks: DataFrame) -> DataFrame:
    """Run :func:`merge_chunks` after dropping rows with a null id, which cannot be matched."""
    return merge_chunks(chunks.where(col("object_id").isNotNull()))


def upsert_offers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` offers into ``stored``, replacing whole rows, and add ``merge_action``."""
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        _join_old_and_new(stored, incoming, OFFER_FIELDS)
        .select(
            "object_id", coalesce(new, old).alias("offer"), action.alias("merge_action")
        )
        .select("object_id", "offer.*", "merge_action")
    )


def diff_catalogs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each offer in either catalog with its ``after`` row, ``change_type`` and ``old_price``.

    An offer is unchanged if all catalog columns match under null-safe equality; other columns are
    passed through without being compared. For removed offers, every ``after`` column except the id
    is null. Null ids are treated as the same offer.
    """
    old = col("old")
    new = col("new")
    join_key = struct("object_id").alias("key")
    old_df = conform_to_schema(before, CATALOG).select(
        join_key, struct("*").alias("old")
    )
    new_df = after.select(join_key, struct("*").alias("new"))
    change_type = (
        when(old.isNull(), ADDED)
        .when(new.isNull(), REMOVED)
        .when(old == struct(*[f"new.{name}" for name in CATALOG.names]), UNCHANGED)
        .otherwise(UPDATED)
    )
    return old_df.join(new_df, "key", "full").select(
        "key.object_id",
        change_type.alias("change_type"),
        old["price"].alias("old_price"),
        *[f"new.{name}" for name in after.columns if name != "object_id"],
    )


def count_changes_by_seller(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count added, removed and common offers, and price increases and decreases, per seller."""
    old, new = col("old"), col("new")
    old_price = finite_or_null(old["price"])
    new_price = finite_or_null(new["price"])
    return (
        _join_old_and_new(stored, incoming, ["seller_name", "price"])
        .groupBy(coalesce(new, old)["seller_name"].alias("seller_name"))
        .agg(
            count_if(old.isNull()).alias("n_added"),
            count_if(new.isNull()).alias("n_removed"),
            count_if(old.isNotNull() & new.isNotNull()).alias("n_common"),
            count_if(new_price > old_price).alias("n_dearer"),
            count_if(new_price < old_price).alias("n_cheaper"),
        )
    )


def find_missing_columns(chunks: DataFrame) -> DataFrame:
    """For each catalog column, count the chunks where it is entirely null and the rows affected."""
    has_values = array(*[count(name) > 0 for name in CATALOG.names])
    per_chunk = (
        nans_to_null(chunks)
        .groupBy("chunk_no")
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(CATALOG.names), has_values).alias("has"),
        )
        .select("chunk_no", "n", explode("has").alias("column_name", "filled"))
    )
    is_missing = ~col("filled")
    return (
        union_by_name(
            [
                per_chunk,
                create_name_table(chunks.sparkSession, "column_name", CATALOG.names),
            ]
        )
        .groupBy("column_name")
        .agg(
            count("filled").alias("n_chunks"),
            count_if(is_missing).alias("n_chunks_lacking"),
            weighted_count_if(is_missing).alias("n_rows_affected"),
            F.min(when(is_missing, col("chunk_no"))).alias("first_chunk_lacking"),
            (count_if("filled") == 0).alias("missing_everywhere"),
        )
    )


def count_duplicate_conflicts(chunks: DataFrame) -> DataFrame:
    """Count, per column, the duplicates :func:`merge_chunks` drops that differ from the kept row."""
    rows = nans_to_null(chunks.where(col("object_id").isNotNull()))
    row_struct = struct("row_id", *OFFER_FIELDS).alias("kept")
    deduped = materialize_with_stats(
        deduplicate(rows, ["object_id"], CHUNK_ORDER).select("object_id", row_struct)
    )
    # One flag per column: null if there is no conflict, otherwise whether the kept value is null.
    conflict_flags = [
        when(~equal_null(name, f"kept.{name}"), isnull(f"kept.{name}")).alias(name)
        for name in OFFER_FIELDS
    ]
    per_offer = (
        join_lookup(rows, deduped.df, "object_id", deduped.n_bytes, "inner")
        .where(col("row_id") != col("kept.row_id"))
        .select("object_id", *conflict_flags)
        .unpivot("object_id", OFFER_FIELDS, "column_name", "gap")
        .where(col("gap").isNotNull())
        .groupBy("column_name", "object_id", "gap")
        .count()
    )
    return (
        union_by_name(
            [
                per_offer,
                create_name_table(chunks.sparkSession, "column_name", OFFER_FIELDS),
            ]
        )
        .groupBy("column_name")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("n_differing_rows"),
            count("object_id").alias("n_differing_offers"),
            count_if("gap").alias("n_fillable_offers"),
        )
    )


def _join_old_and_new(
    stored: DataFrame, incoming: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Full outer join on id, with ``fields`` in ``old`` and ``new`` structs (null if absent)."""
    old_df, new_df = (
        nans_to_null(catalog).select("object_id", struct(*fields).alias(side))
        for catalog, side in ((stored, "old"), (incoming, "new"))
    )
    return old_df.join(new_df, "object_id", "full")
