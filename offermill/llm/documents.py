"""Helpers for keying, deduplicating and adding result columns to documents of any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, max_by, struct, xxhash64

from offermill.operators.joins import join_lookup
from offermill.sources.scratch import materialize_with_stats


def document_key() -> Column:
    """Return a non-null key that sorts by ``doc_id`` and distinguishes texts that share an id."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def sanitize_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced, since Python cannot decode them."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def nest_columns(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with the temporary columns."""
    return docs.select(
        struct("*").alias("row"), *[c.alias(name) for name, c in temp_columns.items()]
    )


def unnest_columns(nested_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns with the same names."""
    new_columns = dict(results)
    columns = [
        (
            new_columns.pop(name.lower()).alias(name.lower())
            if name.lower() in new_columns
            else col("row")[name].alias(name)
        )
        for name in nested_df.schema["row"].dataType.names
    ]
    return nested_df.select(
        *columns, *[column.alias(name) for name, column in new_columns.items()]
    )


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep one row per id, with the greatest ``content_column``. Rows with a null id are all kept.

    Duplicates are detected from the id column alone, so a table without any is never shuffled.
    """
    ids = df.select(col(id_column).alias("id")).dropna()
    duplicate_ids = materialize_with_stats(
        ids.groupBy("id").count().where(col("count") > 1).select("id")
    )
    if not duplicate_ids.n_rows:
        return df
    nested_df = nest_columns(df, id=col(id_column))
    unique_df, duplicates_df = (
        join_lookup(nested_df, duplicate_ids.df, "id", duplicate_ids.n_bytes, how)
        for how in ("anti", "semi")
    )
    deduplicated_df = duplicates_df.groupBy("id").agg(
        max_by("row", struct(col("row")[content_column])).alias("row")
    )
    return unnest_columns(unique_df.unionByName(deduplicated_df))


def exclude_documents(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Drop the documents whose key appears in the single-column ``excluded_keys`` DataFrame."""
    keys = materialize_with_stats(excluded_keys.toDF("key").distinct())
    return unnest_columns(
        join_lookup(nest_columns(docs, key=key), keys.df, "key", keys.n_bytes, "anti")
    )
