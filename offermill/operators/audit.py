"""Data quality checks for issues that would silently corrupt a restart, an encoder or a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    lit,
    lower,
    struct,
    translate,
    when,
)

from offermill import shop
from offermill.functions.addresses import file_stem
from offermill.functions.aggregates import most_frequent
from offermill.functions.numbers import is_finite
from offermill.functions.text import WHITE_SPACE, strip_text
from offermill.operators.joins import join_lookup
from offermill.operators.listings import parse_page_file_names
from offermill.operators.ordering import exact_medians
from offermill.operators.profile import value_counts
from offermill.sources.scratch import materialize, materialize_with_stats

OUTLIER_FACTOR = 20


def find_ledger_discrepancies(
    ledger: DataFrame, visits: DataFrame, files: DataFrame
) -> DataFrame:
    """Return completed ledger entries that disagree with the site's ``visits`` or saved ``files``.

    ``finding`` is ``not_linked``, ``wrong_level``, or ``nothing_saved`` for a sub-category that a
    restart would skip even though none of its pages were saved.
    """
    entries = ledger.groupBy(
        "tree_level", strip_text(col("href")).alias("href")
    ).count()
    linked_levels = visits.groupBy("href").agg(
        collect_set("tree_level").alias("linked_at")
    )
    saved_stems = (
        parse_page_file_names(files).groupBy("stem").agg(lit(True).alias("is_saved"))
    )
    is_sub_category = col("tree_level") == shop.SUB_CATEGORY_LEVEL
    finding = (
        when(col("linked_at").isNull(), "not_linked")
        .when(~array_contains("linked_at", col("tree_level")), "wrong_level")
        .when(is_sub_category & col("is_saved").isNull(), "nothing_saved")
    )
    return (
        entries.join(linked_levels, "href", "left")
        .join(saved_stems, file_stem(col("href")) == col("stem"), "left")
        .select(
            "tree_level",
            "href",
            col("count").alias("n_lines"),
            finding.alias("finding"),
        )
        .where(col("finding").isNotNull())
    )


def find_price_outliers(
    catalog: DataFrame, group_col: str, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return offers priced more than ``factor`` times above or below their group's median.

    Offers are grouped by ``group_col``, with null as its own group. The median is computed over
    positive prices only, and zero or negative prices are always reported as outliers.
    """
    price, median = col("price"), col("median")
    offers = catalog.where(is_finite(price)).withColumn("group", struct(group_col))
    counts = offers.where(price > 0).groupBy("group", "price").count()
    medians = materialize_with_stats(exact_medians(counts, ["group"], "price", "count"))
    return (
        join_lookup(offers, medians.df, "group", medians.n_bytes)
        .where((price <= 0) | (price * factor < median) | (price > median * factor))
        .select("object_id", group_col, price, median.alias("median_price"))
    )


def find_spelling_variants(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return values that differ from a more frequent value only in case or whitespace.

    Encoders match values exactly, so each variant splits the statistics of its ``main_spelling``.
    """
    normalized = lower(translate("value_text", WHITE_SPACE, "")).alias("folded")
    spellings = materialize(
        value_counts(catalog, columns)
        .where(col("value_text").isNotNull())
        .withColumn("name", struct("column_name", normalized))
    )
    main_spelling = most_frequent("value_text").alias("main_spelling")
    canonical = materialize_with_stats(spellings.groupBy("name").agg(main_spelling))
    return (
        join_lookup(spellings, canonical.df, "name", canonical.n_bytes)
        .where(col("value_text") != col("main_spelling"))
        .select("column_name", "value_text", col("n").alias("n_rows"), "main_spelling")
    )
