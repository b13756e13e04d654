"""Marketplace analytics over the catalog: sellers, categories, prices and product families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from offermill import shop
from offermill.functions.aggregates import most_frequent
from offermill.functions.lists import first_label
from offermill.functions.numbers import finite_or_null, is_finite
from offermill.functions.text import is_filled, strip_text
from offermill.operators.graph import connected_components, replace_with_root
from offermill.operators.joins import join_null_safe, join_lookup
from offermill.operators.ordering import exact_medians, with_running_totals
from offermill.sources.scratch import materialize, materialize_with_stats

CATEGORY_LEVELS = ("categories_l0", "categories_l1", "categories_l2")


def summarize_sellers(catalog: DataFrame) -> DataFrame:
    """Compute offer count, distinct brands and mean price per seller. Null sellers form one group."""
    return catalog.groupBy("seller_name").agg(
        count("*").alias("n_products"),
        count_distinct("brand_name").alias("n_brands"),
        avg("price").alias("avg_price"),
    )


def rank_sellers(catalog: DataFrame) -> DataFrame:
    """Rank non-null sellers by offer count, with cumulative shares and their main category."""
    sellers = materialize_with_stats(
        catalog.where(col("seller_name").isNotNull())
        .groupBy("seller_name", "categories_l0")
        .agg(count("*").alias("n"))
        .groupBy("seller_name")
        .agg(
            F.sum("n").alias("n_offers"),
            most_frequent("categories_l0").alias("main_category"),
        ),
        all_offers=F.sum("n_offers"),
    )
    total_offers = lit(sellers.totals["all_offers"])
    order = [desc("n_offers"), "seller_name"]
    ranked = with_running_totals(
        sellers.df, order, seller_rank=lit(1), so_far=col("n_offers")
    )
    return ranked.select(
        "seller_name",
        "n_offers",
        "seller_rank",
        (col("n_offers") / total_offers).alias("offer_share"),
        (col("so_far") / total_offers).alias("cumulative_share"),
        "main_category",
    )


def roll_up_categories(catalog: DataFrame) -> DataFrame:
    """Aggregate offer, seller, price and free delivery metrics overall and for each category."""
    group_columns = ["tree_depth", *CATEGORY_LEVELS]
    price = finite_or_null(col("price"))
    depth = col("tree_depth")
    offers_by_depth = catalog.withColumn(
        "tree_depth", explode(sequence(lit(0), lit(len(CATEGORY_LEVELS))))
    ).withColumns(
        {
            name: when(depth > level, col(name))
            for level, name in enumerate(CATEGORY_LEVELS)
        }
    )

    totals = offers_by_depth.groupBy(*group_columns).agg(
        count("*").alias("n_offers"),
        count_distinct("seller_name").alias("n_sellers"),
        avg(price).alias("avg_price"),
        (count_if("has_free_delivery") / count("*")).alias("free_delivery_share"),
    )
    price_counts = offers_by_depth.groupBy(*group_columns, price.alias("price")).count()
    medians = exact_medians(price_counts, group_columns, "price", "count")
    return join_null_safe(totals, medians, group_columns, "left").select(
        *group_columns,
        "n_offers",
        "n_sellers",
        "avg_price",
        col("median").alias("median_price"),
        "free_delivery_share",
    )


def compute_price_spreads(catalog: DataFrame) -> DataFrame:
    """Return the price range and cheapest offer for each model with multiple sellers."""
    price = col("price")
    offers = catalog.where(
        is_finite(price)
        & (price > 0)
        & col("seller_name").isNotNull()
        & _has_known_model()
    )
    cheapest = F.min("cheapest")
    return (
        offers.groupBy("model_id", "seller_name")
        .agg(
            count("*").alias("n"),
            F.max(price).alias("dearest"),
            F.min(struct(price, "object_id", "seller_name")).alias("cheapest"),
        )
        .groupBy("model_id")
        .agg(
            F.sum("n").alias("n_offers"),
            count("*").alias("n_sellers"),
            cheapest["price"].alias("min_price"),
            F.max("dearest").alias("max_price"),
            cheapest["object_id"].alias("cheapest_object_id"),
            cheapest["seller_name"].alias("cheapest_seller"),
        )
        .where(col("n_sellers") > 1)
    )


def compute_attribute_coverage(offers: DataFrame) -> DataFrame:
    """Compute coverage and value statistics per top-level category and attribute.

    Expects one hit per offer.
    """
    category = struct(first_label(col("categories.l0")).alias("categories_l0"))
    attributes = offers.select(
        category.alias("category"),
        posexplode_outer("catalog_attribute_facet").alias("pos", "label", "value"),
    )
    # Each offer is counted under its first attribute, so the category totals need no second scan.
    label_stats = materialize(
        attributes.groupBy("category", "label", "value")
        .agg(
            count("*").alias("n"),
            count_if(coalesce("pos", lit(0)) == 0).alias("n_first"),
        )
        .groupBy("category", "label")
        .agg(
            F.sum("n").alias("n_offers"),
            F.sum("n_first").alias("n_first"),
            count("value").alias("n_values"),
            most_frequent("value").alias("top_value"),
        )
    )
    category_totals = materialize_with_stats(
        label_stats.groupBy("category").agg(F.sum("n_first").alias("all_offers"))
    )
    non_null_labels = label_stats.where(col("label").isNotNull())
    return join_lookup(
        non_null_labels, category_totals.df, "category", category_totals.n_bytes
    ).select(
        "category.*",
        "label",
        "n_offers",
        (col("n_offers") / col("all_offers")).alias("coverage"),
        "n_values",
        "top_value",
    )


def compute_category_overlap(offers: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of co-occurring third-level categories.

    Expects one hit per offer. Offers are first counted per distinct label set, and pairs are
    generated only within a set. Every generated pair is part of the result, and offers are never
    self-joined.
    """
    cleaned_labels = F.filter(transform("categories.l2", strip_text), is_filled)
    label_sets = materialize(
        offers.groupBy(
            sort_array(array_distinct(cleaned_labels)).alias("labels")
        ).count()
    )
    label_counts = materialize_with_stats(
        label_sets.select(explode("labels").alias("label"), "count")
        .groupBy("label")
        .sum("count")
    )
    subsequent_labels = F.slice("labels", col("pos") + 2, size("labels"))
    pairs = (
        label_sets.select("*", posexplode("labels").alias("pos", "label_a"))
        .select("label_a", explode(subsequent_labels).alias("label_b"), "count")
        .groupBy("label_a", "label_b")
        .agg(F.sum("count").alias("n_both"))
    )
    for label_column, count_column in (("label_a", "n_a"), ("label_b", "n_b")):
        pairs = join_lookup(
            pairs,
            label_counts.df.toDF(label_column, count_column),
            label_column,
            label_counts.n_bytes,
        )
    union_size = col("n_a") + col("n_b") - col("n_both")
    return pairs.withColumn("jaccard", col("n_both") / union_size)


def assign_product_families(catalog: DataFrame) -> DataFrame:
    """Assign each offer to a family of offers linked transitively by a shared model or article.

    Connected components are computed on articles alone, with edges between articles that share a
    model. Most models have one article, so that graph is far smaller than the catalog.
    """
    offers = catalog.select(
        "object_id",
        when(_has_known_model(), col("model_id")).alias("model_id"),
        "article_id",
    )
    model_anchors = materialize_with_stats(
        offers.dropna().groupBy("model_id").agg(F.min("article_id").alias("anchor"))
    )
    with_anchors = materialize(
        join_lookup(offers, model_anchors.df, "model_id", model_anchors.n_bytes)
    )
    roots = connected_components(
        with_anchors.select("article_id", "anchor").toDF("a", "b")
    )

    article_id = col("article_id")
    model_id = col("model_id")
    family_key = struct(
        article_id,
        when(article_id.isNull(), model_id).alias("model_id"),
        when(article_id.isNull() & model_id.isNull(), col("object_id")).alias(
            "object_id"
        ),
    )
    with_articles = with_anchors.withColumn(
        "article_id", coalesce(article_id, "anchor")
    )
    members = replace_with_root(with_articles, "article_id", roots).withColumn(
        "family", family_key
    )
    families = materialize_with_stats(
        members.groupBy("family").agg(
            F.min("object_id").alias("family_id"), count("*").alias("family_size")
        )
    )
    with_family_ids = join_lookup(members, families.df, "family", families.n_bytes)
    return with_family_ids.select("object_id", "family_id", "family_size")


def _has_known_model() -> Column:
    return col("model_id") != shop.UNKNOWN_MODEL_ID
