"""Feature engineering queries: type conversion, renaming, and count and mean encoding."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_keys, pmod
from pyspark.sql.types import BooleanType

from offermill.functions.columns import columns_of_type
from offermill.jobs.modelling import apply_saved, fit_and_save
from offermill.ml.columns import TypeConverter, check_labels
from offermill.ml.encoders import (
    CountEncoder,
    MeanEncoder,
    cross_validate_mean_encoding,
)
from offermill.ml.offer_models import ENCODINGS, encoding_stages
from offermill.sources.scratch import create_scratch_folder
from offermill.sources.tables import read_table

N_FOLDS = 5
CANDIDATE_KEYS = (
    "seller_name",
    "brand_name",
    "categories_l0",
    "categories_l1",
    "categories_l2",
    "categories_last",
)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding pipeline on the catalog, save it, and apply the saved model to a new load."""
    folder = create_scratch_folder(spark)
    fit_and_save(
        Pipeline(stages=encoding_stages()),
        _read_catalog(spark, data_dir),
        f"{folder}/chain",
    )
    incoming_df = read_table(spark, data_dir, "catalog_chunks")
    columns = [
        "row_id",
        "object_id",
        *ENCODINGS,
        *columns_of_type(incoming_df, BooleanType),
    ]
    return apply_saved(incoming_df, f"{folder}/chain", f"{folder}/features", columns)


def convert_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every double column in the catalog to bigint, truncating the fractional part."""
    return TypeConverter(fromType="double", toType="bigint").transform(
        _read_catalog(spark, data_dir)
    )


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each attribute label to an ASCII column name and flag name collisions."""
    label = explode(map_keys("catalog_attribute_facet")).alias("label")
    return check_labels(read_table(spark, data_dir, "product_hits").select(label))


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode each hit's seller and model using offer counts from the catalog."""
    stages = [CountEncoder(keyCol="seller_name"), CountEncoder(keyCol="model_id")]
    hits_df = read_table(spark, data_dir, "product_hits").select(
        "hit_id", "seller_name", "model_id"
    )
    return (
        Pipeline(stages=stages).fit(_read_catalog(spark, data_dir)).transform(hits_df)
    )


def mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalog's mean price by brand and mean rating by article to each hit."""
    stages = [
        MeanEncoder(keyCol="brand_name", valueCol="price"),
        MeanEncoder(keyCol="article_id", valueCol="rating"),
    ]
    hits_df = read_table(spark, data_dir, "product_hits").select(
        "hit_id", "brand_name", "article_id"
    )
    return (
        Pipeline(stages=stages).fit(_read_catalog(spark, data_dir)).transform(hits_df)
    )


def cross_validate_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out error of predicting price by mean encoding, per candidate key and fold."""
    chunks_df = read_table(spark, data_dir, "catalog_chunks")
    return cross_validate_mean_encoding(
        chunks_df, CANDIDATE_KEYS, "price", pmod("row_id", lit(N_FOLDS))
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_catalog")
