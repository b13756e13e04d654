"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve their input columns, whatever their names. Every stage processes texts
of any length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offermill.llm.decontamination import decontaminate
from offermill.llm.documents import unnest_columns, nest_columns
from offermill.llm.jaccard import drop_near_duplicates
from offermill.llm.language import fit_language_model, filter_by_language_prediction
from offermill.llm.mixing import mix_sources
from offermill.llm.packing import pack_sequences
from offermill.llm.queries import TRAINING_MIX
from offermill.llm.tokenizer import Vocabulary
from offermill.sources.scratch import create_scratch_folder, scratch_scope
from offermill.sources.tables import read_table, write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop those in no known language.

    Texts that are null, empty, have no letters or tie between languages are dropped. A null
    ``lang`` is filled in. Duplicate rows and rows with nulls in other columns are kept.
    """
    _configure_arrow_batch_size(spark)
    return filter_by_language_prediction(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Rows with the same id are collapsed into one, keeping the maximum text. Rows with a null or
    empty text, or without an id, are never treated as duplicates and are kept.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Each row is checked on its own text, so duplicates are all kept or all dropped. Null and empty
    texts are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def draw_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per sampled copy.

    A null source is treated as a separate source, null and empty texts are never sampled, and
    duplicate rows are sampled together.
    """
    nested_df = nest_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return unnest_columns(mix_sources(nested_df, **TRAINING_MIX))


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into sequences.

    A null or empty text yields a single end token, a null id stays null, and each duplicate row
    is packed separately.
    """
    _configure_arrow_batch_size(spark)
    return pack_sequences(docs, Vocabulary.load())


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", draw_training_mix),
    ("packing", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    A stage's scratch tables are released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 1 MiB, since the JVM and each worker use many times the batch size.

    Spark reads the setting only when a stage's result is computed, so it stays set in the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2**20))
