"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    lit,
    posexplode,
    transform,
    try_add,
    try_multiply,
    zeroifnull,
    zip_with,
)

from offermill.llm.decontamination import find_contamination
from offermill.llm.graph_search import build_graph_index, nearest_neighbours
from offermill.llm.hard_negatives import mine_hard_negatives
from offermill.llm.jaccard import similarity_groups
from offermill.llm.language import fit_language_model, identify_languages
from offermill.llm.licence_model import fit_licence_model
from offermill.llm.licences import scan_licences
from offermill.llm.line_dedup import remove_repeated_lines
from offermill.llm.mixing import mix_sources
from offermill.llm.packing import write_packed
from offermill.llm.tokenizer import Vocabulary
from offermill.llm.vector_search import quantize, top_inner_products
from offermill.llm.whitening import fit_whitening, whiten
from offermill.sources.scratch import create_scratch_folder
from offermill.sources.tables import read_table

# Sample 80% of the corpus's tokens, with near-uniform source weights and at most two epochs.
TRAINING_MIX = {"budget_share": 0.8, "target_entropy": 0.999, "max_epochs": 2.0}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix by temperature sampling of sources, one row per document draw."""
    return mix_sources(_read_documents(spark, data_dir), **TRAINING_MIX).select(
        "doc_id",
        "source",
        "n_tokens",
        "source_weight",
        "exponent",
        "epoch",
        "block",
        "mix_order",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family (or ``unknown``) and its licence notice paragraphs."""
    docs = _read_documents(spark, data_dir)
    scanned = scan_licences(docs, fit_licence_model(docs))
    return scanned.select("doc_id", "licence", "licence_probability", "notices")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 token ids and write them to storage."""
    path = f"{create_scratch_folder(spark)}/sequences"
    return write_packed(_read_documents(spark, data_dir), path, Vocabulary.load())


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% held-out split."""
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in the documents, with the position and similarity of each match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).drop(
        "text_hash"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors, vectors.where(col("vec_id") % 100 == 0), k=10)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(
        _read_documents(spark, data_dir), shared_lines=True
    )
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "removed_runs"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return similarity_groups(_read_documents(spark, data_dir))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th embedding by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", col("embedding").alias("vector"))
    queries = vectors.where(col("vec_id") % 20 == 0)
    return nearest_neighbours(build_graph_index(vectors), queries, k=20)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top 16 whitened components, fitted on distinct quantized vectors.

    Input components are quantized as ``floor(64 * x) + 1,000,000``. With ``n`` distinct vectors,
    ``deviation`` is ``n`` squared times a vector's squared distance from their mean. It is exact,
    and null on 64-bit overflow.
    """
    quantized = transform(quantize(col("embedding"), 64), lambda x: x + 1_000_000)
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantized.alias("vector")).dropna(
        subset="vector"
    )
    model = fit_whitening(vectors, 16)

    n = lit(model.n_vectors).cast("bigint")
    sums = lit(model.sums)
    diffs = zip_with("vector", sums, lambda x, s: try_multiply(n, zeroifnull(x)) - s)
    squares = transform(diffs, lambda diff: try_multiply(diff, diff))
    deviation = aggregate(squares, lit(0).cast("bigint"), try_add)
    explained = lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(vectors, model)
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            explained[col("place")].alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`training_triplets` on the embeddings table in ``data_dir``."""
    return training_triplets(read_table(spark, data_dir, "embeddings"))


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives for every 50th embedding, each with three lower-scored hard negatives."""
    vectors = embeddings.withColumn("vector", quantize(col("embedding"), 256))
    return mine_hard_negatives(vectors, vectors.where(col("vec_id") % 50 == 0))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)
