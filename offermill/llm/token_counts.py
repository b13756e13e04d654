"""Token totals by source, language and tokenizer version, updated incrementally from changes.

Each batch tokenizes only the changed rows, so the corpus is never rescanned.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    raise_error,
)

from offermill.llm.batches import iter_text_slices, to_list_array
from offermill.llm.documents import sanitize_text
from offermill.llm.tokenizer import ColumnEncoder, Vocabulary
from offermill.sources.filesystem import glob

# Sign of each change type's contribution to the totals. An update has a before and an after row.
CHANGE_TYPE_SIGNS = {"insert": 1, "delete": -1, "update_before": -1, "update_after": 1}

GROUP_KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")


def to_change_records(docs: DataFrame, change_type: str) -> DataFrame:
    """Convert documents to change records of a type listed in ``CHANGE_TYPE_SIGNS``."""
    return docs.select(lit(change_type).alias("change_type"), "source", "lang", "text")


def compute_count_deltas(
    changes: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Aggregate ``(change_type, source, lang, text)`` rows into count deltas for each vocabulary.

    A null source or language forms its own group, and a null or empty text counts as a document
    with zero tokens. Rows are not deduplicated. Rows with a null change type are skipped, and any
    other type not in ``CHANGE_TYPE_SIGNS`` raises an error. Long texts are not truncated, empty
    input produces no deltas, and other columns are ignored.
    """
    change_type = col("change_type")
    text = sanitize_text()
    sign_map = create_map(
        *[lit(item) for entry in CHANGE_TYPE_SIGNS.items() for item in entry]
    )
    sign = coalesce(
        sign_map[change_type],
        raise_error(concat(lit("unknown change type: "), change_type)),
    )
    counts_by_version = map_from_arrays(
        lit([vocabulary.version for vocabulary in vocabularies]),
        _count_tokens(changes.sparkSession, vocabularies, text),
    )
    doc_counts = changes.where(change_type.isNotNull()).select(
        col("source").cast("string"),
        col("lang").cast("string"),
        sign.cast("bigint").alias("n_docs"),
        coalesce(octet_length(text), lit(0)).alias("n_bytes"),
        explode(counts_by_version).alias("tokenizer_version", "n_tokens"),
    )
    signed_measures = {
        name: col("n_docs") * col(name) for name in ("n_tokens", "n_bytes")
    }
    return _sum_measures(doc_counts.withColumns(signed_measures))


class TokenRollup:
    """Totals stored in a folder, with one version per committed batch. Supports a single writer.

    Each version stores the batch's deltas and the resulting totals. It becomes visible once the
    totals' ``_SUCCESS`` marker is written, so no directory rename is needed. An interrupted batch
    therefore does not affect the totals, and a replayed batch is detected from the version name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Commit a batch from :func:`compute_count_deltas`, or return False if already committed.

        A replayed batch is not evaluated, and an empty batch is committed like any other. Sums are
        commutative, so batches may arrive in any order. A total can be temporarily negative when a
        delete arrives before its insert.
        """
        if self._versions(_hash_batch_id(batch_id)):
            return False
        spark, versions = self._spark, self._versions()
        version_name = (
            f"{len(versions):010d}-{uuid.uuid4().hex}-{_hash_batch_id(batch_id)}"
        )
        version_path = f"{self._folder}/versions/{version_name}"
        _sum_measures(deltas).write.parquet(f"{version_path}/deltas")
        if self._versions() != versions:
            raise RuntimeError(f"another writer has changed {self._folder}")
        input_paths = [
            f"{version_path}/deltas",
            *[f"{latest}/totals" for latest in versions[-1:]],
        ]
        totals = _sum_measures(
            reduce(DataFrame.unionByName, map(spark.read.parquet, input_paths))
        )
        writer = totals.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{version_path}/totals")
        return True

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the latest totals, or those as of the given batch. All-zero groups are omitted."""
        versions = self._versions("*" if as_of is None else _hash_batch_id(as_of))
        if versions:
            return self._spark.read.parquet(f"{versions[-1]}/totals")
        if as_of is not None:
            raise KeyError(f"no batch {as_of!r} has been committed")
        key_cols = [lit(None).cast("string").alias(name) for name in GROUP_KEYS]
        return self._spark.range(0).select(
            *key_cols, *[col("id").alias(name) for name in MEASURES]
        )

    def _versions(self, batch_hash: str = "*") -> list[str]:
        markers = glob(
            self._spark, f"{self._folder}/versions/*-{batch_hash}/totals/_SUCCESS"
        )
        return [marker.removesuffix("/totals/_SUCCESS") for marker in markers]


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()[:32]


def _sum_measures(df: DataFrame) -> DataFrame:
    sums = df.groupBy(*GROUP_KEYS).agg(*[F.sum(name).alias(name) for name in MEASURES])
    return sums.where(greatest(*map(F.abs, MEASURES)) > 0)


def _count_tokens(
    spark: SparkSession, vocabularies: Sequence[Vocabulary], text: Column
) -> Column:
    """Return an array column with the text's token count for each vocabulary."""
    broadcast_vocabularies = spark.sparkContext.broadcast(vocabularies)

    @arrow_udf("array<bigint>")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = [
            ColumnEncoder(vocabulary) for vocabulary in broadcast_vocabularies.value
        ]
        for texts in batches:
            counts = np.zeros((len(texts), len(encoders)), np.int64)
            for row_slice in iter_text_slices(texts):
                counts[row_slice] = np.column_stack(
                    [encoder.count(texts[row_slice]) for encoder in encoders]
                )
            yield to_list_array(
                counts.ravel(), np.arange(len(texts) + 1) * len(encoders)
            )

    return count_tokens(text)
