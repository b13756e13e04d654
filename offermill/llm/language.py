"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that follow them. A text is
assigned to the language whose static tree encodes it in the fewest bits.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    create_map,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from offermill.llm.batches import (
    search_sorted,
    segment_sums,
    split_batches,
    iter_text_slices,
    to_bytes,
)
from offermill.llm.documents import unnest_columns, sanitize_text, nest_columns
from offermill.sources.scratch import materialize_with_stats

UNDETERMINED = "und"

# Extra bits allowed above a language's rate limit, so one unusual word does not reject a short text.
SLACK_BITS = 64

# Each n-gram (a context plus the next byte) must fit in one signed 64-bit integer.
MAX_ORDER = 6

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_NGRAM_COUNT_SCHEMA = "lang string, is_aside boolean, gram long, n long"


@dataclass(frozen=True)
class _ContextLevel:
    """Code lengths for all contexts of one length: per observed next byte, and per escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """PPM statistics for one language, using escape method C with exclusion.

    A context's escape count is its number of distinct next bytes. After an escape, those bytes are
    excluded from the shorter context. Because the statistics are static, the gain from exclusion
    is precomputed and included in the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        lower_order_ngrams = np.zeros(1, np.int64)
        lower_order_probs = np.array([1 / 256])
        for depth in range(order + 1):
            keys, key_indices = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            key_counts = np.bincount(key_indices, counts)
            contexts, context_indices = np.unique(keys >> 8, return_inverse=True)
            escape_counts = np.bincount(context_indices)
            context_totals = np.bincount(context_indices, key_counts) + escape_counts
            excluded_probs = lower_order_probs[
                np.searchsorted(lower_order_ngrams, _last_bytes(keys, depth))
            ]
            escape_probs = (
                escape_counts
                / context_totals
                / (1 - np.bincount(context_indices, excluded_probs))
            )
            probs = key_counts / context_totals[context_indices]
            self.levels.append(
                _ContextLevel(keys, -np.log2(probs), contexts, -np.log2(escape_probs))
            )
            lower_order_ngrams = keys
            lower_order_probs = probs

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            keys = _last_bytes(ngrams[pending], depth + 1)
            is_predicted, positions = search_sorted(level.grams, keys)
            bits[pending[is_predicted]] += level.gram_bits[positions]
            pending = pending[~is_predicted]
            is_escape, positions = search_sorted(
                level.contexts, keys[~is_predicted] >> 8
            )
            bits[pending[is_escape]] += level.escape_bits[positions]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Context trees keyed by language, in alphabetical order.

    ``usual_rates`` holds each language's bits per byte on a 20% holdout of its texts, under a tree
    trained on the rest. Languages with an empty training or holdout split are omitted from it.
    """

    order: int
    trees: Mapping[str, ContextTree]
    usual_rates: Mapping[str, float]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        bits_by_language = (
            tree.code_lengths(distinct_ngrams)[ngram_indices]
            for tree in self.trees.values()
        )
        return np.column_stack(
            [segment_sums(bits, offsets) for bits in bits_by_language]
        )

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, posterior (uniform prior) and bits per byte."""
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        languages = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte = min_bits / np.maximum(
            pc.binary_length(texts).fill_null(0).to_numpy(), 1
        )
        field_names = ["lang_pred", "score", "bits_per_byte"]
        return pa.StructArray.from_arrays(
            [languages, posterior, bits_per_byte], field_names
        )


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    order: int = 4,
    max_training_bytes: int = 16 * 1024 * 1024,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a tree per ``lang`` on lower-cased ``text``, with contexts of up to ``order`` bytes.

    ``max_training_bytes`` bounds the model size and is split evenly across languages. Each samples
    whole texts in hash order until its budget is used. Texts are deduplicated, and rows without a
    language or text are ignored. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    counts = (
        _sample_training_texts(labelled_docs, max_training_bytes, max_languages)
        .withColumn("is_aside", pmod(F.hash("text"), 5) == 0)
        .mapInArrow(partial(_count_ngrams, order=order), _NGRAM_COUNT_SCHEMA)
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum(expr("if(is_aside, n, 0)")).alias("n_aside"))
        .toArrow()
    )
    trees, holdout_rates = {}, {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams, n_total, n_holdout = (
            language_counts[name].to_numpy() for name in ("gram", "n", "n_aside")
        )
        trees[language] = ContextTree(ngrams, n_total, order)
        if 0 < n_holdout.sum() < n_total.sum():
            train_tree = ContextTree(
                ngrams[n_total > n_holdout],
                (n_total - n_holdout)[n_total > n_holdout],
                order,
            )
            holdout_rates[language] = float(
                np.average(train_tree.code_lengths(ngrams), weights=n_holdout)
            )
    return LanguageModel(order, trees, holdout_rates)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte``, computed from each row's text.

    A text that is null or has no letters gets ``und``, score 0 and a null rate, as does every text
    if the model has no languages. Ties are broken alphabetically. Rows are classified
    independently, so duplicates and null ids are kept; existing result columns are overwritten.
    Long texts are not truncated, and empty input produces no rows.
    """
    prediction = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    if model.trees:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

        @arrow_udf(_PREDICTION_SCHEMA)
        def classify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.classify(texts[s])
                    for s in iter_text_slices(texts)
                ]
            )

        # Mark the UDF nondeterministic, or a filter on the prediction would evaluate it twice.
        model_prediction = classify.asNondeterministic()(sanitize_text())
        prediction = when(col("text").rlike(r"\p{L}"), model_prediction).otherwise(
            prediction
        )
    scored_docs = nest_columns(docs, verdict=prediction)
    field_names = scored_docs.schema["verdict"].dataType.names
    return unnest_columns(
        scored_docs, **{name: col("verdict")[name] for name in field_names}
    )


def filter_by_language_prediction(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.6,
    max_bits_per_byte: float = 8.0,
    max_rate_ratio: float = 2.5,
) -> DataFrame:
    """Drop documents with no identifiable language, and fill null ``lang`` with the prediction.

    A document is dropped if it is ``und``, scores below ``min_score``, or compresses so poorly that
    it must be noise or an unknown language: above ``max_bits_per_byte``, or above
    ``max_rate_ratio`` times its language's usual rate plus ``SLACK_BITS`` per text.
    """
    scored_docs = identify_languages(nest_columns(docs, text=col("text")), model)
    rate_map = create_map(
        *[lit(item) for entry in model.usual_rates.items() for item in entry]
    )
    usual_rate = rate_map.cast("map<string, double>")[col("lang_pred")]
    rate_limit = max_rate_ratio * usual_rate + try_divide(
        lit(SLACK_BITS), octet_length("text")
    )
    is_within_limit = col("bits_per_byte") <= least(rate_limit, lit(max_bits_per_byte))
    valid_docs = scored_docs.where((col("score") >= min_score) & is_within_limit)
    return unnest_columns(valid_docs, lang=coalesce("row.lang", "lang_pred"))


def _sample_training_texts(
    labelled_docs: DataFrame, max_bytes: int, max_languages: int
) -> DataFrame:
    valid_docs = labelled_docs.where(col("lang").isNotNull() & (col("text") != ""))
    texts = valid_docs.select(col("lang").cast("string"), "text")
    n_bytes = octet_length("text")
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    language_stats = materialize_with_stats(
        texts.groupBy("lang").agg(
            F.sum(n_bytes).alias("n"), F.min(sample_key).alias("low")
        )
    )
    if language_stats.n_rows > max_languages:
        raise ValueError(f"{language_stats.n_rows} labels are too many to be languages")
    byte_budget = max_bytes / max(language_stats.n_rows, 1)
    # Pre-filter to about twice the budget, so the exact cutoff sorts a bounded window partition.
    return (
        texts.join(broadcast(language_stats.df), "lang")
        .where(sample_key <= col("low") + 2 * byte_budget / col("n"))
        .select("lang", sanitize_text())
        .distinct()
        .withColumn(
            "filled",
            F.sum(n_bytes).over(Window.partitionBy("lang").orderBy(sample_key, "text")),
        )
        .where(col("filled") - n_bytes < byte_budget)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for language, is_holdout in product(
            batch["lang"].unique(), batch["is_aside"].unique()
        ):
            language_rows = batch.filter(pc.equal(batch["lang"], language))
            texts = language_rows["text"].filter(
                pc.equal(language_rows["is_aside"], is_holdout)
            )
            ngrams, counts = pc.value_counts(_extract_ngrams(texts, order)[0]).flatten()
            key_columns = [
                pa.repeat(key, len(ngrams)) for key in (language, is_holdout)
            ]
            yield pa.record_batch(
                [*key_columns, ngrams, counts], ["lang", "is_aside", "gram", "n"]
            )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each lower-cased byte with the preceding ``order`` bytes, left-padding with spaces."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    starts = offsets[:-1][np.diff(offsets) > 0]
    packed = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        packed[:, lag] = data
        data = np.roll(data, 1)
        data[starts] = ord(" ")
    return packed.view("<i8").ravel(), offsets


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)
