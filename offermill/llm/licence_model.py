"""Calibrated logistic regression that predicts a paragraph's licence family from word n-grams."""

import random
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    split,
    xxhash64,
)

from offermill.llm.batches import from_bytes, search_sorted, segment_sums, to_bytes
from offermill.llm.licence_notices import (
    BOILERPLATE_SENTENCES,
    UNKNOWN,
    build_negative_examples,
    build_notice_templates,
)
from offermill.schemas import LONG, make_struct
from offermill.session import run_concurrently
from offermill.sources.scratch import materialize_with_stats
from offermill.sources.tables import create_small_table

MAX_NGRAM_SIZE = 3

# Lower-cases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    np.uint8,
)

_VARIANTS_PER_FAMILY = 240
_EXAMPLES_PER_PARTITION = 5000


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, lower-cased and without punctuation, and each word's text index."""
    data, offsets = to_bytes(texts)
    normalized = pc.replace_substring(
        from_bytes(_BYTE_NORMALIZATION_TABLE[data], offsets), "licence", "license"
    )
    tokens = pc.ascii_split_whitespace(normalized)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word), text_indices


class NgramFeatures:
    """Builds a word n-gram vocabulary from the given texts and maps other texts to feature ids."""

    def __init__(self, texts: Sequence[str]):
        texts = pa.array(texts, pa.string())
        self._words = split_words(texts)[0].unique()
        self._base = len(self._words) + 1
        if self._base**MAX_NGRAM_SIZE >= 2**63:
            raise ValueError("the notices have too many different words")
        self._keys = np.unique(
            np.concatenate([keys for keys, _ in self._ngrams(texts)])
        )

    def __len__(self) -> int:
        return len(self._keys)

    def is_phrase(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the features that are multi-word n-grams."""
        return self._keys[feature_ids] >= self._base

    def extract(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct feature ids as a flat array with per-text offsets."""
        flat_indices = []
        for keys, text_indices in self._ngrams(texts):
            is_known, feature_ids = search_sorted(self._keys, keys)
            flat_indices.append(text_indices[is_known] * len(self) + feature_ids)
        flat_indices = np.sort(np.concatenate(flat_indices))
        text_indices, feature_ids = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self)
        )
        return feature_ids, np.searchsorted(text_indices, np.arange(len(texts) + 1))

    def _ngrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield integer keys for the n-grams of known words, and their text indices."""
        words, text_indices = split_words(texts)
        word_ids = (
            pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
            + 1
        )
        word_ids = np.append(word_ids, 0)
        text_indices = np.append(text_indices, -1)
        starts = np.flatnonzero(word_ids)
        keys = np.zeros(len(starts), np.int64)
        for offset in range(MAX_NGRAM_SIZE):
            can_extend = (word_ids[starts + offset] > 0) & (
                text_indices[starts + offset] == text_indices[starts]
            )
            starts = starts[can_extend]
            keys = keys[can_extend] * self._base + word_ids[starts + offset]
            yield keys, text_indices[starts]


@dataclass(frozen=True)
class LicenceModel:
    """A softmax classifier over ``families`` (``UNKNOWN`` first), with each family's templates.

    ``calibration_error`` is the expected calibration error (ECE) on held-out templates.
    """

    families: list[str]
    features: NgramFeatures
    weights: np.ndarray
    intercepts: np.ndarray
    template_phrases: Mapping[str, list[frozenset[int]]]
    calibration_error: float = 0.0

    def logits(self, feature_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the logit of each paragraph (rows) for each family (columns)."""
        return segment_sums(self.weights[feature_ids], offsets) + self.intercepts

    def template_match(self, family: str, feature_ids: np.ndarray) -> float:
        """Return the highest fraction of phrases a paragraph covers among a family's templates."""
        feature_set = set(feature_ids.tolist())
        return max(
            (len(feature_set & t) / len(t) for t in self.template_phrases[family] if t),
            default=0.0,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    *,
    max_background_lines: int = 3000,
    max_background_bytes: int = 4 * 1024 * 1024,
    seed: int = 0,
) -> LicenceModel:
    """Fit a classifier that separates each family's ``notices`` from the others and corpus text.

    The notices, by default the built-in templates, are augmented with word dropout and surrounding
    text. The unknown class is trained on negated notices, hard negatives and whole corpus lines.
    The lines are sampled by hash within ``max_background_lines`` and ``max_background_bytes``,
    excluding any that resemble a notice. Probabilities are calibrated on a 20% holdout of the
    templates, using a second model trained without any of their variants. The corpus may be empty,
    and null texts are ignored.
    """
    notices = build_notice_templates() if notices is None else notices
    families = [UNKNOWN, *notices]
    featurizer = NgramFeatures(
        [text for templates in notices.values() for text in templates]
        + build_negative_examples()
    )
    template_phrases = {
        family: [
            frozenset(ids[featurizer.is_phrase(ids)].tolist())
            for ids in _extract_features_per_text(featurizer, templates)
        ]
        for family, templates in notices.items()
    }
    zero_weights = np.zeros((len(featurizer), len(families)), np.float32)
    model = LicenceModel(
        families, featurizer, zero_weights, np.zeros(len(families)), template_phrases
    )

    sampled_lines = _sample_background_lines(
        docs, max_background_lines, max_background_bytes, seed
    )
    background_lines = [
        line
        for line, feature_ids in zip(
            sampled_lines, _extract_features_per_text(featurizer, sampled_lines)
        )
        if all(model.template_match(family, feature_ids) < 0.5 for family in notices)
    ]
    train = []
    holdout = []
    always_in_train = {"", *(templates[0] for templates in notices.values())}
    for template, text, family in _generate_examples(
        notices, background_lines, random.Random(seed)
    ):
        is_train = template in always_in_train or zlib.crc32(template.encode()) % 5
        (train if is_train else holdout).append((text, families.index(family)))
    spark = docs.sparkSession
    fit_jobs = [
        partial(_fit_classifier, spark, model, examples)
        for examples in (train + holdout, train)
    ]
    return _calibrate_model(*run_concurrently(spark, fit_jobs), holdout)


def _sample_background_lines(
    docs: DataFrame, limit: int, max_bytes: int, seed: int
) -> list[str]:
    """Sample one whole line from each of the lowest-hashing documents, within the given limits."""
    sample_key = xxhash64(lit(seed), "doc_id", "text")
    # Pre-filter by hash; otherwise every partition would send its own top ``limit`` lines.
    is_sampled = sample_key / 2.0**64 + 0.5 < 2 * limit / max(docs.count(), 1)
    lines = split("text", "\n")
    line = lines[pmod("draw", size(lines)).cast("int")]
    sampled_docs = docs.where(col("text").isNotNull() & is_sampled).select(
        sample_key.alias("draw"), "text"
    )
    candidates = materialize_with_stats(
        sampled_docs.select("draw", make_valid_utf8(line).alias("line")).distinct()
    )
    top_candidates = candidates.df.orderBy("draw").limit(limit)
    selected_keys = []
    for key, n_bytes in top_candidates.select("draw", octet_length("line")).collect():
        if n_bytes <= max_bytes:
            selected_keys.append((key,))
            max_bytes -= n_bytes
    selected_keys_df = create_small_table(
        docs.sparkSession, selected_keys, make_struct(draw=LONG)
    )
    rows = candidates.df.join(selected_keys_df, "draw").collect()
    candidates.release()
    return sorted({row.line for row in rows})


def _generate_examples(
    notices: Mapping[str, Sequence[str]],
    background_lines: list[str],
    rng: random.Random,
) -> Iterator[tuple[str, str, str]]:
    """Yield ``(template, text, family)`` examples, both verbatim and augmented."""

    def sample_context() -> str:
        return rng.choice(
            rng.choices(
                [[""], background_lines or [""], BOILERPLATE_SENTENCES], [6, 3, 1]
            )[0]
        )

    yield from ((line, line, UNKNOWN) for line in ["", *background_lines])
    for family, templates in {**notices, UNKNOWN: build_negative_examples()}.items():
        yield from ((template, template, family) for template in templates)
        for template in islice(
            cycle(templates), max(_VARIANTS_PER_FAMILY, 2 * len(templates))
        ):
            # Skip word dropout for negatives: dropping "not" would turn one into a real notice.
            words = [
                word
                for word in template.split()
                if family == UNKNOWN or rng.random() > 0.04
            ]
            yield template, " ".join(
                [sample_context(), *words, sample_context()]
            ), family


def _extract_features_per_text(
    featurizer: NgramFeatures, texts: Sequence[str]
) -> list[np.ndarray]:
    feature_ids, offsets = featurizer.extract(pa.array(texts, pa.string()))
    return np.split(feature_ids, offsets[1:])[:-1]


def _fit_classifier(
    spark: SparkSession, model: LicenceModel, examples: list[tuple[str, int]]
) -> LicenceModel:
    texts, labels = zip(*examples)
    counts = Counter(
        zip(
            labels,
            (
                tuple(ids.tolist())
                for ids in _extract_features_per_text(model.features, texts)
            ),
        )
    )
    rows = [
        (
            float(label),
            SparseVector(len(model.features), feature_ids, np.ones(len(feature_ids))),
            float(n),
        )
        for (label, feature_ids), n in counts.items()
    ]
    train_df = spark.createDataFrame(rows, ["label", "features", "n"])
    lr_model = LogisticRegression(
        family="multinomial",
        weightCol="n",
        regParam=1e-4,
        standardization=False,
        maxIter=60,
    ).fit(train_df.coalesce(len(rows) // _EXAMPLES_PER_PARTITION + 1))
    weights = np.ascontiguousarray(lr_model.coefficientMatrix.toArray().T, np.float32)
    return replace(
        model, weights=weights, intercepts=lr_model.interceptVector.toArray()
    )


def _calibrate_model(
    model: LicenceModel, train_split_model: LicenceModel, holdout: list[tuple[str, int]]
) -> LicenceModel:
    """Calibrate ``model`` with temperature scaling and an unknown-class bias.

    Both are grid-searched to minimize the log loss of ``train_split_model`` on ``holdout``.
    """
    texts, labels = zip(*holdout)
    logits = train_split_model.logits(*model.features.extract(pa.array(texts)))
    is_unknown = np.arange(len(model.families)) == 0

    def log_loss(params: tuple[float, float]) -> float:
        temperature, unknown_bias = params
        probabilities = softmax(logits / temperature + unknown_bias * is_unknown)
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    param_grid = product(
        np.geomspace(0.25, 4, 17).tolist(), np.linspace(-3, 3, 13).tolist()
    )
    temperature, unknown_bias = min(param_grid, key=log_loss)
    intercepts = model.intercepts / temperature + unknown_bias * is_unknown
    probabilities = softmax(logits / temperature + unknown_bias * is_unknown)
    confidence = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    bin_errors = np.bincount(
        np.minimum(10 * confidence, 9).astype(int), confidence - is_correct
    )
    return replace(
        model,
        weights=model.weights / temperature,
        intercepts=intercepts,
        calibration_error=float(np.abs(bin_errors).sum() / len(labels)),
    )
