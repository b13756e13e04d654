"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Each task computes partial covariance sums. Only the aggregated matrix, whose size depends solely on
the embedding dimension, is collected to the driver, where its eigenvectors are computed in single
precision and then refined.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode
from pyspark.sql.types import IntegralType

from offermill.llm.documents import unnest_columns, nest_columns
from offermill.llm.eigen import compute_eigenpairs
from offermill.llm.vectors import as_matrix, finite_doubles
from offermill.sources.scratch import materialize_with_stats
from offermill.sources.tables import create_name_table


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. ``components`` has one unit-norm column per eigenvalue.

    ``sums`` holds the per-dimension totals of the ``n_vectors`` training vectors, and is exact for
    integer input. ``mean_error`` corrects the rounding error of their mean, which matters for data
    far from the origin. ``identity_error`` is the maximum absolute difference between the identity
    matrix and the covariance of the whitened training vectors, measured in a separate pass.
    """

    n_vectors: int
    sums: Sequence[int | float]
    mean_error: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / (self.total_variance or 1.0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly to a new path, for reuse on later vectors and queries."""
        payload = json.dumps(asdict(self), default=np.ndarray.tolist)
        create_name_table(spark, "value", [payload]).coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        fields = json.loads(spark.read.text(path).first().value)
        arrays = {
            key: np.array(fields[key])
            for key in ("mean_error", "eigenvalues", "components")
        }
        return cls(**fields | arrays)

    def apply(self, vector: Column) -> Column:
        """Whiten a vector, returning null if it is null or has a null or non-finite element."""
        mean = _mean(self.sums, self.n_vectors)
        mean_error = self.mean_error
        projection = self.components / np.sqrt(self.eigenvalues)

        def project(vectors: pa.Array) -> pa.Array:
            whitened = (as_matrix(vectors, len(mean)) - mean - mean_error) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        # Truncation is safe: extra dimensions were implicitly zero in training, so have no weight.
        return arrow_udf(project, "array<double>")(
            F.slice(finite_doubles(vector), 1, len(mean))
        )


def fit_whitening(
    df: DataFrame, n_components: int | None = None, *, distinct: bool = True
) -> Whitening:
    """Fit a whitening model on the ``vector`` column with the top ``n_components`` (default: all).

    Uses the population covariance, centring the vectors before multiplying them. With ``distinct``,
    vectors are deduplicated first. Components whose variance is within rounding error are dropped,
    so small inputs yield fewer components, and a single vector or an empty table yields none.
    Repeated eigenvalues get an arbitrary orthonormal basis.

    Vectors that are null or contain a null or non-finite element are skipped. Shorter vectors are
    zero-padded, and other columns are ignored.
    """
    vectors = df.select("vector").where(finite_doubles(col("vector")).isNotNull())
    train = materialize_with_stats(vectors.distinct() if distinct else vectors)
    sums = _dimension_sums(train.df)
    mean_error, covariance = _compute_moments(train.df, _mean(sums, train.n_rows))
    eigvals, eigvecs = compute_eigenpairs(covariance)
    tolerance = 16 * len(eigvals) * np.finfo(float).eps * eigvals[0]
    top = np.flatnonzero(eigvals > abs(tolerance))[:n_components]
    variance = float(covariance.trace())
    model = Whitening(
        train.n_rows, sums, mean_error, eigvals[top], eigvecs[:, top], variance
    )

    whitened = train.df.select(model.apply(col("vector")).alias("vector"))
    deviations = _compute_moments(whitened, np.zeros(len(top)))[1] - np.eye(len(top))
    train.release()
    return replace(model, identity_error=float(np.abs(deviations).max(initial=0)))


def whiten(df: DataFrame, model: Whitening) -> DataFrame:
    """Add or replace a ``whitened`` column computed from ``vector``. No rows are dropped."""
    return unnest_columns(
        nest_columns(df, vector=col("vector")), whitened=model.apply(col("vector"))
    )


def _dimension_sums(vectors: DataFrame) -> list[int | float]:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    sum_expr = F.sum(col("col").cast("decimal(38, 0)" if is_integral else "double"))
    sums = sorted(
        vectors.select(posexplode("vector")).groupBy("pos").agg(sum_expr).collect()
    )
    return [int(total) if is_integral else total for _, total in sums] or [0]


def _mean(sums: Sequence[int | float], n_vectors: int) -> np.ndarray:
    return np.array([total / max(n_vectors, 1) for total in sums])


def _compute_moments(
    vectors: DataFrame, approx_mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of the vectors' mean from ``approx_mean``, and their covariance matrix."""
    size = len(approx_mean) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            centred = as_matrix(batch["vector"], len(approx_mean)) - approx_mean
            # Append a column of ones so the same matrix product also yields the sums and the count.
            padded = np.pad(centred, ((0, 0), (0, 1)), constant_values=1)
            gram += padded.T @ padded
        indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": indices, "product": gram.ravel()[indices]})

    doubles = vectors.select(col("vector").cast("array<double>"))
    partial_sums = doubles.mapInArrow(compute_partial_gram, "cell long, product double")
    indices, totals = partial_sums.groupBy("cell").sum("product").toArrow().columns
    upper = np.bincount(indices.to_numpy(), totals.to_numpy(), size**2).reshape(
        size, size
    )
    if not np.isfinite(upper).all():
        raise OverflowError(
            "the vectors are too large for a covariance in double precision"
        )
    moments = (upper + np.triu(upper, 1).T) / max(upper[-1, -1], 1)
    return moments[-1, :-1], moments[:-1, :-1] - np.outer(
        moments[-1, :-1], moments[-1, :-1]
    )
