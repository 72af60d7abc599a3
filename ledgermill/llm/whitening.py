"""PCA whitening of embeddings without materializing their covariance matrix.

Tasks centre their vectors and multiply a thin block by the covariance as `X.T @ (X @ block) / n`, and
`jacobi_davidson` finds the leading components from these products. Each task holds one batch in memory, and the
driver holds a few blocks of `dimension` rows.

A vector is *valid* if it is neither null nor empty and all its entries are finite. If such vectors differ in length,
the most common length is the dimension (the larger on a tie), and vectors of any other length are also invalid.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, forall, size, struct

from ledgermill.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    get_byte_buffer,
    slice_batch,
    sum_over_tasks,
)
from ledgermill.llm.jacobi_davidson import compute_leading_eigenpairs
from ledgermill.llm.stages import materialize_and_count
from ledgermill.scratch import scratch_scope

# Components below this fraction of the largest variance are indistinguishable from rounding error.
MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `rows` vectors, with unit `components` as columns, by descending `variances`.

    The mean is `origin + offset`. Subtracting the two separately keeps full precision for vectors far from zero.
    `total_variance` is the trace of the covariance V, and `residuals` are the norms of `V @ v - variance * v`.
    """

    rows: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    residuals: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin - self.offset) @ (
            self.components / np.sqrt(self.variances)
        )

    def to_json(self) -> str:
        """Serialize the model losslessly, so that new vectors can be whitened exactly like the training vectors."""
        return json.dumps(vars(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "Whitening":
        fields = {
            name: np.array(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        fields["components"] = fields["components"].reshape(
            len(fields["origin"]), len(fields["variances"])
        )
        return cls(**fields)


def _is_finite(vector: str) -> Column:
    return forall(vector, lambda entry: F.abs(entry.cast("double")) < float("inf")) & (
        size(vector) > 0
    )


def filter_valid_vectors(
    df: DataFrame, vector: str = "embedding"
) -> tuple[DataFrame, int]:
    """Return the rows with a valid `vector` and the vector dimension, which is 0 if there are none."""
    finite_df = df.filter(_is_finite(vector))
    length_counts = finite_df.groupBy(size(vector).alias("length")).agg(
        count("*").alias("rows")
    )
    dimension = (
        length_counts.agg(F.max(struct("rows", "length"))["length"]).first()[0] or 0
    )
    return finite_df.filter(size(vector) == dimension), dimension


def _iter_matrices(arrays: Iterator[pa.Array], dimension: int) -> Iterator[np.ndarray]:
    for array in arrays:
        for part in slice_batch(pa.record_batch({"vector": array}), "vector"):
            yield part["vector"].flatten().to_numpy().reshape(part.num_rows, dimension)


class _CentredVectors:
    """Valid vectors materialized as raw doubles for repeated passes, with aggregations over their centred values."""

    def __init__(self, valid_df: DataFrame, vector: str, dimension: int):
        def pack_vectors(batches: Batches) -> Batches:
            for matrix in _iter_matrices((batch[0] for batch in batches), dimension):
                yield pa.record_batch(
                    {
                        "doubles": to_binary_array(
                            matrix.ravel(), np.arange(len(matrix) + 1) * dimension
                        )
                    }
                )

        packed_df = valid_df.select(col(vector).cast("array<double>")).mapInArrow(
            pack_vectors, "doubles binary"
        )
        self.table, self.rows = materialize_and_count(packed_df)
        self.origin = self.offset = np.zeros(dimension)
        self.origin = self._mean(lambda vectors: vectors.sum(axis=0), (dimension,))
        moments = self._mean(
            lambda centred: np.stack(
                [centred.sum(axis=0), np.square(centred).sum(axis=0)]
            ),
            (2, dimension),
        )
        self.offset = moments[0]
        self.total_variance = float(np.sum(moments[1] - moments[0] ** 2))

    def _mean(
        self, sum_fn: Callable[[np.ndarray], np.ndarray], shape: tuple
    ) -> np.ndarray:
        origin, offset = self.origin, self.offset

        def iter_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
            for part in (
                part
                for batch in batches
                for part in slice_batch(batch, "doubles", 1 << 21)
            ):
                yield sum_fn(
                    get_byte_buffer(part["doubles"])[0]
                    .view(np.float64)
                    .reshape(-1, len(origin))
                    - origin
                    - offset
                )

        return sum_over_tasks(self.table, iter_partial_sums, shape) / self.rows

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        return self._mean(lambda centred: centred.T @ (centred @ block), block.shape)


def fit_whitening(
    df: DataFrame, components: int, vector: str = "embedding", **solver_options
) -> Whitening:
    """Fit the leading `components` of the population covariance (divisor n) of all valid vectors, to double precision.

    Duplicate rows all count. Fewer components are returned if the covariance has lower rank, and none for empty
    input, a single row or identical rows. Each component's largest-magnitude entry is positive; for equal variances,
    any orthogonal basis is valid. `solver_options` are passed to `compute_leading_eigenpairs`.
    """
    if components < 1:
        raise ValueError("At least one component must be asked for.")
    valid_df, dimension = filter_valid_vectors(df, vector)
    if not dimension:
        return Whitening(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0
        )
    with scratch_scope():
        vectors = _CentredVectors(valid_df, vector, dimension)
        eigenpairs = compute_leading_eigenpairs(
            vectors.covariance_times, dimension, components, **solver_options
        )
    # Even identical vectors differ from their computed mean by its rounding error.
    noise_floor = np.sum(np.square(np.spacing(vectors.offset)))
    is_significant = eigenpairs.values > max(
        MIN_VARIANCE_RATIO * eigenpairs.values[0], noise_floor / MIN_VARIANCE_RATIO
    )
    variances, axes, residuals = (array[..., is_significant] for array in eigenpairs)
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    return Whitening(
        vectors.rows,
        vectors.origin,
        vectors.offset,
        axes,
        variances,
        residuals,
        vectors.total_variance,
    )


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Keep the rows with a finite `vector` of the model's dimension and add the `whitened` array column."""
    dimension, num_components = model.components.shape

    @arrow_udf("array<double>")
    def whitened(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrix in _iter_matrices(arrays, dimension):
            yield to_list_array(
                model.apply(matrix).ravel(), np.arange(len(matrix) + 1) * num_components
            )

    valid_df = df.filter(_is_finite(vector) & (size(vector) == dimension))
    # Marked nondeterministic only to stop Spark from duplicating the UDF call in downstream filters.
    return valid_df.withColumn(
        "whitened", whitened.asNondeterministic()(col(vector).cast("array<double>"))
    )


def identity_error(df: DataFrame, vector: str = "whitened") -> float:
    """Return the maximum absolute deviation of the covariance from the identity, or 0 if no vector is valid."""
    valid_df, dimension = filter_valid_vectors(df, vector)
    if not dimension:
        return 0.0
    with scratch_scope():
        identity = np.eye(dimension)
        return float(
            np.abs(
                _CentredVectors(valid_df, vector, dimension).covariance_times(identity)
                - identity
            ).max()
        )
