"""PCA whitening of embeddings using shifted CholeskyQR (Fukaya et al., 2020).

Forming the covariance of the centred rows X squares the condition number, so small eigenvalues are
lost to rounding error. This module factorises X as QR instead. Each pass applies triangular solves
with the existing factors, aggregates the Gram matrix of the result, and appends its Cholesky
factor. The first Gram matrix is shifted to make it positive definite; later passes correct for the
shift. The product of the factors is R, which has X's singular values and right singular vectors.

Q is never materialised. Each task emits only the upper triangle of its partial Gram matrix, and
nothing larger leaves the executors.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    floor,
    forall,
    get,
    lit,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from holdfast.functions.numbers import finite_or_null
from holdfast.llm.corpus import read_table
from holdfast.runtime import materialize

EPSILON = np.finfo(float).eps
MAX_PASSES = 5
SOLVE_BLOCK_SIZE = 16

# Once the Gram matrix is this close to the identity, one more factor makes Q orthonormal.
ORTHONORMALITY_TOLERANCE = 0.5

# The job quantises each entry c to the integer floor(QUANTUM * c) + OFFSET.
QUANTUM = 64
OFFSET = 1_000_000

_PCA_MODEL_SCHEMA = (
    "length int, count long, mean array<double>, components array<double>, "
    "variances array<double>, total_variance double"
)


@dataclass(frozen=True)
class PcaModel:
    """Principal components for vectors of the same dimension, in descending order of variance."""

    count: int
    mean: np.ndarray
    """Two rows that sum to the mean. The second compensates for rounding error in the first."""
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.mean[0] - self.mean[1])
            @ self.components.T
            / np.sqrt(self.variances)
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform, with one PCA model per vector dimension seen in training."""

    spaces: Mapping[int, PcaModel]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save losslessly as Parquet in a new folder, so later jobs apply the same transform."""
        rows = []
        for dim, model in self.spaces.items():
            arrays = [
                a.ravel().tolist()
                for a in (model.mean, model.components, model.variances)
            ]
            rows.append((dim, model.count, *arrays, model.total_variance))
        spark.createDataFrame(rows, _PCA_MODEL_SCHEMA).coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load a transform written by `save`."""
        models = {}
        rows = spark.read.schema(_PCA_MODEL_SCHEMA).parquet(folder).collect()
        for dim, count, mean, components, variances, total_variance in rows:
            matrices = [
                np.reshape(entries, (-1, dim)) for entries in (mean, components)
            ]
            models[dim] = PcaModel(
                count, *matrices, np.array(variances), total_variance
            )
        return cls(models)

    def transform(self, vector: Column | str) -> Column:
        """Whiten a vector column, returning null for invalid vectors and unseen dimensions."""
        models = self.spaces

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            chunks = [pa.nulls(1, pa.list_(pa.float64()))]
            start = 1
            take_indices = np.zeros(len(vectors), np.int64)
            for dim, indices, matrix in _group_by_dimension(vectors, models):
                whitened = models[dim].whiten(matrix)
                offsets = pa.array(
                    np.arange(len(indices) + 1) * whitened.shape[1], pa.int32()
                )
                chunks.append(pa.ListArray.from_arrays(offsets, whitened.ravel()))
                take_indices[indices], start = start + np.arange(
                    len(indices)
                ), start + len(indices)
            return pa.concat_arrays(chunks).take(take_indices)

        return arrow_udf(whiten_batch, "array<double>")(vector)

    def identity_errors(
        self, rows: DataFrame, vector: str = "embedding"
    ) -> dict[int, float]:
        """Return max |M - I| per vector dimension, where M is the whitened second-moment matrix.

        This measures numerical error on the training data and drift on new data.
        """
        transforms = {dim: model.whiten for dim, model in self.spaces.items()}
        return {
            dim: _distance_from_identity(gram[1:, 1:] / gram[0, 0])
            for dim, gram in _compute_gram_matrices(
                rows.select(vector), transforms
            ).items()
        }


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has only finite entries."""
    return coalesce(
        forall(vector, lambda entry: finite_or_null(entry).isNotNull()), lit(False)
    )


def fit_whitening(
    rows: DataFrame, vector: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit a whitening transform with the top `components` principal components (default: all).

    `rows` is scanned several times. Uses the population covariance (divisor n). Duplicate rows are
    included; vectors that are null, empty, or contain a null or non-finite entry are skipped. Each
    vector dimension gets its own model. Zero-variance directions cannot be whitened and are
    dropped, so a single distinct vector yields no components and empty input yields no models.
    Each component's largest-magnitude entry is positive; components of equal variance form an
    arbitrary orthonormal basis of their span. Other columns are ignored.
    """
    vectors = rows.select(vector)
    sums = _compute_gram_matrices(vectors, None, first_row_only=True)
    factors_by_dim = {
        dim: _TriangularFactors(int(s[0, 0]), s[0, 1:] / s[0, 0])
        for dim, s in sums.items()
    }
    for _ in range(MAX_PASSES):
        if unconverged := {
            dim: f.rows_of_q for dim, f in factors_by_dim.items() if not f.is_settled
        }:
            for dim, gram in _compute_gram_matrices(vectors, unconverged).items():
                factors_by_dim[dim].refine(gram)
    return Whitening(
        {dim: factors.space(components) for dim, factors in factors_by_dim.items()}
    )


@dataclass
class _TriangularFactors:
    """The Cholesky factors accumulated for vectors of the same dimension."""

    count: int
    mean: np.ndarray
    mean_error: np.ndarray | float = 0.0
    triangles: list[np.ndarray] = field(default_factory=list)
    is_settled: bool = False

    def rows_of_q(self, vectors: np.ndarray) -> np.ndarray:
        return reduce(
            solve_triangular, self.triangles, vectors - self.mean - self.mean_error
        )

    def refine(self, augmented_gram: np.ndarray) -> None:
        """Append the next factor, given the `_compute_gram_matrices` result for the current Q."""
        gram, dim = augmented_gram[1:, 1:], len(self.mean)
        if not np.isfinite(gram).all():
            raise OverflowError("The vectors' squares exceed the range of a double")
        norm = np.linalg.norm(gram, 2)
        shift = 0.0
        if self.triangles:
            self.is_settled = (
                np.linalg.norm(gram - np.eye(dim), 2) < ORTHONORMALITY_TOLERANCE
            )
        else:
            self.mean_error = augmented_gram[0, 1:] / self.count
            # Rounding errors of random sign grow with the square root of the row count.
            shift = 11 * dim * (np.sqrt(self.count) + dim + 1) * EPSILON * norm
        if not norm:
            self.triangles, self.is_settled = [gram], True
            return
        while True:
            try:
                return self.triangles.append(
                    np.linalg.cholesky(gram + shift * np.eye(dim)).T
                )
            except np.linalg.LinAlgError:
                shift = max(10 * shift, dim * EPSILON * norm)

    def space(self, components: int | None) -> PcaModel:
        r_factor = reduce(lambda acc, factor: factor @ acc, self.triangles)
        _, sigma, eigenvectors = np.linalg.svd(r_factor)
        variances = sigma**2 / self.count
        rank = np.count_nonzero(sigma > sigma[0] * len(sigma) * 100 * EPSILON)
        eigenvectors = eigenvectors[:rank][:components]
        max_entries = np.take_along_axis(
            eigenvectors, np.abs(eigenvectors).argmax(1)[:, None], 1
        )
        return PcaModel(
            self.count,
            np.stack([self.mean, self.mean_error]),
            eigenvectors * np.sign(max_entries),
            variances[: len(eigenvectors)],
            float(variances.sum()),
        )


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve Q @ `upper` = `rows` for Q by substitution, recursively halving wide systems."""
    if len(upper) > SOLVE_BLOCK_SIZE:
        half = len(upper) // 2
        left = solve_triangular(rows[:, :half], upper[:half, :half])
        right = solve_triangular(
            rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
        )
        return np.hstack([left, right])
    solution = np.array(rows, float, order="F")
    for j in range(len(upper)):
        solution[:, j] = (solution[:, j] - solution[:, :j] @ upper[:j, j]) / upper[j, j]
    return solution


def _compute_gram_matrices(
    vectors: DataFrame,
    transforms: Mapping[int, Callable] | None,
    first_row_only: bool = False,
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of the transformed vectors for each vector dimension.

    A column of ones is prepended, so the first row holds the count and the column sums. If
    `transforms` is None, vectors of every dimension are used untransformed.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams = defaultdict(float)
        for batch in batches:
            for dim, _, matrix in _group_by_dimension(batch.column(0), transforms):
                augmented = np.insert(
                    transforms[dim](matrix) if transforms else matrix, 0, 1, axis=1
                )
                grams[dim] += (
                    augmented[:, :1] if first_row_only else augmented
                ).T @ augmented
        for dim, gram in grams.items():
            i, j = np.triu_indices(gram.shape[0], m=gram.shape[1])
            entries = {
                "length": np.full(len(i), dim),
                "i": i,
                "j": j,
                "value": gram[i, j],
            }
            yield pa.record_batch(entries)

    partial_sums = vectors.mapInArrow(
        aggregate_partition, "length long, i long, j long, value double"
    )
    entries = partial_sums.groupBy("length", "i", "j").sum("value").toArrow()
    dims, i, j, values = (column.to_numpy() for column in entries.columns)
    grams = {}
    for dim in np.unique(dims).tolist():
        mask = dims == dim
        grams[dim] = gram = np.zeros((j[mask].max() + 1,) * 2)
        gram[i[mask], j[mask]] = gram[j[mask], i[mask]] = values[mask]
    return grams


def _group_by_dimension(
    vectors: pa.ListArray, selected_dims: Mapping[int, object] | None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, matrix) for the valid vectors of each selected dimension."""
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]).tolist():
        if selected_dims is None or dim in selected_dims:
            indices = np.flatnonzero(dims == dim)
            entries = vectors.take(indices).flatten().to_numpy(zero_copy_only=False)
            matrix = entries.astype(float).reshape(-1, dim)
            if (is_valid := np.isfinite(matrix).all(axis=1)).any():
                yield dim, indices[is_valid], matrix[is_valid]


def _distance_from_identity(matrix: np.ndarray) -> float:
    return float(np.abs(matrix - np.eye(len(matrix))).max(initial=0.0))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Quantise and whiten every embedding, fitting the transform on the deduplicated vectors.

    Each output row holds one coordinate, its component's explained variance ratio, the measured
    fit error, and `deviation`: n squared times the squared distance from the mean, or null on long
    overflow. Vectors with an entry too large to quantise are excluded.
    """
    x, vector_dim = col("x"), size("x")
    quantised = F.transform(
        "embedding",
        lambda c: when(F.abs(c) < 2.0**56, floor(QUANTUM * c.cast("double")) + OFFSET),
    )
    df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("x")
    )
    df = df.filter(is_valid_vector(x))
    distinct_df = materialize(df.select(x).distinct())
    whitening = fit_whitening(distinct_df, "x", components)
    errors = whitening.identity_errors(distinct_df, "x")

    # Subtracting the offset keeps these sums and their differences from n * x far from overflow.
    entries = distinct_df.select(vector_dim.alias("length"), posexplode(x))
    sums = defaultdict(list)
    totals = entries.groupBy("length", "pos").agg(try_sum(col("col") - OFFSET))
    for dim, _, total in sorted(totals.collect()):
        sums[dim].append(total)

    def lookup_by_dim(getter: Callable[[int, PcaModel], object], dtype: str) -> Column:
        cases = [
            when(vector_dim == d, lit(getter(d, m)))
            for d, m in whitening.spaces.items()
        ]
        return coalesce(
            *[column.cast(dtype) for column in cases], lit(None).cast(dtype)
        )

    n = lookup_by_dim(lambda _, model: model.count, "long")
    diffs = zip_with(
        x,
        lookup_by_dim(lambda dim, _: sums[dim], "array<long>"),
        lambda entry, total: try_subtract(try_multiply(n, entry - OFFSET), total),
    )
    zero = lit(0).cast("long")
    deviation = aggregate(diffs, zero, lambda acc, d: try_add(acc, try_multiply(d, d)))
    variance_ratios = lookup_by_dim(
        lambda _, m: (m.variances / m.total_variance).tolist(), "array<double>"
    )
    return (
        df.withColumns({"deviation": deviation, "coordinates": whitening.transform(x)})
        .select("*", posexplode("coordinates").alias("place", "whitened"))
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(variance_ratios, "place").alias("explained"),
            lookup_by_dim(lambda dim, _: errors[dim], "double").alias("identity_error"),
        )
    )
