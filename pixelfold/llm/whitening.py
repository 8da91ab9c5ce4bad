"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Fitting takes two passes over the distinct vectors, one for the mean and one for the covariance. Both compute partial
sums per task and combine them by tree aggregation. Only the covariance matrix, whose size is independent of the row
count, is decomposed on a single node (see ``spectral``). The resulting whitening matrix is broadcast.

A few very large outliers can cause all other components to be lost to rounding error in the covariance matrix. These
are recovered by an additional pass in the orthogonal complement of the dominant components.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pixelfold.llm.batches import (
    WorkerCache,
    make_struct_udf,
    settle,
    split_batches,
    with_struct_fields,
)
from pixelfold.llm.lists import sizes_to_offsets
from pixelfold.llm.spectral import NOISE, leading_eigenpairs
from pixelfold.training.sums import Sums, sum_batches

# Limits the per-task partial sums and the broadcast matrix to 128 MB each.
MAX_DIMENSIONS = 4096

# Bytes of vector data that a task processes per matrix multiplication.
PRODUCT_BYTES = 2**24

# A variance at this fraction of the covariance matrix's trace is accurate to about seven digits.
MIN_VARIANCE_RATIO = 1e-8


class Projection(NamedTuple):
    """Stores the mean as ``origin + remainder / count`` so that large integers are centred without precision loss."""

    count: int
    origin: np.ndarray
    remainder: np.ndarray
    matrix: np.ndarray | None = None

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin) - self.remainder / self.count

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre(vectors) @ self.matrix


class WhiteningModel(NamedTuple):
    """A fitted model: the materialised distinct vectors, their ``projection`` and the per-component ``variances``."""

    fitted: DataFrame
    projection: Projection
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def is_valid_vector(vector: Column | str, limit: float = np.inf) -> Column:
    """Check that a vector is non-null and holds only numbers with magnitude below ``limit``. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < limit), F.lit(False)
    )


def _valid_vectors_or_null(df: DataFrame, column: str) -> Column:
    """Cast valid vectors to 64-bit arrays and the rest to null. Integers are bounded so subtraction cannot overflow."""
    if isinstance(df.select(column).schema[0].dataType.elementType, IntegralType):
        return F.when(
            is_valid_vector(column, 2.0**62), F.col(column).cast("array<bigint>")
        )
    return F.when(is_valid_vector(column), F.col(column).cast("array<double>"))


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), n_dims)


def _sum_blocks(
    vectors_df: DataFrame, n_dims: int, summarise: Callable[[np.ndarray], Sums]
) -> Sums:
    def summarise_batch(batch):
        return (
            summarise(_to_matrix(block["vector"], n_dims))
            for block in split_batches([batch], PRODUCT_BYTES)
        )

    return sum_batches(
        vectors_df, vectors_df.rdd.getNumPartitions(), summarise_batch, 8 * n_dims**2
    )


def _column_sums(vectors: np.ndarray) -> Sums:
    if vectors.dtype == float:
        return {"sums": vectors.sum(axis=0)}
    high, low = (
        half.sum(axis=0).astype(object) for half in (vectors >> 32, vectors & 2**32 - 1)
    )
    return {"sums": high * 2**32 + low}


def _compute_mean(vectors_df: DataFrame, n_dims: int, count: int) -> Projection:
    sums = _sum_blocks(vectors_df, n_dims, _column_sums).get("sums", np.empty(0))
    if sums.dtype == float:
        return Projection(count, sums / count, np.zeros(n_dims))
    return Projection(
        count, (sums // count).astype(np.int64), (sums % count).astype(np.int64)
    )


def _compute_covariance(
    vectors_df: DataFrame, mean: Projection, basis: np.ndarray | None = None
) -> np.ndarray:
    """Compute the covariance matrix of the vectors, projected onto ``basis`` if one is given."""
    projection_cache = WorkerCache(
        vectors_df.sparkSession, Projection, *mean._replace(matrix=basis)
    )

    def compute_scatter(vectors):
        projection = projection_cache.get()
        centred = (
            projection.centre(vectors)
            if projection.matrix is None
            else projection.apply(vectors)
        )
        return {"products": centred.T @ centred}

    return (
        _sum_blocks(vectors_df, len(mean.origin), compute_scatter).get(
            "products", np.empty((0, 0))
        )
        / mean.count
    )


def _estimate_rounding_variance(
    vectors_df: DataFrame, mean: Projection, total_variance: float
) -> float:
    """Estimate the variance caused by floating-point rounding of the inputs, based on the median squared norm."""
    if mean.origin.dtype != float:
        return 0.0
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    return NOISE * min(
        total_variance,
        vectors_df.agg(F.percentile_approx(squared_norm, 0.5)).first()[0],
    )


def _compute_principal_axes(
    vectors_df: DataFrame, mean: Projection, covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading variances and their axes. Variances up to ``floor`` may be input or axis rounding noise."""
    variances = np.empty(0)
    axes = np.empty((len(covariance), 0))
    basis = np.eye(len(covariance))
    floor = 0.0
    while True:
        eigenvalues, eigenvectors = leading_eigenpairs(
            covariance, n_components - len(variances)
        )
        trace = covariance.trace()
        resolved = eigenvalues > max(MIN_VARIANCE_RATIO * trace, floor)
        variances = np.r_[variances, eigenvalues[resolved]]
        axes = np.c_[axes, basis @ eigenvectors[:, resolved]]
        if resolved.all() or not resolved.any():
            order = np.argsort(-variances, kind="stable")
            return variances[order], axes[:, order]
        leakage = NOISE**2 * trace * (trace / variances[-1])
        floor = (
            floor or _estimate_rounding_variance(vectors_df, mean, trace)
        ) + leakage / np.sqrt(MIN_VARIANCE_RATIO)
        basis = np.linalg.qr(axes, "complete").Q[:, len(variances) :]
        covariance = _compute_covariance(vectors_df, mean, basis)


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model to an array column, keeping the top ``n_components`` (all by default).

    The covariance is normalised by n. Vectors are deduplicated first, so duplicate rows have no effect. Null and empty
    vectors are excluded, as are those with a null or non-finite element and those whose length is not the most common
    one (ties go to the longer). Zero-variance directions cannot be scaled and are dropped, so fewer than two vectors
    yield no components. Components with equal variance get an arbitrary orthonormal basis of their subspace.
    """
    distinct_df = df.select(
        _valid_vectors_or_null(df, column).alias("vector")
    ).distinct()
    materialised_df = settle(
        distinct_df.withColumn("dimensions", F.array_size("vector"))
    )
    dim_counts_df = (
        materialised_df.filter("dimensions > 0").groupBy("dimensions").count()
    )
    n_dims, count = dim_counts_df.orderBy(
        F.desc("count"), F.desc("dimensions")
    ).first() or (0, 0)
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of {n_dims} entries are longer than the {MAX_DIMENSIONS} that can be whitened"
        )
    vectors_df = materialised_df.filter(
        f"dimensions > 0 AND dimensions = {n_dims}"
    ).select("vector")
    mean = _compute_mean(vectors_df, n_dims, count)
    covariance = _compute_covariance(vectors_df, mean)
    variances, axes = _compute_principal_axes(
        vectors_df, mean, covariance, n_dims if n_components is None else n_components
    )
    return WhiteningModel(
        vectors_df,
        mean._replace(matrix=axes / np.sqrt(variances)),
        variances,
        float(covariance.trace()),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array column with one value per component, or null for vectors that fitting would exclude."""
    projection_cache = WorkerCache(df.sparkSession, Projection, *model.projection)

    def project(vectors):
        projection = projection_cache.get()
        n_dims, n_components = projection.matrix.shape
        is_valid = (vectors.value_lengths().fill_null(0).to_numpy() == n_dims) & (
            n_dims > 0
        )
        values = projection.apply(_to_matrix(vectors.filter(is_valid), n_dims)).ravel()
        offsets = pa.array(sizes_to_offsets(is_valid * n_components), pa.int32())
        return [
            pa.ListArray.from_arrays(
                offsets, pa.array(values), mask=pa.array(~is_valid)
            )
        ]

    return with_struct_fields(
        df,
        make_struct_udf(project, "whitened ARRAY<DOUBLE>")(
            _valid_vectors_or_null(df, column)
        ),
    )


def identity_error(model: WhiteningModel) -> float:
    """Return ``max(abs(covariance - identity))`` for the whitened training vectors. Takes one extra pass."""
    (n_dims, n_components), count = (
        model.projection.matrix.shape,
        model.projection.count,
    )
    if not n_components:
        return 0.0
    projection_cache = WorkerCache(
        model.fitted.sparkSession, Projection, *model.projection
    )

    def compute_moments(vectors):
        whitened = projection_cache.get().apply(vectors)
        return {"sums": whitened.sum(axis=0), "products": whitened.T @ whitened}

    totals = _sum_blocks(model.fitted, n_dims, compute_moments)
    mean = totals["sums"] / count
    return float(
        abs(
            totals["products"] / count - np.outer(mean, mean) - np.eye(n_components)
        ).max()
    )
