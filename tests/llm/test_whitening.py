"""Test embedding whitening against exact rational arithmetic and LAPACK's eigendecomposition."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pixelfold.llm import spectral, whitening
from pixelfold.llm.queries import whiten_embeddings
from pixelfold.llm.whitening import fit_whitening, identity_error, whiten
from pixelfold.runtime import create_local_frame
from tests import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def make_matrix_with_eigenvalues(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = spectral.leading_eigenpairs(matrix)
    tolerance = 1e-13 * abs(matrix).max() * math.sqrt(len(matrix))
    assert abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
    assert abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-13


@pytest.mark.parametrize(
    "values",
    [
        [3.0],
        [0.0] * 4,
        [2.0] * 9,
        [1.0] * 7 + [5.0],
        [0.0] * 30 + [1.0, 1.0, 4.0],
        1 + 1e-12 * np.arange(20),
        np.geomspace(1, 1e-18, 40),
        np.linspace(-3, 3, 101),
        1e200 * np.arange(6),
        1e-200 * np.arange(6),
    ],
)
def test_repeated_clustered_and_graded_eigenvalues(values):
    assert_valid_eigendecomposition(np.diag(values))
    for seed in range(5):
        assert_valid_eigendecomposition(make_matrix_with_eigenvalues(values, seed))


@given(
    st.integers(1, 7).flatmap(
        lambda size: arrays(np.int64, (size, size), elements=st.integers(-2, 2))
    )
)
def test_eigendecomposition_handles_shift_equal_to_eigenvalue(entries):
    assert_valid_eigendecomposition((entries + entries.T).astype(float))


def test_polar_factor_equals_matrix_sign():
    eigenvalues = np.array([-5, -1e-6, 1e-6, 0.3, 40])
    assert np.allclose(
        spectral.polar_factor(make_matrix_with_eigenvalues(eigenvalues)),
        make_matrix_with_eigenvalues(np.sign(eigenvalues)),
        atol=1e-7,
    )


def test_does_not_split_subspaces_without_requested_components(monkeypatch):
    sizes, polar_factor = [], spectral.polar_factor
    monkeypatch.setattr(
        spectral,
        "polar_factor",
        lambda matrix: sizes.append(len(matrix)) or polar_factor(matrix),
    )
    eigenvalues, _ = spectral.leading_eigenpairs(
        make_matrix_with_eigenvalues(np.arange(64.0)), 2
    )
    assert eigenvalues == pytest.approx([63, 62]) and sizes[0] == 64 and len(sizes) < 10


def assert_whitened(rows, embeddings, num_components):
    points = [
        (vec_id, tuple(math.floor(64 * entry) + 1_000_000 for entry in vector))
        for vec_id, vector in embeddings
    ]
    distinct_points = sorted({point for _, point in points})
    count = len(distinct_points)
    sums = [sum(column) for column in zip(*distinct_points)]

    def subtract_mean(point):
        return [
            float(entry - Fraction(total, count)) for entry, total in zip(point, sums)
        ]

    covariance = np.mean(
        [np.outer(centred, centred) for centred in map(subtract_mean, distinct_points)],
        axis=0,
    )
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :num_components] for array in np.linalg.eigh(covariance)
    )
    expected = (
        np.array([subtract_mean(point) for _, point in points])
        @ eigenvectors
        / np.sqrt(eigenvalues)
    )
    rows_by_key = {(row.vec_id, row.component): row for row in rows}
    rows_by_vector = [
        [rows_by_key[vec_id, component + 1] for component in range(num_components)]
        for vec_id, _ in points
    ]
    whitened = np.array(
        [[row.whitened for row in vector_rows] for vector_rows in rows_by_vector]
    )
    assert len(rows) == len(points) * num_components
    assert (
        abs(whitened - expected * np.sign((whitened * expected).sum(axis=0))).max()
        < 1e-10
    )
    for (_, point), vector_rows in zip(points, rows_by_vector):
        deviation = sum(
            (count * entry - total) ** 2 for entry, total in zip(point, sums)
        )
        assert {(row.n, row.deviation) for row in vector_rows} == {
            (count, deviation if deviation < 2**63 else None)
        }
        assert np.allclose(
            [row.explained for row in vector_rows],
            eigenvalues / covariance.trace(),
            rtol=1e-12,
            atol=0,
        )
    (error,) = {row.identity_error for row in rows}
    assert 0 <= error < 1e-12


def run_whitening_query(spark, tmp_path, embeddings):
    embeddings_df = create_local_frame(spark, embeddings, SCHEMA).selectExpr(
        "*", "1 AS x", "2 AS whitened", "3 AS n"
    )
    embeddings_df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whiten_embeddings(spark, str(tmp_path)).collect()


def test_sample_embeddings_match_reference(spark, small_dir):
    embeddings = [
        (row["vec_id"], row["embedding"])
        for row in brute_force.table(small_dir, "embeddings")
    ]
    assert_whitened(whiten_embeddings(spark, small_dir).collect(), embeddings, 16)


@pytest.mark.usefixtures("many_partitions")
def test_handles_invalid_rows_duplicate_vectors_and_constant_dimension(spark, tmp_path):
    samples = np.random.default_rng(0).normal(size=(60, 4)).astype(np.float32).tolist()
    valid_rows = [(i - 3, [*vector, 0.5]) for i, vector in enumerate(samples)]
    valid_rows += [(100 + i, valid_rows[0][1]) for i in range(40)] + [
        valid_rows[1],
        (None, [0.0, -0.0, 1, -1, 0.5]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 9,
        *([1.0, 2, 3, 4, entry] for entry in (None, math.nan, -math.inf, 3e38)),
    ]
    assert_whitened(
        run_whitening_query(
            spark, tmp_path, valid_rows + list(enumerate(invalid_vectors, 500))
        ),
        valid_rows,
        4,
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    embeddings = [(0, [0.0]), (1, [2.0**54]), (2, [-(2.0**54)])]
    assert_whitened(run_whitening_query(spark, tmp_path, embeddings), embeddings, 1)


@pytest.mark.parametrize(
    "embeddings", [[], [(0, None), (1, [])], [(0, [1.0, 2.0]), (1, [1.0, 2.0])]]
)
def test_fewer_than_two_distinct_vectors_produce_no_components(
    spark, tmp_path, embeddings
):
    assert run_whitening_query(spark, tmp_path, embeddings) == []


def test_model_with_tied_variances_whitens_new_rows_and_preserves_columns(spark):
    corners = [
        (i, [1e4 + (i & 1), 1e4 + (i >> 1 & 1), 1e4 + 3 * (i >> 2)]) for i in range(8)
    ]
    model = fit_whitening(
        with_conflicting_columns(create_local_frame(spark, corners, SCHEMA))
    )
    assert (
        model.variances == pytest.approx([2.25, 0.25, 0.25])
        and identity_error(model) < 1e-12
    )
    new_rows = [
        (0, [1e4 + 0.5, 1e4 + 0.5, 1e4 + 4.5]),
        (1, None),
        (2, [1.0]),
        (3, [1.0, None, 1.0]),
    ]
    rows = sorted(
        whiten(
            with_conflicting_columns(create_local_frame(spark, new_rows, SCHEMA)), model
        ).collect()
    )
    assert [row.whitened for row in rows] == [
        pytest.approx([2, 0, 0]),
        None,
        None,
        None,
    ]
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def test_identity_error_is_computed_from_projected_vectors(spark):
    model = fit_whitening(
        spark.range(50).selectExpr("array(sin(id), cos(3 * id)) AS embedding")
    )
    scaled_model = model._replace(
        projection=model.projection._replace(matrix=2 * model.projection.matrix)
    )
    assert identity_error(scaled_model) == pytest.approx(3)


def test_rejects_dimensions_above_matrix_broadcast_limit(spark):
    with pytest.raises(ValueError, match="longer than"):
        fit_whitening(
            spark.sql(f"SELECT sequence(0, {whitening.MAX_DIMENSIONS}) AS embedding")
        )


def test_extreme_outlier_does_not_drop_or_add_components(spark):
    # The vectors span five of seven dimensions. The first is scaled up to simulate a corrupt record.
    rng = np.random.default_rng(0)
    mixing_matrix = rng.integers(-3, 4, (5, 7))
    coordinates = rng.integers(-50, 50, (300, 5))
    coordinates[0] *= 10**10
    points = coordinates @ mixing_matrix
    model = fit_whitening(
        create_local_frame(spark, zip(points.tolist()), "embedding ARRAY<BIGINT>")
    )
    singular_values = np.linalg.svd(points - points.mean(axis=0), compute_uv=False)[:5]
    assert (
        model.variances == pytest.approx(singular_values**2 / 300, rel=1e-5)
        and identity_error(model) < 1e-5
    )


@pytest.mark.parametrize("first_scale", [1, 2**33])
def test_float32_rounding_error_does_not_add_components(spark, first_scale):
    # As with layer norm output, every vector sums to zero, so the vectors span four of five dimensions.
    vectors = np.random.default_rng(0).normal(size=(200, 5))
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors[0] = first_scale * np.array([1, -1, 2, -2, 0])
    model = fit_whitening(
        create_local_frame(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert len(model.variances) == 4 and identity_error(model) < 1e-5
