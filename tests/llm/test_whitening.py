"""Test whitening against exact rational arithmetic and an SVD. All vectors built here are synthetic."""

from fractions import Fraction

import numpy as np
import pytest

from payladder.llm.corpus import read_table
from payladder.llm.queries import build_whitening_report
from payladder.llm.whitening import WhiteningModel, to_fixed_point
from tests.llm.texts import to_sorted_rows, documents, read_table_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_covariance(vectors):
    """Compute the population covariance matrix with exact fractions, rounding to float only at the end."""
    centred = np.array(vectors, object) - [
        Fraction(sum(column), len(vectors)) for column in zip(*vectors)
    ]
    return (centred.T @ centred / len(vectors)).astype(float)


def reference_deviations(vectors):
    sums = [sum(column) for column in zip(*vectors)]
    return [
        sum((len(vectors) * entry - total) ** 2 for entry, total in zip(vector, sums))
        for vector in vectors
    ]


def assert_report_matches_reference(report, vectors):
    """Check the report against an SVD of ``vectors``, which maps each ID to its integer vector."""
    matrix = np.array([vectors[key] for key in sorted(vectors)])
    u, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    table = report.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(matrix), 32)
        for name in table.column_names
    }

    expected = u[:, :32] * len(matrix) ** 0.5
    assert actual["whitened"] == pytest.approx(
        expected * np.sign((actual["whitened"] * expected).sum(axis=0)), abs=1e-7
    )
    assert actual["explained"][-1] == pytest.approx(
        singular_values[:32] ** 2 / (singular_values**2).sum()
    )
    assert actual["deviation"][:, -1].tolist() == reference_deviations(matrix.tolist())
    assert actual["vec_id"][:, 0].tolist() == sorted(vectors)
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(matrix)
    ).all()
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize("spread, shift", [(9, 0), (9, -(2**59)), (2**57, 2**58)])
def test_covariance_is_exact_for_any_magnitude_and_partitioning(spark, spread, shift):
    correlated = np.random.default_rng(1).integers(-spread, spread, (41, 4)) @ np.triu(
        np.ones((4, 4), int)
    )
    vectors = (correlated + shift).tolist()
    df = documents(spark, list(enumerate(vectors)), VECTORS_SCHEMA)

    for partitioned_df in (df, df.coalesce(1)):
        model = WhiteningModel.fit(partitioned_df)
        assert (model.covariance == reference_covariance(vectors)).all()
    assert model.identity_error(df) < 1e-12
    expected = [
        deviation if deviation < 2**63 else None
        for deviation in reference_deviations(vectors)
    ]
    assert to_sorted_rows(
        model.transform(df).select("vec_id", "deviation")
    ) == to_sorted_rows(enumerate(expected))


def test_report_matches_svd_of_generated_embeddings(spark, dirty_tables):
    rows = read_table_rows(dirty_tables, "embeddings", "vec_id", "embedding")
    non_null = {
        key: np.array(entries, float) for key, entries in rows if entries is not None
    }
    vectors = {
        key: np.floor(2**16 * embedding).astype(int)
        for key, embedding in non_null.items()
        if np.isfinite(embedding).all()
    }

    assert_report_matches_reference(
        build_whitening_report(
            to_fixed_point(read_table(spark, dirty_tables, "embeddings"))
        ),
        vectors,
    )


def test_to_fixed_point_drops_invalid_embeddings_and_rounds_down(spark):
    invalid = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    df = documents(
        spark,
        [(None, [-0.01, 0.5]), *enumerate(invalid)],
        "vec_id bigint, embedding array<float>",
    )

    assert to_sorted_rows(
        to_fixed_point(df.selectExpr("*", "1 AS vector", "2 AS entry"), scale=64)
    ) == [(None, [-1, 32])]


def test_drops_malformed_vectors_and_keeps_duplicates(spark):
    collinear_rows = [(1, [0, 0, 7]), (1, [0, 0, 7]), (None, [3, 6, 7]), (2, [3, 6, 7])]
    df = documents(
        spark,
        [*collinear_rows, (3, None), (4, []), (5, [1, 2]), (6, [1, None, 3])],
        VECTORS_SCHEMA,
    )

    report = build_whitening_report(df).selectExpr(
        "vec_id", "component", "n", "deviation", "round(whitened, 9)"
    )

    assert to_sorted_rows(report) == to_sorted_rows(
        [(1, 1, 4, 180, -1.0)] * 2 + [(None, 1, 4, 180, 1.0), (2, 1, 4, 180, 1.0)]
    )


def test_handles_equal_eigenvalues_and_detects_drift(spark):
    isotropic_df = documents(
        spark, list(enumerate([[1, 0], [-1, 0], [0, 1], [0, -1]])), VECTORS_SCHEMA
    )

    model = WhiteningModel.fit(isotropic_df)

    assert model.explained.tolist() == [0.5, 0.5]
    assert model.identity_error(isotropic_df) == pytest.approx(0)
    assert model.identity_error(
        isotropic_df.selectExpr("transform(vector, x -> 2 * x + 5) vector")
    ) == pytest.approx(3)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [4, 5]), (2, [4, 5])]])
def test_zero_variance_yields_no_components(spark, rows):
    assert (
        build_whitening_report(documents(spark, rows, VECTORS_SCHEMA)).collect() == []
    )
