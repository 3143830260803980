"""Whitening: the factorisation against numpy's, exact sums, and vectors that span few dimensions."""

import numpy as np
import pytest

from swipeworks.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, n string"


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 3), (40, 40), (65, 20)])
def test_components_match_an_eigendecomposition(size, rank):
    random = np.random.default_rng(size)
    half = random.normal(0, 1, (size, rank)) * 10.0 ** -np.arange(rank).clip(0, 5)
    values, directions = whitening.principal_components(half @ half.T, size)
    known = np.linalg.eigvalsh(half @ half.T)[::-1]
    assert np.allclose(values[:rank], known[:rank], rtol=1e-9, atol=1e-13 * known[0]) and len(values) <= size
    assert np.allclose(directions[:, :rank].T @ directions[:, :rank], np.eye(rank), atol=1e-10)


def test_no_variance_gives_no_component():
    assert len(whitening.principal_components(np.zeros((3, 3)), 4)[0]) == 0


def test_large_numbers_stay_exact():
    rows = np.array([[1 << 50, 3], [-(1 << 50), 5]])
    assert whitening.exact_products(rows).tolist() == [[1 << 101, -2 << 50], [-2 << 50, 34]]
    assert whitening.deviations(rows, 10, np.array([0, 8], object)) == [None, None]


def test_few_dimensions_and_odd_rows(spark):
    flat = [(i, [float(i), 2.0 * i, 1.0], "old") for i in range(9)]
    odd = [(20, [], "old"), (21, [1.0], "old"), (22, None, "old"), (None, [1.0, 2.0, 1.0], None)]
    found = whitening.whiten(spark.createDataFrame(flat + odd, SCHEMA), components=3).toPandas()
    assert set(found["component"]) == {1} and len(found) == 10 and found["vec_id"].isna().sum() == 1
    assert found["explained"].tolist() == pytest.approx([1.0] * 10)
    for rows in ([], odd[:1], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_a_mean_far_from_zero(spark):
    rows = [(i, [1e9 + i % 5, 1e9 - i % 3], "") for i in range(60)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), scale=1).toPandas()
    assert len(found) == 120 and found["identity_error"].max() < 1e-9
