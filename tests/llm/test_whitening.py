import numpy as np
import pytest

from tessera.llm import eigen, whitening


def symmetric(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return q * values @ q.T


@pytest.mark.parametrize("values", [[3, 2, 1, -1, -2], [5, 0.1, -0.1, -5], [1e6, 1, 1e-6, -1e-6], [2, 2, 2, -1]])
def test_inertia_counts_positive_eigenvalues(values):
    a = symmetric(np.array(values, float))
    assert eigen.positive_eigenvalues(a) == sum(v > 0 for v in values)
    assert eigen.positive_eigenvalues(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1


@pytest.mark.parametrize("values", [
    np.linspace(1, 60, 60), np.geomspace(1e-6, 1e3, 40), [5.0] * 7 + [1.0] * 30, [3, 2, 1, 0, 0, 0, 0], [4.0], [0.0, 0.0],
    1 + 1e-9 * np.arange(50)])
def test_leading_pairs_are_those_of_the_matrix(values):
    values = np.array(values, float)
    v = symmetric(values)
    for k in (1, 4, 32):
        got, vectors = eigen.leading_eigenpairs(v, k)
        want = np.sort(values[values > 1e-12])[::-1][:k]
        assert np.allclose(got, want, rtol=1e-9, atol=1e-12 * values.max())
        assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-9)
        assert np.abs(v @ vectors - vectors * got).max(initial=0) <= 1e-11 * values.max()


def frame(spark, rows, kind="DOUBLE"):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], f"vec_id BIGINT, embedding ARRAY<{kind}>, n STRING")


def test_equals_whitening_in_memory_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    x = np.round(64 * rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12))).astype(int) + 1_000_000
    df = whitening.usable(frame(spark, x.tolist(), "BIGINT").repartition(5), "embedding")
    model = whitening.fit(df, 5)
    assert model.moments.n == 700 and model.moments.sums == x.sum(0).tolist()
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    want = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    done = df.select("vec_id", model.apply("embedding").alias("w"))
    got = np.array([r["w"] for r in done.orderBy("vec_id").collect()])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())
    assert whitening.identity_error(done, "w") < 1e-9


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0], [3.0, 1.0], [2.0, 2.0], [2.0, 2.0]]
    odd = [None, [], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 2.0, 3.0]]
    df = whitening.usable(frame(spark, good + odd), "embedding")
    assert sorted(r["vec_id"] for r in df.collect()) == [0, 1, 2, 3]
    assert np.allclose(whitening.fit(df).moments.covariance, np.cov(np.array(good).T, bias=True))


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 9])
def test_no_variance_gives_no_components(spark, rows):
    df = whitening.usable(frame(spark, rows), "embedding")
    model = whitening.fit(df)
    assert len(model.variances) == 0
    done = df.select(model.apply("embedding").alias("w"))
    assert [r["w"] for r in done.collect()] == [[]] * len(rows)
    assert whitening.identity_error(done, "w") == 0
