import numpy as np
import pytest
from pyspark.sql import functions as F

from medalla.llm import bidiagonal, whitening

ROWS = "vec_id long, v array<float>, x string, n string"


def random_matrices():
    rng = np.random.default_rng(5)
    flat = np.triu(rng.standard_normal((12, 12)))
    flat[:, [0, 4]] = 0
    turned = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    return {
        "one": np.array([[3.0]]),
        "zeros": np.zeros((4, 4)),
        "any": rng.standard_normal((40, 40)),
        "equal values": turned @ np.diag([4.0] * 10 + [2.0] * 20),
        "few directions": rng.standard_normal((20, 2)) @ rng.standard_normal((2, 20)),
        "graded": rng.standard_normal((25, 25)) * 10.0 ** -np.arange(25),
        "constant columns": flat,
    }


@pytest.mark.parametrize("name", random_matrices())
def test_singular_values_and_vectors(name):
    matrix = random_matrices()[name]
    values, vectors = bidiagonal.right_singular_vectors(matrix, 16)
    exact = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale, count = max(exact[0], 1e-9), min(16, len(matrix))
    assert np.allclose(values, exact, rtol=0, atol=1e-13 * scale)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values[:count], atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-13)


def test_whitening_like_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    points = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    rows = [(k, [float(c) for c in p], "a", "b") for k, p in enumerate(points)]
    # Copies, and vectors that are left out.
    rows += [(300, rows[0][1], "a", "b"), (300, rows[0][1], "a", "b"), (301, None, "a", "b"), (302, [1.0, None], "a", "b")]
    rows += [(303, [float("nan")] * 6, "a", "b"), (304, [float("-inf")] * 6, "a", "b"), (305, [], "a", "b")]
    found = whitening.whiten(spark.createDataFrame(rows, ROWS).repartition(7), "v", 4, 64, 1_000_000).toPandas()
    x = np.floor(64.0 * points.astype(float)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((fitted - 1_000_000).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 302 * 4 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for row in found.drop_duplicates(["vec_id", "component"]).itertuples():
        own, k = x[row.vec_id % 300], row.component - 1
        assert row.deviation == ((n * own - sums) ** 2).sum()
        assert abs(abs(row.whitened) - abs((own - sums / n) @ vectors[:, k] / values[k] ** 0.5)) < 1e-6
        assert abs(row.explained - values[k] / values.sum()) < 1e-9


def test_many_tasks_and_flat_directions(spark):
    rows = spark.range(0, 20_000, 1, 40).select("id", F.array(F.col("id") % 1000, F.lit(7), F.col("id") % 1000 * 2).cast("array<double>").alias("v"))
    found = whitening.whiten(rows, "v", 16, 1, 0)
    one = found.groupBy("component").agg(F.count("whitened").alias("some"), F.max("explained").alias("explained"), F.max("identity_error").alias("error"), F.max("n").alias("n"))
    assert [(r.component, r.some, round(r.explained, 9), r.error < 1e-9, r.n) for r in one.orderBy("component").collect()] == [
        (1, 20_000, 1.0, True, 1000), (2, 0, 0.0, True, 1000), (3, 0, 0.0, True, 1000)]


def test_odd_tables(spark):
    assert whitening.whiten(spark.createDataFrame([], ROWS), "v", 3, 64, 0).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], "a", "b")] * 3, ROWS)
    assert {(r.component, r.n, r.deviation, r.whitened, r.explained) for r in whitening.whiten(same, "v", 3, 64, 0).collect()} == {(1, 1, 0, None, None), (2, 1, 0, None, None)}
    ragged = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [3.0, 2.0], "", ""), (3, [1.0], "", ""), (4, [3e38, 0.0], "", "")], ROWS)
    assert {r.vec_id for r in whitening.whiten(ragged, "v", 3, 64, 0).collect()} == {1, 2, 4}
