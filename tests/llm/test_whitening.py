"""Whitened embeddings against numpy's eigenvalues and exact whole-number arithmetic."""

import numpy as np
import pytest

from apledger.llm.jobs import scaled_vectors, whitened_embeddings
from apledger.llm.whitening import count_above, leading_eigenpairs, whiten


def matrices():
    random = np.random.default_rng(3)
    for width in (1, 2, 3, 17, 40):
        full, flat = random.standard_normal((3 * width, width)), random.standard_normal((width // 2 + 1, width))
        turned = np.linalg.qr(full[:width])[0]
        yield from (full.T @ full, flat.T @ flat, 3.0 * np.eye(width), turned * np.where(np.arange(width) < 3, 7.0, 1.0) @ turned.T)
    yield np.zeros((4, 4))


def test_counts_and_leading_eigenpairs():
    for m in matrices():
        m = (m + m.T) / 2
        expected = np.linalg.eigvalsh(m)[::-1]
        norm = max(1.0, expected[0])
        for shift in np.random.default_rng(1).uniform(-1, norm, 5):
            assert count_above(m, shift) == (expected > shift).sum()
        values, vectors = leading_eigenpairs(m, 4)
        assert len(values) == min(4, (expected > 1e-10 * norm).sum())
        assert np.allclose(values, expected[:len(values)], rtol=0, atol=1e-12 * norm)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(m @ vectors, vectors * values, atol=1e-12 * norm)
    assert [count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), s) for s in (-2.0, 0.0, 2.0)] == [2, 1, 0]


def test_whitened_rows_match_a_plain_computation(spark):
    random = np.random.default_rng(5)
    spread = random.standard_normal((6, 6)) * [300, 100, 50, 20, 5, 1]
    vectors = [np.floor(v).astype(int).tolist() for v in random.standard_normal((80, 6)) @ spread]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(500, vectors[0], None)] * 40  # one vector very often
    rows += [(None, vectors[1], "y"), (600, None, "y"), (601, [1, None, 2, 3, 4, 5], "y"), (602, vectors[2][:5], "z")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, component string")
    found = whiten(table).toPandas()
    used = {i: (v + [0])[:6] for i, v, _ in rows if v and None not in v}
    x = np.unique(np.array(list(used.values())), axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * (len(rows) - 2) and (found["n"] == len(x)).all() and found["identity_error"].max() < 1e-9
    for number in range(1, 5):
        part = found[found["component"] == number].dropna(subset=["vec_id"])
        v = np.array([used[i] for i in part["vec_id"].astype(int)])
        expected = (v - x.mean(axis=0)) @ directions[:, -number] / np.sqrt(values[-number])
        assert np.allclose(np.abs(part["whitened"]), np.abs(expected)) and abs(abs(part["whitened"] @ expected) - expected @ expected) < 1e-6
        assert np.allclose(part["explained"], values[-number] / values.sum())
        assert [int(d) for d in part["deviation"]] == ((len(x) * v - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("vectors, most", [([], 0), ([[1, 2]], 0), ([[1, 2]] * 5, 0), ([[1, 2], [3, 4], [5, 6]], 1), ([[], []], 0)])
def test_components_without_variance_have_no_rows(spark, vectors, most):
    found = whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")).collect()
    assert len(found) == most * len(vectors)


def test_large_values_stay_exact(spark):
    vectors = [[10**12, 3], [-(10**12), 4], [5, 10**11]]
    found = whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")).where("component = 1").collect()
    total = [sum(v) for v in zip(*vectors)]
    assert {r.vec_id: int(r.deviation) for r in found} == {
        i: sum((3 * a - s) ** 2 for a, s in zip(v, total)) for i, v in enumerate(vectors)}


def test_scaling_drops_missing_and_non_finite_entries(spark):
    rows = [(1, [0.5, -0.001]), (2, [1.0, None]), (3, None), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [-0.0, 0.0])]
    found = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.vector for r in found} == {1: [128, -1], 6: [0, 0]}


def test_job_covers_the_table(spark, data_root):
    found = whitened_embeddings(spark, f"{data_root}/odd").toPandas()
    assert set(found["component"]) == {1, 2, 3, 4} and found["identity_error"].max() <= 1e-4
    assert found.dtypes["deviation"] == "int64" and (found.groupby("vec_id")["deviation"].nunique() == 1).all()
