from __future__ import annotations

import math

import numpy as np
import pytest

from paxtrail.llm.whitening import Spectrum, secular_roots, whiten

KIND = "vec_id long, embedding array<float>, n string, whitened int"


def test_spectra_equal_the_scatter():
    rng = np.random.default_rng(4)
    rows = rng.integers(-20, 20, (300, 12)) * np.array([1, 1, 3, 9, 1, 1, 0, 2, 1, 1, 1, 5]) + 1_000_000
    rows[:, 4] = rows[:, 5]  # equal and missing directions
    rows[50:80] = rows[7]
    parts = []
    for some in np.split(rows, [90, 91]):
        parts.append(Spectrum(12))
        for row in some:
            parts[-1].add(row)
    one = parts[0]
    for other in parts[1:]:
        one.join(Spectrum.unpacked(other.packed(), 12))
    apart = rows - rows.mean(0)
    scatter = apart.T @ apart
    assert one.n == 300 and (one.total == rows.sum(0)).all()
    assert np.abs(one.axes @ np.diag(one.values) @ one.axes.T - scatter).max() < 1e-9 * np.abs(scatter).max()
    assert np.abs(one.axes.T @ one.axes - np.eye(12)).max() < 1e-12


def test_roots_are_eigenvalues():
    values, z = np.array([0.0, 1e-9, 1.0, 1.0 + 1e-7, 50.0]), np.array([1.0, 1e-3, 2.0, 1e-4, 3.0])
    roots, apart = secular_roots(values, z**2)
    assert np.allclose(roots, np.linalg.eigvalsh(np.diag(values) + np.outer(z, z)), rtol=1e-12, atol=1e-13)
    assert np.allclose(apart, values - roots[:, None])


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    plain = (rng.normal(0, 0.2, (700, 20)) @ np.diag(np.linspace(1, 3, 20))).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(plain)] + [(1000 + i, plain[i % 3].tolist(), None, None) for i in range(400)]
    odd = [(2000, None, "", 0), (2001, [math.nan] * 20, "", 0), (2002, [None] * 20, "", 0), (2003, [], "", 0)]
    short = [(None, [0.5, 0.25], "", 0)]
    got = {r["vec_id"]: r for r in whiten(spark.createDataFrame(rows + odd + short, KIND), components=6).collect()}
    assert set(got) == {r[0] for r in rows + short}
    x = np.floor(64.0 * np.array([r[1] + [0.0] * (20 - len(r[1])) for r in rows + short])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, apart = len(fit), fit - fit.mean(0)
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    for (i, *_), own in zip(rows + short, x):
        row = got[i]
        assert row["n"] == n and row["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, fit.sum(0)))
        expected = (own - fit.mean(0)) @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
        assert np.abs(np.abs(row["whitened"]) - np.abs(expected)).max() < 1e-8
        assert np.allclose(row["explained"], values[::-1][:6] / values.sum(), rtol=1e-10)
        assert row["identity_error"] < 1e-9
    first, copy = got[0]["whitened"], got[1002]["whitened"]
    assert first != copy and got[2]["whitened"] == copy


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0], "", 0)] * 3, [(1, None, "", 0)]])
def test_nothing_to_learn(spark, rows):
    assert whiten(spark.createDataFrame(rows, KIND)).count() == 0
