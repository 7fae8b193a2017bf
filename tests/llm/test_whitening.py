"""Whitened embeddings against a decomposition of the whole matrix at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from issuelab.llm import whitening


def _scatter(rows):
    centred = rows - rows.mean(axis=0)
    return centred.T @ centred


@pytest.mark.parametrize("kind", ["plain", "equal columns", "constant column", "repeated rows", "few rows"])
def test_spectra_grow_and_merge(kind):
    rows = np.random.default_rng(0).integers(0, 1000, (90, 12)) + whitening.SHIFT
    if kind == "equal columns":
        rows[:, 3] = rows[:, 2]
    elif kind == "constant column":
        rows[:, 5] = 7
    elif kind == "repeated rows":
        rows[20:70] = rows[0]
    elif kind == "few rows":
        rows = rows[:7]
    parts = []
    for part in np.array_split(rows, 3):
        parts.append(whitening.Spectrum(12))
        for row in part:
            parts[-1].add(row)
    whole = whitening.Spectrum(12)
    for part in parts:
        whole.merge(part.n, part.sums, part.values, part.vectors)
    want = _scatter(rows)
    assert whole.n == len(rows) and (whole.sums == rows.sum(axis=0)).all()
    assert np.abs(whole.vectors * whole.values @ whole.vectors.T - want).max() < 1e-8 * np.abs(want).max()
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(12)).max() < 1e-11


def test_whitened_equal_direct_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 10)) * np.linspace(3, 0.1, 10) + 2).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 9 + [None], [1.0] * 9 + [math.nan], [math.inf] * 10, [1.0] * 3]
    rows = [(i, v, "clash") for i, v in enumerate([*vectors, vectors[0], *odd])] + [(None, vectors[1], "clash"), (5, vectors[5], "clash")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string").repartition(7)
    got = whitening.whiten(table).toPandas()
    used = [(i, v) for i, v, _ in rows if v is not None and len(v) == 10 and all(c is not None and math.isfinite(c) for c in v)]
    x = np.floor(np.array([v for _, v in used], np.float64) * 1024).astype(np.int64) + 100_000
    n, apart = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(_scatter(x) / n)
    whole = apart / n @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == 8 * n == 8 * 403 and (got.n == n).all() and got.identity_error.max() < 1e-9
    for k, part in got.groupby("component"):
        assert sorted(part.deviation) == sorted((apart ** 2).sum(axis=1))
        assert part.explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        mine, want = part.sort_values("deviation").whitened.to_numpy(), whole[np.argsort((apart ** 2).sum(axis=1)), k - 1]
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-9


def test_tables_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id bigint, embedding array<float>")
    got = whitening.whiten(table).collect()
    assert sorted((r["vec_id"], r["component"], r["deviation"], r["whitened"], r["identity_error"]) for r in got) == [
        (1, 1, 0, None, None), (1, 2, 0, None, None), (2, 1, 0, None, None), (2, 2, 0, None, None)]
    assert whitening.whiten(table.limit(0)).count() == 0
