"""Vector operators against plain numpy on small made-up vectors."""

import numpy as np
import pytest

from tidepool.llm import eigenpairs, near_vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, x long, n long"
UNUSABLE = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] + [1.0] * 5), (904, [float("inf")] * 6), (905, [1.0] * 5)]


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 1, 2) for i, v in rows], SCHEMA)


@pytest.mark.parametrize("spectrum", [60 + np.arange(40) / 9.0, 0.9 ** np.arange(150), np.repeat([5.0, 3, 1, 0], 6), np.zeros(7), np.ones(1)])
def test_leading_eigenpairs(spectrum):
    turn = np.linalg.qr(np.random.default_rng(4).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn * spectrum @ turn.T
    values, axes = eigenpairs.leading_eigenpairs(lambda v: matrix @ v, len(spectrum), 9)
    assert np.allclose(values, np.sort(spectrum)[::-1][:9], rtol=0, atol=1e-12 * spectrum.max())
    assert np.abs(matrix @ axes - axes * values).max() <= 1e-12 * spectrum.max()
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    vectors[10] = vectors[11]
    rows = whitening.whiten(table(spark, [*enumerate(vectors.tolist()), (11, vectors[11].tolist()), *UNUSABLE]), 4).collect()
    x = np.floor(64 * np.vstack([vectors, vectors[11:12]]).astype(float)).astype(int) + 1_000_000
    n = len(x)
    centred = (n * x - x.sum(axis=0)) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes / np.sqrt(values)
    got = np.zeros((300, 4))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x - x.sum(axis=0)) ** 2).sum(axis=1)[r.vec_id])
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-10
    assert len(rows) == 4 * n
    got *= np.sign((got * want[:300, :4]).sum(axis=0))
    assert np.abs(got - want[:300, :4]).max() < 1e-9


@pytest.mark.parametrize("rows", [[], UNUSABLE[:5], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (None, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(table(spark, rows)).collect() == []


def test_far_entries_have_a_result(spark):
    rows = whitening.whiten(table(spark, [(1, [3e38, 0]), (2, [-3e38, 1]), (None, [0, 5])])).collect()
    assert {r.vec_id for r in rows} == {1, 2, None} and all(np.isfinite(r.whitened) for r in rows)


def crowds():
    """Vectors apart from each other, groups of near copies, steps along an arc, and copies in other lengths."""
    rng = np.random.default_rng(6)
    steps = np.linspace(0, 2.5, 60)
    near = np.repeat(rng.standard_normal((5, 6)), 12, axis=0) + 0.15 * rng.standard_normal((60, 6))
    arc = np.c_[np.cos(steps), np.sin(steps), np.zeros((60, 4))]
    tight = rng.standard_normal(6) + 1e-4 * rng.standard_normal((40, 6))
    return np.vstack([rng.standard_normal((80, 6)), near, arc, tight, 3 * arc[:5], near[:5]])


@pytest.mark.parametrize("size, cells", [(near_vectors.BLOCK, near_vectors.CELLS), (200, 4), (200, 1)])
def test_links_of_vectors(spark, monkeypatch, size, cells):
    monkeypatch.setattr(near_vectors, "BLOCK", size)
    monkeypatch.setattr(near_vectors, "CELLS", cells)
    x = crowds().astype(np.float32).astype(float)
    near = (x @ x.T) / np.linalg.norm(x, axis=1) / np.linalg.norm(x, axis=1)[:, None] >= 0.9
    group = np.arange(len(x))
    for _ in x:
        group = np.array([group[row].min() for row in near])
    want = {i: (int(near[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(x))}
    odd = [*UNUSABLE, (906, [0.0] * 6)]
    want |= {i: (0, i, True) for i, _ in odd}
    rows = near_vectors.link_vectors(table(spark, [*enumerate(x.tolist()), *odd])).collect()
    assert {r.row.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == want and len(rows) == len(want)


def test_links_of_repeated_and_nameless_rows(spark):
    rows = [(1, [1.0, 0]), (1, [1.0, 0]), (None, [1.0, 0.1]), (None, [0, 1.0]), (None, None), (7, [0, -1.0])]
    got = near_vectors.link_vectors(table(spark, rows)).collect()
    assert sorted((r.row.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (0, 0, 0, True), (0, 2, 1, False), (1, 2, 1, True), (1, 2, 1, True), (7, 0, 7, True)]
    assert near_vectors.link_vectors(table(spark, [])).collect() == []
