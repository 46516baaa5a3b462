"""Nearest neighbours and hard negatives against brute force."""

import numpy as np
import pytest

from quotewise.llm import negatives, neighbours

SCHEMA = "vec_id long, label int, embedding array<double>, name string, score double"


def _vectors(whole: bool) -> list[tuple]:
    r = np.random.default_rng(5)
    x = r.standard_normal((900, 20)) + 3 * r.standard_normal((6, 20))[r.integers(0, 6, 900)]
    x[300:500] = x[300]  # one vector stored many times
    x = np.floor(20 * x) if whole else x
    rows = [(i, int(r.integers(0, 4)), v, None, None) for i, v in enumerate(x.tolist())]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [1.0] * 19, [1.0, 2.0]]
    return [*rows, *((2000 + i, 1, v, "n", 1.0) for i, v in enumerate(odd)), (3000, None, x[0].tolist(), None, None), (None, 1, x[0].tolist(), None, None)]


def _usable(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    good = [r for r in rows if r[0] is not None and r[2] and len(r[2]) == 20 and None not in r[2] and np.isfinite(r[2]).all()]
    return np.array([r[0] for r in good]), np.array([-1 if r[1] is None else r[1] for r in good]), np.array([r[2] for r in good])


@pytest.mark.parametrize("block", [100, 10_000])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_WINDOWS", block // 4)
    rows = _vectors(whole=True)
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in negatives.hard_negatives(vectors, vectors.where("vec_id % 20 = 0"), 3, 4, 40, 80).collect()}
    ids, label, x = _usable(rows)
    ids, label, x = ids[label >= 0], label[label >= 0], x[label >= 0]
    want = set()
    for a in np.flatnonzero(ids % 20 == 0):
        score = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -score))
        for p in [i for i in order if label[i] == label[a] and i != a][:3]:
            window = [i for i in order if label[i] != label[a] and 40 * score[p] <= 100 * score[i] <= 80 * score[p]][:4]
            want |= {(int(ids[a]), int(ids[p]), n + 1, int(ids[i]), int(score[p]), int(score[i])) for n, i in enumerate(window)}
    assert got == want and want


def test_threshold_join_finds_every_score():
    r = np.random.default_rng(2)
    x, q = np.floor(50 * r.standard_normal((400, 30)) / np.arange(1, 31)), np.floor(50 * r.standard_normal((20, 30)))
    exact = q @ x.T
    for share in (0.999, 0.9, 0.2):
        least = np.quantile(exact, share, axis=1)
        found = negatives.scores_above(x, negatives._tail_norms(x), q, least)
        assert (found == np.where(exact >= least[:, None], exact, -np.inf)).all()


@pytest.mark.parametrize("cell", [60, 10_000])
def test_nearest_neighbours(spark, monkeypatch, cell):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell)
    rows = _vectors(whole=False)
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for query, rank, found, score in neighbours.nearest(vectors, vectors.where("vec_id % 10 = 0"), 5).collect():
        got.setdefault(query, {})[rank] = (found, score)
    ids, _, x = _usable(rows)
    hits = 0
    for a in np.flatnonzero(ids % 10 == 0):
        away = np.sqrt(((x - x[a]) ** 2).sum(axis=1))
        want = [int(ids[i]) for i in np.lexsort((ids, away)) if i != a][:5]
        answer = got.pop(int(ids[a]))
        assert sorted(answer) == [1, 2, 3, 4, 5]
        scores = [answer[n][1] for n in sorted(answer)]
        assert scores == sorted(scores) and all(abs(away[list(ids).index(v)] - s) < 1e-9 for v, s in answer.values())
        hits += len({v for v, _ in answer.values()} & set(want))
        if 300 <= a < 500:
            assert [answer[n][0] for n in sorted(answer)] == want  # copies of the query: smallest ids first
    assert set(got) <= {2000}  # queries of other lengths may only find their like
    assert hits >= 0.95 * 5 * (ids % 10 == 0).sum()


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(empty, empty).count() == negatives.hard_negatives(empty, empty).count() == 0


def test_chi_square_quantile():
    assert abs(neighbours.chi_square_quantile(0.95, 10) - 18.307) < 1e-3
