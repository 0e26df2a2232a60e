"""Models and score evaluation checked against brute-force versions on small built tables."""

import math
import random

import numpy as np
import pytest
from subsight.models import logistic as lr
from subsight.operators import segments as seg
from subsight.operators.ranking import exact_auc


def _numpy_newton(x, y, c):
    a = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(a.shape[1])
    reg = np.r_[np.full(x.shape[1], 1.0 / c), 0.0]
    for _ in range(200):
        p = 0.5 * (1 + np.tanh(0.5 * (a @ w)))
        g = a.T @ (p - y) + reg * w
        h = (a * (p * (1 - p))[:, None]).T @ a + np.diag(reg)
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


@pytest.fixture(scope="module")
def logistic_rows(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = np.column_stack([rng.normal(0, 1, n), rng.normal(50, 20, n), np.full(n, 3.0),
                         np.zeros(n), rng.integers(0, 2, n)])
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.8 * x[:, 0] - 0.02 * (x[:, 1] - 50))))).astype(int)
    rows = [(i, int(y[i]), "train" if i % 3 else "test", i % 5, [float(v) for v in x[i]]) for i in range(n)]
    rows.append(rows[0])  # a repeated row counts twice
    df = spark.createDataFrame(rows, "subid long, label int, split string, fold int, features array<double>")
    return df.repartition(3), x, y, rows


def test_newton_matches_numpy(logistic_rows):
    df, _, _, rows = logistic_rows
    train = [r for r in rows if r[2] == "train"]
    x = np.array([r[4] for r in train])
    y = np.array([r[1] for r in train], float)
    for c in (0.01, 1.0, 100.0):
        got = lr.fit_many(df, [lr.Task(c, "train")], 5)[0]
        want = _numpy_newton(x, y, c)
        assert np.allclose(got, want, rtol=1e-6, atol=1e-8)
        assert abs(got[2]) < 1e-8 and abs(got[3]) < 1e-12


def test_batched_fits_and_fold_accuracy(logistic_rows):
    df, _, _, rows = logistic_rows
    tasks = [lr.Task(1.0, "train", k) for k in range(5)] + [lr.Task(0.1, "test", 2)]
    weights = lr.fit_many(df, tasks, 5)
    acc = lr.held_out_accuracy(df, tasks, weights)
    for t, w, a in zip(tasks, weights, acc):
        fit_rows = [r for r in rows if r[2] == t.split and r[3] != t.left_out_fold]
        held = [r for r in rows if r[2] == t.split and r[3] == t.left_out_fold]
        want = _numpy_newton(np.array([r[4] for r in fit_rows]), np.array([r[1] for r in fit_rows], float), t.c)
        assert np.allclose(w, want, rtol=1e-6, atol=1e-8)
        hits = [int((np.r_[r[4], 1.0] @ w) > 0) == r[1] for r in held]
        assert a == pytest.approx(sum(hits) / len(hits))


def test_probability_expression(spark, logistic_rows):
    df, _, _, rows = logistic_rows
    w = np.array([0.5, -0.01, 0.0, 0.0, 0.2, -0.3])
    got = dict(df.select("subid", lr.probability(w).alias("p")).collect())
    for r in rows[:20]:
        assert got[r[0]] == pytest.approx(1 / (1 + math.exp(-(np.r_[r[4], 1.0] @ w))))


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


def test_auc_with_heavy_ties_matches_pairs(spark):
    random.seed(3)
    rows = [(i, random.randint(0, 1), round(random.random(), 1) if i % 3 else 0.5) for i in range(600)]
    df = spark.createDataFrame(rows, "subid long, label int, score double")
    got = exact_auc(df).first().auc
    assert got == pytest.approx(_brute_auc([(r[2], r[1]) for r in rows]))
    one_class = spark.createDataFrame([(1, 1, 0.3)], "subid long, label int, score double")
    assert exact_auc(one_class).first().auc is None


def _best_of_independent_runs(x, k, rng, runs=10):
    """Lowest cost of plain k-means++ runs."""
    costs = []
    for _ in range(runs):
        centres = x[[rng.integers(len(x))]]
        while len(centres) < k:
            weight = ((x[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, x[rng.choice(len(x), p=weight / weight.sum())]])
        for _ in range(100):
            nearest = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[nearest == j].mean(0) if (nearest == j).any() else centres[j] for j in range(k)])
        costs.append(((x[:, None] - centres) ** 2).sum(2).min(1).sum())
    return min(costs)


def test_distinguishing_features_fixture(spark):
    rows = [(c, f, float(m)) for f, ms in (("a", (0, 0.05, 0.1)), ("b", (9, 5, 1)), ("c", (1, 5, 2)))
            for c, m in enumerate(ms)]
    df = spark.createDataFrame(rows, "cluster int, feature string, mean double")
    kept = {r.feature: r.kept for r in seg.distinguishing_features(df).collect()}
    assert kept == {"a": False, "b": False, "c": True}
