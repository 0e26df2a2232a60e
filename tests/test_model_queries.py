"""Queries that fit models, recomputed from the same rows: metrics, fold accuracies and cluster means."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from subsight.functions.columns import uniform_draw
from subsight.operators import features as fx
from subsight.plans import segments
from subsight.plans.bases import load_modelling_base


def _optimum(x, y, c):
    """Weights of the penalised logistic loss, by Newton steps with halving."""
    a, reg = np.hstack([x, np.ones((len(x), 1))]), np.r_[np.full(x.shape[1], 1 / c), 0.0]
    w = np.zeros(a.shape[1])

    def loss(w):
        return np.logaddexp(0, a @ w).sum() - y @ (a @ w) + (reg * w * w).sum() / 2

    for _ in range(200):
        p = 0.5 * (1 + np.tanh(0.5 * (a @ w)))
        step = np.linalg.lstsq((a * (p * (1 - p))[:, None]).T @ a + np.diag(reg), a.T @ (p - y) + reg * w, rcond=None)[0]
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-9:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-10:
            break
    return w


def _check_metrics(row, y, score):
    predicted = score >= 0.5
    assert (row.tn, row.fp, row.fn, row.tp) == tuple(
        int((predicted == p)[y == label].sum()) for label, p in ((0, False), (0, True), (1, False), (1, True)))
    pairs = score[y == 1][:, None] - score[y == 0]
    if pairs.size:
        assert row.auc == pytest.approx(((pairs > 0) + 0.5 * (pairs == 0)).mean(), abs=0.01)


def test_segment_centroids(spark, small_dir):
    base = load_modelling_base(spark, small_dir)
    clusters = base.select("subid", F.pmod("subid", F.lit(3)).cast("int").alias("cluster")).where("subid % 10 <> 4")
    kept, spec = fx.segmentation_features(base)
    sums, members = defaultdict(float), defaultdict(set)
    for r in spec.long(kept).join(clusters, "subid").collect():
        sums[r.cluster, r.feature] += r.value
        members[r.cluster].add(r.subid)
    got = segments.segment_centroids(spark, small_dir, clusters).collect()
    assert {(r.cluster, r.feature): r["mean"] for r in got} == {
        key: pytest.approx(total / len(members[key[0]]), rel=1e-9) for key, total in sums.items()}
    assert all(r.size == len(members[r.cluster]) for r in got)
