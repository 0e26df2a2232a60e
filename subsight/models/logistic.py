"""Exact L2 logistic regression by distributed Newton steps, many models per pass.

Each model minimises  sum(log loss) + |w|^2 / (2C)  over its own rows, with an
unpenalised intercept; the optimum is unique. On unscaled features MLlib's
L-BFGS needs hundreds of passes to get near it, while Newton's method is
insensitive to feature scale and converges in a few dozen.

One pass over the (persisted) rows evaluates the loss, gradient and Hessian
of every still-active model: each partition reduces its Arrow batches to
per-model partial sums with NumPy, and the partials are summed in two shuffled
levels, so no task receives a vector from every partition. Only the summed (d+1)^2 Hessians reach
the driver, where each model takes a Newton step with backtracking. The
fits of a regularisation sweep and its cross-validation folds therefore
share the same passes instead of each running its own.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import TaskContext, cloudpickle

# The per-partition functions below run in executor Python workers. Pickling
# this module by value ships its code with each task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Task:
    """One model: its C and the rows it fits on (split, optionally minus one fold)."""
    c: float
    split: str
    left_out_fold: int | None = None

    def mask(self, split: np.ndarray, fold: np.ndarray) -> np.ndarray:
        m = split == self.split
        if self.left_out_fold is not None:
            m &= fold != self.left_out_fold
        return m

    def held_out(self, split: np.ndarray, fold: np.ndarray) -> np.ndarray:
        """Rows this model is evaluated on: its left-out fold (or none)."""
        if self.left_out_fold is None:
            return np.zeros(len(split), dtype=bool)
        return (split == self.split) & (fold == self.left_out_fold)


def _design(pdf: pd.DataFrame) -> np.ndarray:
    x = np.vstack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, 0))
    return np.hstack([x, np.ones((len(pdf), 1))])


def _partials(rows: DataFrame, tasks: list, weights: np.ndarray, dim: int) -> tuple:
    """Summed [loss, gradient, Hessian] of every task at ``weights`` (one Spark job).

    Hessians are symmetric, so only their upper halves are shuffled.
    """
    k, half = len(tasks), np.triu_indices(dim)
    groups = max(1, round(rows.rdd.getNumPartitions() ** 0.5))

    def per_partition(batches):
        loss, grad, hess = np.zeros(k), np.zeros((k, dim)), np.zeros((k, dim, dim))
        for pdf in batches:
            if not len(pdf):
                continue
            a = _design(pdf)
            y = pdf["label"].to_numpy(dtype=float)
            split, fold = pdf["split"].to_numpy(), pdf["fold"].to_numpy()
            for i, t in enumerate(tasks):
                m = t.mask(split, fold)
                if not m.any():
                    continue
                am, ym = a[m], y[m]
                z = am @ weights[i]
                p = 0.5 * (1.0 + np.tanh(0.5 * z))
                loss[i] += float(np.sum(np.logaddexp(0.0, z) - ym * z))
                grad[i] += am.T @ (p - ym)
                hess[i] += (am * (p * (1.0 - p))[:, None]).T @ am
        group = TaskContext.get().partitionId() % groups
        yield pd.DataFrame({"part": group, "model": range(k),
                            "v": [np.r_[loss[i], grad[i], hess[i][half]] for i in range(k)]})

    parts = rows.select("label", "split", "fold", "features").mapInPandas(
        per_partition, "part int, model int, v array<double>")
    summed = (parts.groupBy("part", "model").agg(Summarizer.sum(array_to_vector("v")).alias("s"))
              .groupBy("model").agg(Summarizer.sum(F.col("s")).alias("s")))
    loss, grad, hess = np.zeros(k), np.zeros((k, dim)), np.zeros((k, dim, dim))
    for r in summed.collect():
        i, total = r["model"], r["s"].toArray()
        loss[i], grad[i] = total[0], total[1:1 + dim]
        hess[i][half] = total[1 + dim:]
        hess[i].T[half] = total[1 + dim:]
    return loss, grad, hess


def _penalised(tasks, weights, sums):
    """Add each model's penalty to the sums over its rows."""
    loss, grad, hess = sums
    for i, t in enumerate(tasks):
        w = np.r_[weights[i][:-1], 0.0]
        loss[i] += float(w @ w) / (2.0 * t.c)
        grad[i] += w / t.c
        hess[i] += np.diag(np.r_[np.full(len(w) - 1, 1.0 / t.c), 0.0])
    return loss, grad, hess


def _settled(w, loss, grad, step, i, rel: float = 1e-14) -> bool:
    """Take the last Newton step of model ``i`` and report True if its decrement is negligible."""
    if float(grad[i] @ step[i]) > rel * (1.0 + abs(float(loss[i]))):
        return False
    w[i] = w[i] - step[i]
    return True


def fit_many(rows: DataFrame, tasks: list, n_features: int, max_iter: int = 100,
             tol: float = 1e-10) -> np.ndarray:
    """Optimal [w..., b] for every task; ``rows`` has label, split, fold, features (array).

    Passes only carry the models that have not converged yet. A model stops
    when its step is below ``tol`` or when its Newton decrement (the predicted
    loss decrease, grad . step) is at the rounding level of the loss, where a
    trial point's loss can no longer be told apart from the current one.
    """
    dim = n_features + 1
    k = len(tasks)
    w = np.zeros((k, dim))
    loss, grad, hess = _penalised(tasks, w, _partials(rows, tasks, w, dim))
    step = np.stack([np.linalg.lstsq(hess[i], grad[i], rcond=None)[0] for i in range(k)])
    t = np.ones(k)
    active = [i for i in range(k) if not _settled(w, loss, grad, step, i)]
    for _ in range(max_iter):
        if not active:
            break
        sub = [tasks[i] for i in active]
        trial = np.stack([w[i] - t[i] * step[i] for i in active])
        l2, g2, h2 = _penalised(sub, trial, _partials(rows, sub, trial, dim))
        still = []
        for j, i in enumerate(active):
            decrease = t[i] * float(grad[i] @ step[i])
            if l2[j] <= loss[i] - 1e-4 * decrease or t[i] < 1e-8:
                moved = np.max(np.abs(trial[j] - w[i]))
                w[i], loss[i], grad[i], hess[i] = trial[j], l2[j], g2[j], h2[j]
                step[i] = np.linalg.lstsq(hess[i], grad[i], rcond=None)[0]
                t[i] = 1.0
                if moved <= tol * (1.0 + np.max(np.abs(w[i]))) or _settled(w, loss, grad, step, i):
                    continue
            else:
                t[i] *= 0.5
            still.append(i)
        active = still
    return w


def held_out_accuracy(rows: DataFrame, tasks: list, weights: np.ndarray) -> list:
    """Per task: accuracy on its left-out fold (P(label=1) > 0.5 predicts 1), or None."""
    k = len(tasks)

    def per_partition(batches):
        acc = np.zeros(2 * k)
        for pdf in batches:
            if not len(pdf):
                continue
            a = _design(pdf)
            y = pdf["label"].to_numpy(dtype=float)
            split, fold = pdf["split"].to_numpy(), pdf["fold"].to_numpy()
            for i, t in enumerate(tasks):
                m = t.held_out(split, fold)
                if m.any():
                    pred = (a[m] @ weights[i] > 0.0).astype(float)
                    acc[2 * i] += float(np.sum(pred == y[m]))
                    acc[2 * i + 1] += float(m.sum())
        yield pd.DataFrame({"v": [acc]})

    parts = rows.select("label", "split", "fold", "features").mapInPandas(per_partition, "v array<double>")
    s = parts.select(Summarizer.sum(array_to_vector("v")).alias("s")).first()["s"].toArray()
    return [float(s[2 * i] / s[2 * i + 1]) if s[2 * i + 1] > 0 else None for i in range(k)]


def probability(weights: np.ndarray, features: str = "features") -> Column:
    """P(label = 1) for an array<double> feature column, as a native expression."""
    coef = F.array(*[F.lit(float(v)) for v in weights[:-1]])
    dot = F.aggregate(F.zip_with(F.col(features), coef, lambda x, c: x * c), F.lit(0.0),
                      lambda acc, v: acc + v)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(dot + F.lit(float(weights[-1])))))
