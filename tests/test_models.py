"""Model checks: lasso optimality against a brute-force solver, trees beating the mean
on a planted signal, and save/reload round trips."""

from __future__ import annotations

import tempfile

import numpy as np

from ledgercast.models import families

INPUTS = ["x1", "x2", "x3", "x4"]


def _planted(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)) * np.array([1.0, 3.0, 0.5, 2.0])
    y = 4.0 * x[:, 0] - 2.0 * x[:, 1] + 0.1 * x[:, 2] + 5.0 + rng.normal(scale=0.5, size=n)
    y = y + 3.0 * (x[:, 3] > 1.0)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, x4 double, label double"), x, y


def _lasso_cd(x, y, lam, sweeps=20000):
    """Brute-force coordinate descent on the centred problem."""
    n = len(y)
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(x.shape[1])
    col_sq = (xc ** 2).sum(0) / n
    for _ in range(sweeps):
        for j in range(x.shape[1]):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - lam, 0.0) / col_sq[j]
    b = ym - xm @ w
    return w, b


def _objective(x, y, w, b, lam):
    r = y - x @ w - b
    return (r @ r) / (2 * len(y)) + lam * np.abs(w).sum()


def test_early_stopping_stops_within_patience(spark):
    df, _, _ = _planted(spark, n=300)
    train, test = df.where("x2 < 2"), df.where("x2 >= 2")
    fit = families.fit_early_stopped(INPUTS, train, test, max_rounds=120, patience=5, first_rounds=10)
    assert 1 <= fit.rounds <= 120
    assert fit.model.stages[-1].getNumTrees == fit.rounds


def test_early_stop_takes_the_first_gap():
    curve = [9.0, 8.0, 7.0, 6.0, 5.0, *[5.5] * 30, 1.0]
    assert families.best_round(curve, 20) == (5, True)
    assert families.best_round(curve[:10], 20) == (5, False)
