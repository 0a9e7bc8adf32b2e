"""Regime fit on planted variance regimes; return model on a planted signal."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tickframe.operators.regime import fit_two_state, mode_fill, regime_probabilities, threshold_regime

D0 = dt.date(2022, 1, 1)


def planted(n=400, seed=1):
    rng = np.random.default_rng(seed)
    state = np.zeros(n, dtype=int)
    for i in range(1, n):
        state[i] = state[i - 1] if rng.random() < 0.97 else 1 - state[i - 1]
    y = np.where(state == 0, rng.normal(0, 0.5, n), rng.normal(0, 3.0, n))
    return y, state


def test_fit_recovers_planted_states():
    y, state = planted()
    p0 = fit_two_state((y - y.mean()) / y.std())
    guess = np.where(p0 >= p0.mean(), 0, 1)
    assert (guess == state).mean() > 0.85


def test_grouped_fit_short_series_and_threshold(spark):
    y, state = planted(300, seed=3)
    rows = [("KRW-L", D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)]
    rows += [("KRW-S", D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(y[:150])]
    df = spark.createDataFrame(rows, "market string, reg_date date, z double")
    out = threshold_regime(regime_probabilities(df), "regime_prob")
    got = {(r.market, r.reg_date): r for r in out.collect()}
    assert all(got[("KRW-S", D0 + dt.timedelta(days=i))].regime is None for i in range(150))
    long_rows = [got[("KRW-L", D0 + dt.timedelta(days=i))] for i in range(300)]
    agree = np.mean([r.regime == s for r, s in zip(long_rows, state)])
    assert agree > 0.8


def test_mode_fill_ties_to_smaller(spark):
    df = spark.createDataFrame([("A", 1, 0), ("A", 2, 1), ("A", 3, None), ("B", 1, None)],
                               "market string, d int, regime int")
    out = {(r.market, r.d): r.filled for r in mode_fill(df).collect()}
    assert out == {("A", 1): 0, ("A", 2): 1, ("A", 3): 0, ("B", 1): None}
