"""Two-state Markov-switching volatility regime per market.

The recursion of the Hamilton filter is sequential in time but independent
across markets, so it steps through time once for many series side by side, each
step a few array operations.  The series are dealt by key; a task fits them a
block at a time, so neither a task nor a worker holds more than one block.

Per market: standardised gross returns are fitted with a two-state model
whose mean and variance switch with the state, by EM (Hamilton filter, Kim
smoother, closed-form M-step) from a fixed start, with a variance floor and an
iteration cap.  ``regime_prob`` is the smoothed probability of state 0, the
lower-variance state.  Markets with too few rows, or whose fit fails, get NULL.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# The fit runs on Python workers; ship this module's code with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_ROWS = 200
#: Rows of whole series fitted together.
BLOCK_ROWS = 250_000


def _filter(density, p, start):
    """Hamilton filter: predicted and filtered state probabilities and each step's likelihood.

    The first axis is the state, the second time, the last the series.
    """
    ahead, kept, likelihood = np.empty_like(density), np.empty_like(density), np.empty(density.shape[1:])
    now = start
    for t in range(density.shape[1]):
        if t:
            now = kept[0, t - 1] * p[0] + kept[1, t - 1] * p[1]
        ahead[:, t] = now
        joint = now * density[:, t]
        likelihood[t] = joint[0] + joint[1]
        kept[:, t] = joint / likelihood[t]
    return ahead, kept, likelihood


def _smooth(ahead, kept, p, inside):
    """Kim smoother: smoothed probabilities and summed joint transition weights."""
    smoothed, moves = kept.copy(), np.zeros_like(p)
    for t in range(kept.shape[1] - 2, -1, -1):
        ratio = np.divide(smoothed[:, t + 1], ahead[:, t + 1], out=np.zeros_like(ahead[:, t]), where=ahead[:, t + 1] > 0)
        joint = kept[:, None, t] * p * ratio
        smoothed[:, t] = joint[:, 0] + joint[:, 1]
        moves += joint * inside[t + 1]
    return smoothed, moves


def fit_series(series: list[np.ndarray], max_iter: int = 200, tol: float = 1e-8) -> list[np.ndarray | None]:
    """Smoothed probability of the lower-variance state for each series; None where the fit fails.

    Shorter series are padded with steps that tell nothing, and a series leaves
    the block as soon as its own likelihood has settled.
    """
    out: list[np.ndarray | None] = [None] * len(series)
    active = np.array([i for i, y in enumerate(series) if len(y) > 2 and np.isfinite(y).all() and np.var(y) > 0], int)
    if not len(active):
        return out
    length = np.array([len(series[i]) for i in active])
    inside = np.arange(length.max())[:, None] < length
    y = np.zeros(inside.shape)
    for k, i in enumerate(active):
        y[:length[k], k] = series[i]
    var = np.array([np.var(series[i]) for i in active])
    mu, s2 = np.tile([np.mean(series[i]) for i in active], (2, 1)), np.array([0.5 * var, 1.5 * var])
    p = np.repeat([[[0.9], [0.1]], [[0.1], [0.9]]], len(active), axis=2)
    start, before = np.full((2, len(active)), 0.5), np.full(len(active), -np.inf)
    for step in range(max_iter):
        with np.errstate(all="ignore"):
            density = np.exp(-0.5 * (y - mu[:, None]) ** 2 / s2[:, None]) / np.sqrt(2 * np.pi * s2[:, None])
            density[:, ~inside] = 1.0
            ahead, kept, likelihood = _filter(density, p, start)
            smoothed, moves = _smooth(ahead, kept, p, inside)
            weight = (smoothed * inside).sum(axis=1)
            mu = (smoothed * y).sum(axis=1) / weight
            s2 = np.maximum((smoothed * inside * (y - mu[:, None]) ** 2).sum(axis=1) / weight, 1e-6 * var)
            rows = moves.sum(axis=1, keepdims=True)
            p = np.where(rows > 0, moves / rows, 0.5)
            start = smoothed[:, 0]
            now = np.log(likelihood).sum(axis=0)
            failed = ~((likelihood > 0).all(axis=0) & (weight > 0).all(axis=0))
            settled = ~failed & ((np.abs(now - before) < tol * (1 + np.abs(now))) | (step == max_iter - 1))
        for k in np.flatnonzero(settled):
            out[active[k]] = smoothed[int(s2[0, k] > s2[1, k]), :length[k], k].copy()
        on = ~(failed | settled)
        if not on.any():
            break
        if not on.all():
            active, length, var, before, now = active[on], length[on], var[on], before[on], now[on]
            longest = length.max()
            inside, y = inside[:longest, on], y[:longest, on]
            mu, s2, p, start = mu[:, on], s2[:, on], p[:, :, on], start[:, on]
        before = now
    return out


def fit_two_state(y: np.ndarray, max_iter: int = 200, tol: float = 1e-8) -> np.ndarray | None:
    """Smoothed probability of the lower-variance state for series ``y``; None if the fit fails."""
    return fit_series([np.asarray(y, float)], max_iter, tol)[0]


def _fitted(keys: list[str], min_rows: int):
    """Fit the series of a sorted partition, a block of whole series at a time."""
    def fit(rows: pd.DataFrame, number: pd.Series) -> pd.DataFrame:
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        long_enough = rows["n_candles"].to_numpy()[starts] >= min_rows
        series = np.split(rows["z"].to_numpy(float), starts[1:])
        found = fit_series([y if fits else y[:0] for y, fits in zip(series, long_enough)])
        probs = [np.full(len(y), np.nan) if x is None else x for y, x in zip(series, found)]
        return rows[[*keys, "reg_date"]].assign(regime_prob=np.concatenate(probs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BLOCK_ROWS:
                rows = pd.concat(held, ignore_index=True)
                number = rows.groupby(keys, sort=False, dropna=False).ngroup()
                whole = number < number.iloc[-1]  # the last series may go on in the next batch
                if whole.any():
                    yield fit(rows[whole], number[whole])
                held, size = [rows[~whole]], int((~whole).sum())
        if size:
            rows = pd.concat(held, ignore_index=True)
            yield fit(rows, rows.groupby(keys, sort=False, dropna=False).ngroup())
    return run


def regime_probabilities(series: DataFrame, min_rows: int = MIN_ROWS, keys=("market",)) -> DataFrame:
    """Fit every series of standardised returns ``z``, one per ``keys``; one probability per row.

    Markets with fewer than ``min_rows`` candles are not fitted.  ``n_candles``
    counts a market's candles, those left out of the series included; without that
    column the series is taken as the whole history.
    """
    keys = list(keys)
    if "n_candles" not in series.columns:
        series = series.withColumn("n_candles", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    rows = series.select(*keys, "reg_date", "z", "n_candles").where(F.col("z").isNotNull())
    schema = StructType([*(rows.schema[c] for c in (*keys, "reg_date")), StructField("regime_prob", DoubleType())])
    fitted = rows.repartition(*keys).sortWithinPartitions(*keys, "reg_date").mapInPandas(_fitted(keys, min_rows), schema)
    return fitted.withColumn("regime_prob", F.when(~F.isnan("regime_prob"), F.col("regime_prob")))


def threshold_regime(df: DataFrame, prob: str, key="market", out: str = "regime") -> DataFrame:
    """0 where the probability is at least its own market's mean probability, else 1."""
    m = F.avg(prob).over(Window.partitionBy(key))
    return df.withColumn(out, F.when(F.col(prob).isNotNull(),
                                     F.when(F.col(prob) >= m, 0).otherwise(1)).cast("int"))


def mode_fill(df: DataFrame, col: str = "regime", key: str = "market", out: str = "filled") -> DataFrame:
    """Fill NULLs with the market's most frequent value (ties: the smaller value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    mode = counts.groupBy(key).agg(
        F.max_by(F.col(col), F.struct(F.col("_n"), -F.col(col))).alias("_mode"))
    return df.join(mode, key, "left").withColumn(out, F.coalesce(F.col(col), F.col("_mode"))) \
        .drop("_mode")
