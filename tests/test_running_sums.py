"""Two-level running sums and the win rate built on them, against a single plain window."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tickframe.functions.rolling import preceding_sums
from tickframe.functions.timecols import time_block

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _plain_before(df, keys, order, col):
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.sum(col).over(w)


def test_preceding_sums_match_a_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # key 1 is hot: most rows, spread over many blocks; values are whole numbers or NULL
        key = 1 if rng.random() < 0.7 else rng.randint(2, 6)
        at = T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 40))
        v = None if rng.random() < 0.2 else float(rng.randint(-50, 50))
        rows.append((key, at, i, v))
    df = spark.createDataFrame(rows, "k bigint, at timestamp_ntz, seq int, v double") \
        .dropDuplicates(["k", "at"])
    got = preceding_sums(df.withColumn("block", time_block("at", 24)), ["k"], "at", "block", ["v"])
    want = df.withColumn("want", _plain_before(df, ["k"], "at", "v"))
    joined = got.join(want, ["k", "at"]).select("k", "at", "v_before", "want").collect()
    assert len(joined) == df.count()
    for r in joined:
        assert r.v_before == r.want, r


def test_first_row_of_every_key_has_no_earlier_sum(spark):
    rows = [(1, T0, 5.0), (1, T0 + dt.timedelta(days=3), 2.0), (2, T0, None),
            (2, T0 + dt.timedelta(hours=1), 4.0), (2, T0 + dt.timedelta(days=1), 1.0)]
    df = spark.createDataFrame(rows, "k bigint, at timestamp_ntz, v double")
    got = preceding_sums(df.withColumn("block", time_block("at", 24)), ["k"], "at", "block", ["v"])
    out = {(r.k, r.at): r.v_before for r in got.collect()}
    assert out == {(1, T0): None, (1, T0 + dt.timedelta(days=3)): 5.0,
                   (2, T0): None, (2, T0 + dt.timedelta(hours=1)): None,
                   (2, T0 + dt.timedelta(days=1)): 4.0}


def test_composed_means_equal_direct_frames(spark):
    from tickframe.functions.rolling import full_mean, series_window, with_full_means
    rng = random.Random(11)
    rows = []
    for market in ("KRW-A", "KRW-B", "KRW-C"):
        n = {"KRW-A": 520, "KRW-B": 199, "KRW-C": 260}[market]
        for i in range(n):
            # interior NULLs blank every frame that holds them; KRW-B never fills 200 rows
            x = None if rng.random() < 0.01 else float(rng.randint(1, 10**6))
            rows.append((market, T0.date() + dt.timedelta(days=i), x))
    df = spark.createDataFrame(rows, "market string, reg_date date, x double")
    w = series_window()
    sizes = (3, 5, 10, 20, 50, 100, 200)
    got = with_full_means(df, "x", w, sizes, "m{}")
    want = df.withColumns({f"d{n}": full_mean(F.col("x"), w, n) for n in sizes})
    out = got.join(want, ["market", "reg_date"]).collect()
    assert len(out) == len(rows)
    filled = 0
    for r in out:
        for n in sizes:
            a, b = r[f"m{n}"], r[f"d{n}"]
            assert (a is None) == (b is None), (r.market, r.reg_date, n, a, b)
            if a is not None:
                filled += 1
                assert abs(a - b) <= 1e-12 * abs(b), (r.market, r.reg_date, n, a, b)
    assert filled > 0
