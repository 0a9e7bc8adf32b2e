"""Indicator values on a hand-checkable ramp, flat data, and layout independence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.operators.indicators import cci, indicator_panel

D0 = dt.date(2023, 1, 1)
SCHEMA = "reg_date date, market string, symbol string, open double, high double, low double, " \
         "close double, volume double"


def ramp(n=210, market="KRW-R", flat_row=None):
    rows = []
    for i in range(1, n + 1):
        c = 100.0 + i
        hi, lo = (c, c) if i == flat_row else (c + 1, c - 2)
        rows.append((D0 + dt.timedelta(days=i - 1), market, market[4:], c, hi, lo, c, 10.0 * i))
    return rows


def test_ramp_row_200(spark):
    df = indicator_panel(spark.createDataFrame(ramp(), SCHEMA))
    r = df.where(F.col("reg_date") == D0 + dt.timedelta(days=199)).first()
    assert r.RSI == 100 and r.stochK == 100 and r.stochD == 100
    assert r.stochRSI is None
    assert r.TP == pytest.approx(299.666667, abs=1e-6)
    assert r.SMA_200 == pytest.approx(200.5)
    assert r.MACD == pytest.approx(7) and r.MACD_diff_signal == pytest.approx(0, abs=1e-9)
    assert r.volMACD == pytest.approx(1657.5) and r.volMACD_diff_signal == pytest.approx(36)
    assert r.Chaikin == pytest.approx(11.666667, abs=1e-6)
    assert r.Boll_width == pytest.approx(23.664319, abs=1e-6)
    c = cci(spark.createDataFrame(ramp(), SCHEMA)).where(
        F.col("reg_date") == D0 + dt.timedelta(days=199)).first()
    assert c.CCI == pytest.approx(126.666667, abs=1e-6)


def test_first_complete_rows(spark):
    df = indicator_panel(spark.createDataFrame(ramp(), SCHEMA)).orderBy("reg_date").collect()
    assert df[12].RSI is None and df[13].RSI is not None
    assert df[198].SMA_200 is None and df[199].SMA_200 is not None
    assert df[24].MACD is None and df[25].MACD is not None
    assert df[32].MACD_diff_signal is None and df[33].MACD_diff_signal is not None


def test_flat_series_and_flat_candle(spark):
    flat = [(D0 + dt.timedelta(days=i), "KRW-F", "F", 5.0, 5.0, 5.0, 5.0, 1.0) for i in range(30)]
    rows = indicator_panel(spark.createDataFrame(flat, SCHEMA)).orderBy("reg_date").collect()
    assert all(r.RSI is None and r.stochK is None for r in rows)
    assert all(r.Boll_width == 0 for r in rows[19:])
    one = indicator_panel(spark.createDataFrame(ramp(flat_row=50), SCHEMA)).orderBy("reg_date").collect()
    assert all(one[i].Chaikin is None for i in range(49, 59))
    assert one[59].Chaikin is not None


def test_market_and_layout_independence(spark):
    a = spark.createDataFrame(ramp(market="KRW-A"), SCHEMA)
    b = spark.createDataFrame(ramp(120, market="KRW-B", flat_row=30), SCHEMA)
    alone = indicator_panel(a).orderBy("reg_date").collect()
    mixed = indicator_panel(b.unionByName(a).repartition(7).orderBy(F.rand(3))) \
        .where("market = 'KRW-A'").orderBy("reg_date").collect()
    assert alone == mixed
