"""Worked cases: sells never exceed holdings, unusable prices, repeated orders, short markets, late snapshots."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.operators import orders
from tickframe.operators.regime import regime_probabilities
from tickframe.operators.universe import drop_outlier_symbols
from tickframe.plans.market_data import load_premium
from tickframe.session import run_dir
from tickframe.sources.quotes import premium_alerts, snapshot_premium
from tickframe.sources.schemas import FEEDS
from tickframe.sources.sentiment import live_readings, merge_readings

NOW = dt.datetime(2024, 5, 1, 3)


def test_signal_sells_take_what_expiry_sells_leave(spark):
    accounts = spark.createDataFrame(
        [(1, "AAA", "KRW", Decimal(10), Decimal(0)), (1, "BBB", "KRW", Decimal(5), Decimal(0))],
        "account_id long, symbol string, unit_currency string, balance decimal(28,8), locked decimal(28,8)")
    expired = spark.createDataFrame([(1, "KRW-AAA", Decimal(4))], "account_id long, market string, expired_volume decimal(28,8)")
    shorts = spark.createDataFrame([("KRW-AAA", "AAA"), ("KRW-BBB", "BBB")], "market string, symbol string")
    expiry = orders.expiry_plan(expired, accounts)
    later = orders.sell_plan(orders.after_sells(accounts, expiry), shorts)
    assert {r.market: r.volume for r in expiry.collect()} == {"KRW-AAA": 6}
    assert {r.market: r.volume for r in later.collect()} == {"KRW-AAA": 4, "KRW-BBB": 5}


@pytest.mark.parametrize("base, local, rows", [(100.0, 110.0, 1), (100.0, 0.0, 0), (0.0, 110.0, 0), (100.0, None, 0)])
def test_a_missing_or_zero_price_gives_no_premium_and_no_alert(spark, base, local, rows):
    pairs = [("Binance", "BTC/USDT", base, 1.0), ("Bithumb", "BTC/KRW", local, 1.0), ("Upbit", "BTC/KRW", local, 1.0)]
    quotes = spark.createDataFrame([(1, "btc", pairs, NOW)], FEEDS["pair_quote_feed"])
    premium = snapshot_premium(quotes)
    assert premium.count() == rows and premium_alerts(premium).count() == rows


def test_alerts_and_hours_survive_later_loads(spark):
    def quotes(*snapshots):
        return spark.createDataFrame(
            [(i, "btc", [("Binance", "BTC/USDT", 100.0, 1.0), ("Bithumb", "BTC/KRW", local, 1.0), ("Upbit", "BTC/KRW", local, 1.0)],
              NOW + dt.timedelta(hours=i)) for i, local in snapshots],
            FEEDS["pair_quote_feed"])
    premium, alerts = run_dir(spark, "premium"), run_dir(spark, "alerts")
    for batch in ([(1, 110.0), (2, 100.0)], [(3, 120.0)], [(3, 120.0)], [(1, 101.0)]):
        load_premium(spark, quotes(*batch), premium, alerts)
    assert spark.read.parquet(premium).count() == 3
    assert [r.snapshot_id for r in spark.read.parquet(alerts).collect()] == [3]  # the first was corrected


def test_outlier_symbols_leave_only_the_days_before(spark):
    days = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), None]
    universe = spark.createDataFrame([(d, s) for d in days for s in ("A", "B", None)], "reg_date date, symbol string")
    outliers = spark.createDataFrame([("A",), ("A",), (None,)], "symbol string")
    left = {tuple(r) for r in drop_outlier_symbols(universe, outliers, "2024-05-02").collect()}
    assert left == {(d, s) for d in days for s in ("A", "B", None)} - {(days[0], "A")}


def test_the_regime_minimum_counts_candles_not_complete_rows(spark):
    rng = np.random.default_rng(1)
    z = [float(x) for x in np.r_[rng.normal(0, .2, 40), rng.normal(0, 3, 40)]]
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    rows = [(m, d, x, n) for m, n in (("long", 730), ("short", 150)) for d, x in zip(days, z)]
    got = regime_probabilities(spark.createDataFrame(rows, "market string, reg_date date, z double, n_candles long"))
    assert {r.market: r.n for r in got.groupBy("market").agg(F.count("regime_prob").alias("n")).collect()} == {"long": 80, "short": 0}


def test_an_older_late_sentiment_batch_changes_nothing(spark):
    def batch(hour, value):
        return live_readings(spark.createDataFrame(
            [("latest", value, "Fear", "2024-05-01T00:00:00+00:00", NOW + dt.timedelta(hours=hour))],
            "source string, value long, value_classification string, update_time string, fetched_at timestamp"))
    path = os.path.join(run_dir(spark, "test"), "sentiment")
    for hour, value in ((2, 40), (1, 10)):
        merge_readings(spark, path, batch(hour, value))
    assert [r.value for r in spark.read.parquet(path).collect()] == [40]
