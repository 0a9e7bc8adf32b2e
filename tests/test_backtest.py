"""The model on past dates knows nothing later, and paper trades carry their balances on."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickframe.operators.paper import paper_trades
from tickframe.plans import backtest
from tickframe.plans.inputs import Inputs
from tickframe.sources.schemas import FEEDS

FIRST, DAYS = dt.date(2023, 1, 1), 290
AS_OF = FIRST + dt.timedelta(days=DAYS - 1)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Made-up feeds: markets whose returns repeat the sign of the week before, a gap, and a listing with an outlying cap."""
    rng, candles = np.random.default_rng(8), []
    for m in range(8):
        drift = np.repeat(np.where(np.arange(DAYS // 14 + 1) % 2 == m % 2, 0.02, -0.02), 14)[:DAYS]
        price = 100 * np.exp(np.cumsum(drift + rng.normal(0, 0.01, DAYS)))
        for i, p in enumerate(price.tolist()):
            day = FIRST + dt.timedelta(days=i)
            if m == 3 and i % 50 == 7:
                continue
            candles.append((f"KRW-M{m}", f"{day}T00:00:00", f"{day}T00:00:00", p * .99, p * 1.02, p * .97, p, i,
                            1e6, float(rng.uniform(50, 90)), p, dt.datetime.combine(day, dt.time(12))))
    caps, moods = [], []
    for i in range(DAYS):
        noon = dt.datetime.combine(FIRST + dt.timedelta(days=i), dt.time(3))
        moods.append(("latest", 40 + i % 20, "Fear", noon.isoformat() + "+00:00", None, noon))
        caps += [(m, f"M{m}", "x", "x", m, None, None, None, None, None, {"USD": (1.0, 1.0, 2e6 + m * 1e5, 0.0, None)}, noon)
                 for m in range(8)]
    root = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in (("candle_feed", candles), ("cap_listings", caps), ("sentiment_feed", moods)):
        spark.createDataFrame(rows, FEEDS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def changed_after(spark, root, date, target):
    """The same feeds with every later close tripled and some later candles missing."""
    later = F.col("candle_date_time_kst") > F.lit(f"{date}T23")
    candles = Inputs(spark, root).feed("candle_feed").where(~later | (F.col("timestamp") % 5 > 0))
    candles.withColumn("trade_price", F.when(later, F.col("trade_price") * 3).otherwise(F.col("trade_price"))) \
        .write.parquet(f"{target}/candle_feed.parquet")
    for name in ("cap_listings", "sentiment_feed"):
        Inputs(spark, root).feed(name).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_predictions_do_not_see_later_candles(spark, feeds, tmp_path):
    dates = backtest.past_weeks(AS_OF, 2)
    got = backtest.walk_forward_scores(spark, feeds, AS_OF, 2, f"{tmp_path}/run").toPandas().set_index(["reg_date", "market"])
    assert sorted(set(got.index)) == [(d, f"KRW-M{m}") for d in dates for m in range(8)]
    assert got["real"].notna().all() and np.corrcoef(got["pred"], got["real"])[0, 1] > 0.5

    other = changed_after(spark, feeds, dates[0], tmp_path / "other")
    late = backtest.walk_forward_scores(spark, other, AS_OF, 2).where(F.col("reg_date") == dates[0]).toPandas().set_index(["reg_date", "market"])
    assert np.array_equal(late["pred"], got.loc[late.index, "pred"]) and len(late) == 8
    assert not np.allclose(late["real"].astype(float), got.loc[late.index, "real"], equal_nan=True)

    means = spark.read.parquet(f"{tmp_path}/run/signal_returns").toPandas().set_index("reg_date")
    day = got.loc[dates[1]]
    assert np.isclose(means.loc[dates[1], "real_long"], day.loc[day["is_long"], "real"].mean())


def test_paper_trades_of_three_dates(spark):
    d = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    signals = spark.createDataFrame([
        (d[0], "KRW-A", True, False), (d[0], "KRW-BTC", True, False), (d[0], "KRW-C", True, False),
        (d[1], "KRW-A", True, False), (d[1], "KRW-C", False, True)], "reg_date date, market string, is_long boolean, is_short boolean")
    closes = spark.createDataFrame([
        (m, day, p) for m, prices in (("KRW-A", (3.0, 10.0, 20.0)), ("KRW-BTC", (5.0, 5.0, 5.0)), ("KRW-C", (100.0, 200.0, 1.0)))
        for day, p in zip(d, prices)], "market string, reg_date date, close double")
    trades = paper_trades(signals, closes, {1: 10_000.0})
    got = [tuple(r)[1:] for r in trades.where("phase != 'held'").orderBy("reg_date", F.desc("phase"), "market").collect()]
    # Three longs share 10,000: 3,000 each, the share of the market that is never traded stays cash.
    third = Decimal("1000.00000000")
    cash = 10_000 - 3000 - 3000
    assert got[:2] == [(d[0], "buy", "KRW-A", third, 3.0, cash, third), (d[0], "buy", "KRW-C", Decimal(30), 100.0, cash, Decimal(30))]
    # The short market brings 6,000, and the one long gets all the cash.
    assert got[2:4] == [(d[1], "sell", "KRW-C", Decimal(30), 200.0, cash + 6000.0, Decimal(0)),
                        (d[1], "buy", "KRW-A", third, 10.0, 0.0, Decimal(2000))]
    # Without signals only the lots of 1 January count as old: the rest of the balance goes.
    assert got[4:] == [(d[2], "expiry", "KRW-A", Decimal(1000), 20.0, 20_000.0, Decimal(1000))]

    values, summary = backtest.run_metrics(trades, closes)
    assert [r.value for r in values.orderBy("reg_date").collect()] == [10_000, 20_000, 40_000]
    run = summary.first()
    assert (run.total_return, run.max_drawdown, run.win_rate) == (3.0, 0.0, 1.0)
