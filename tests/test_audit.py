"""Worked cases of costs, reconciliation, risk, past knowledge and feature importance, on rows made up for them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tickframe.operators import audit, risk, vintage
from tickframe.sources.candles import candle_versions
from tickframe.sources.catalog import status_history
from tickframe.sources.schemas import FEEDS

D = dt.date(2024, 12, 30)
UTC = dt.timezone.utc
TRADES = "uuid string, account_id bigint, type string, market string, executed_volume decimal(28,8), created_at timestamp_ntz"


def test_market_that_leaves_and_returns_starts_a_new_period(spark):
    def seen(market, day, warning):
        return market, None, None, warning, dt.datetime(2024, 1, day, 3, tzinfo=UTC)
    rows = [seen("KRW-A", d, None) for d in (1, 2, 4)] + [seen("KRW-B", d, "NONE" if d < 3 else "CAUTION") for d in (1, 2, 3, 4)]
    got = status_history(spark.createDataFrame(rows * 2, FEEDS["exchange_markets"])).orderBy("market", "valid_from").collect()
    assert [(r.market, r.market_warning, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_snapshots, r.ended_by) for r in got] == [
        ("KRW-A", None, 1, 3, 2, "absent"), ("KRW-A", None, 4, None, 1, None),
        ("KRW-B", "NONE", 1, 3, 2, "status"), ("KRW-B", "CAUTION", 3, None, 2, None)]


def test_slippage_is_positive_when_fills_are_worse_than_average(spark):
    at = dt.datetime(2024, 5, 6, 10)
    trades = spark.createDataFrame([(u, 1, kind, m, Decimal(2), at) for u, kind, m in
                                    (("a", "buy", "KRW-A"), ("b", "sell", "KRW-A"), ("c", "buy", "KRW-B"), ("d", "buy", "KRW-A"))], TRADES)
    fills = spark.createDataFrame([("a", 220.0, 2.0, 1.0), ("b", 190.0, 2.0, 0.5), ("c", 10.0, 1.0, 0.0), ("d", None, None, 9.0)],
                                  "uuid string, amount double, filled double, paid_fee double")
    candles = spark.createDataFrame([("KRW-A", at.date(), 10.0, 1000.0), ("KRW-B", at.date(), 0.0, 5.0)],
                                    "market string, reg_date date, volume double, acc_trade_sum double")
    a, b = audit.execution_costs(trades, fills, candles).orderBy("market").collect()
    assert (a.month, a.n_orders, a.amount, a.fee, a.n_unpriced) == (dt.date(2024, 5, 1), 2, 410.0, 1.5, 0)
    assert a.slippage == pytest.approx(30) and a.slippage_pct == pytest.approx(30 / 410 * 100)
    assert (b.n_orders, b.n_unpriced, b.slippage, b.slippage_pct) == (1, 1, None, None)


def test_balances_that_trades_do_not_explain(spark):
    def row(day, currency, balance):
        return 1, dt.datetime(2024, 5, day, tzinfo=UTC), currency, "KRW", balance, "0", None, None
    balances = spark.createDataFrame([row(1, "KRW", "5"), row(2, "A", "3"), row(2, "B", "x"), row(4, "A", "10")], FEEDS["account_balances"])
    trades = spark.createDataFrame([
        ("a", 1, "buy", "KRW-A", Decimal(3), dt.datetime(2024, 5, 2, 9)),        # the instant of the second snapshot
        ("b", 1, "buy", "KRW-A", Decimal(5), dt.datetime(2024, 5, 2, 9, 0, 1)),
        ("c", 1, "sell", "KRW-C", Decimal(1), dt.datetime(2024, 5, 3, 9)),
        ("d", 1, "buy", "BTC-A", Decimal(7), dt.datetime(2024, 5, 3, 9))], TRADES)
    rows = audit.balance_reconciliation(balances, trades).orderBy("fetched_at", "symbol").collect()
    assert [(r.symbol, *(None if v is None else int(v) for v in r[3:])) for r in rows] == [
        ("A", 0, 3, 3, 0), ("B", 0, None, 0, None),
        ("A", 3, 10, 5, 2), ("B", None, 0, 0, None), ("C", 0, 0, -1, 1)]


def test_loss_of_a_holding_follows_its_market(spark):
    closes = [(D - dt.timedelta(days=k), "KRW-A", 50.0 if k == 3 else 100.0) for k in range(30)]
    candles = spark.createDataFrame(closes, "reg_date date, market string, close double")
    accounts = spark.createDataFrame([(1, "A", Decimal(2)), (1, "KRW", Decimal(7)), (1, "Z", Decimal(1)), (2, "KRW", None)],
                                     "account_id bigint, symbol string, balance decimal(28,8)")
    one, two = risk.portfolio_risk(accounts, candles, D).orderBy("account_id").collect()
    assert (one.value, one.n_unpriced, one.var_95, one.worst_result, one.worst_date) == (207.0, 1, 0.0, -100.0, D - dt.timedelta(days=3))
    assert one.shortfall_95 == pytest.approx(100 / 364)  # all dates but the one that rose
    assert (two.value, two.var_95, two.shortfall_95, two.worst_date) == (0.0, 0.0, 0.0, D - dt.timedelta(days=364))


def test_late_candles_never_change_what_was_known(spark):
    draw = random.Random(5)

    def version(day, close, late):
        fetched = dt.datetime.combine(day, dt.time(14), UTC) + dt.timedelta(days=late)
        return "KRW-A", None, f"{day}T09:00:00", 1.0, 1.0, 1.0, close, 0, 1.0, 1.0, None, fetched
    days = [D - dt.timedelta(days=k) for k in range(40)]
    early = [version(d, draw.uniform(1, 9), 0) for d in days if d != D - dt.timedelta(days=5)]
    late = [version(d, draw.uniform(1, 9), 60) for d in days]

    def run(rows):
        feed = spark.createDataFrame(rows, FEEDS["candle_feed"])
        return {r.reg_date: r for r in vintage.picks_as_known(candle_versions(feed), D).collect()}
    before, after = run(early), run(early + late)
    assert before and all(r.rsi_known == r.rsi_final for r in before.values())
    assert {d: r.rsi_known for d, r in after.items() if r.rsi_known is not None} == {d: r.rsi_known for d, r in before.items()}
    assert all(r.rsi_final is not None and r.rsi_final != r.rsi_known for r in after.values())
