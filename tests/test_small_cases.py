"""Worked cases for order plans, premium, conversions and universe filters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickframe.functions.coerce import market_symbol, sentiment_level
from tickframe.functions.timecols import iso_to_local
from tickframe.operators import orders as od
from tickframe.operators.universe import candle_span, eligible_listings
from tickframe.plans.portfolio import daily_performance_report, portfolio_value
from tickframe.sources.quotes import first_price, premium_alerts, snapshot_premium

D = dt.date(2024, 12, 30)
ACCTS = "account_id bigint, symbol string, unit_currency string, balance decimal(28,8), " \
        "locked decimal(28,8)"


def test_performance_report_is_sorted_with_a_header(spark, tmp_path):
    root = data_dir("sf0.01")
    report = daily_performance_report(spark, root, f"{tmp_path}/report")
    values = {(r.account_id, r.reg_date): r for r in portfolio_value(spark, root).collect()}
    for row in report.collect():
        value = values[row.account_id, row.reg_date]
        assert row.reg_date == max(d for a, d in values if a == row.account_id)
        assert row.value == f"{value.value:,.0f}" and row.n_unpriced == value.n_unpriced
        assert row.daily_return == (None if value.daily_return is None else f"{value.daily_return * 100:.2f}%")
    lines = [line.split(",")[:1] + line.split(",")[1:2] for f in sorted((tmp_path / "report").glob("part-*")) for line in f.read_text().splitlines()]
    assert lines[0] == ["account_id", "reg_date"] and report.count() == len([x for x in lines if x != lines[0]])
    days = [(day, int(account)) for account, day in lines if account != "account_id"]
    assert days == sorted(days) and len(days) == report.count()


def test_budget_keeps_excluded_share(spark):
    accounts = spark.createDataFrame([(1, "KRW", "KRW", Decimal("100500.9"), Decimal(0))], ACCTS)
    longs = spark.createDataFrame([(D, "KRW-A"), (D, "KRW-B"), (D, "KRW-BTC")],
                                  "reg_date date, market string")
    plan = od.buy_plan(accounts, longs, D).collect()
    assert sorted((r.market, r.price) for r in plan) == [("KRW-A", 33000), ("KRW-B", 33000)]


def test_expiry_sells_remainder_or_expired(spark):
    accounts = spark.createDataFrame([(1, "A", "KRW", Decimal(10), Decimal(0)),
                                      (1, "B", "KRW", Decimal(4), Decimal(0))], ACCTS)
    expired = spark.createDataFrame([(1, "KRW-A", Decimal(4)), (1, "KRW-B", Decimal(4))],
                                    "account_id bigint, market string, expired_volume decimal(28,8)")
    default = {r.market: r.volume for r in od.expiry_plan(expired, accounts).collect()}
    assert default == {"KRW-A": Decimal(6)}
    other = {r.market: r.volume for r in od.expiry_plan(expired, accounts, sell="expired").collect()}
    assert other == {"KRW-A": Decimal(4), "KRW-B": Decimal(4)}


def test_recurring_buy_statuses(spark):
    accounts = spark.createDataFrame([(1, "KRW", "KRW", Decimal(10000), Decimal(0)),
                                      (2, "KRW", "KRW", Decimal(10001), Decimal(0)),
                                      (3, "KRW", "KRW", None, Decimal(0)),
                                      (4, "BTC", "KRW", Decimal(1), Decimal(0))], ACCTS)
    ids = spark.createDataFrame([(i,) for i in range(1, 5)], "account_id bigint")
    out = {r.account_id: (r.status, r.price) for r in od.recurring_buy_plan(ids, accounts).collect()}
    assert out == {1: ("low_balance", None), 2: ("order", 10000), 3: ("low_balance", None),
                   4: ("no_cash_row", None)}


def test_premium_and_alerts(spark):
    def snap(i, local):
        pairs = [("Other", "BTC/KRW", 1.0), ("Binance", "BTC/USDT", 100.0),
                 ("UPBIT", "BTC/KRW", local), ("binance", "BTC/USDT", 999.0)]
        return (i, dt.datetime(2024, 1, 1, i, tzinfo=dt.timezone.utc), pairs)
    schema = "snapshot_id bigint, fetched_at timestamp, " \
             "market_pairs array<struct<exchange_name:string,market_pair:string,price:double>>"
    df = spark.createDataFrame([snap(1, 104.0), snap(2, 96.0), snap(3, 102.0)], schema)
    prem = {r.snapshot_id: r.diff_per for r in snapshot_premium(df).collect()}
    assert prem == pytest.approx({1: 4.0, 2: -4.0, 3: 2.0})
    assert sorted(r.snapshot_id for r in premium_alerts(snapshot_premium(df)).collect()) == [1, 2]


def test_filters_and_conversions(spark):
    caps = spark.createDataFrame(
        [(D, "A", 1_000_000.0, ["asset-backed-stablecoin"]), (D, "B", 2e6, []),
         (D, "C", 2e6, None), (D, "E", 1_000_000.0, None), (D, "F", 2e6, ["stablecoin"])],
        "reg_date date, symbol string, market_cap double, tags array<string>")
    assert sorted(r.symbol for r in eligible_listings(caps, D).collect()) == ["B", "C"]
    candles = spark.createDataFrame([(D, "BTC-ETH"), (D, "KRW-BTC"), (D, None)],
                                    "reg_date date, market string")
    assert sorted(str(r.market) for r in candle_span(candles, D).collect()) == ["KRW-BTC", "None"]
    row = spark.createDataFrame([("2024-01-01T23:30:00+00:00", "Extreme Fear", "KRW")],
                                "t string, c string, m string").select(
        iso_to_local("t").alias("local"), sentiment_level("c").alias("lvl"),
        market_symbol("m").alias("sym")).first()
    assert row.local == dt.datetime(2024, 1, 2, 8, 30) and row.lvl is None and row.sym is None


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_indicator_plan_dedupes_before_shuffle_without_python(spark, capsys):
    from tests.conftest import data_dir
    from tickframe.plans.indicators import indicator_panel
    plan = _plan(indicator_panel(spark, data_dir("sf0.001")), capsys)
    # one exchange after the partial newest-version aggregate, one for all window layers
    assert plan.count("Exchange (") == 2
    assert "partial_max_by" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_universe_date_bounds_reach_scan(spark, capsys):
    from tests.conftest import data_dir
    from tickframe.plans.universe import tradable_universe
    plan = _plan(tradable_universe(spark, data_dir("sf0.001")), capsys)
    assert "GreaterThanOrEqual(candle_date_time_kst" in plan
    assert "GreaterThanOrEqual(fetched_at" in plan


@pytest.mark.parametrize("venue, names, first", [
    ("upbit", [None, "upb\u0131t", "upbit ", "uPBit", "upbit"], 3), ("Kraken", ["kra", "\u212araKEN"], 1), ("\u00dcbit", ["ubit", "\u00fcBIT"], 1),
    ("upbit", [None, "binance"], None)])
def test_venue_names_match_in_any_case(spark, venue, names, first):
    """Names with letters outside A-Z are made up for this test."""
    pairs = [(name, "BTC/KRW", float(i), 1.0) for i, name in enumerate(names)]
    rows = spark.createDataFrame([([("upbit", None, 9.0, 1.0), (venue, "BTC/USDT", 9.0, 1.0), *pairs],)],
                                 "p array<struct<exchange_name:string,market_pair:string,price:double,volume_usd:double>>")
    price = rows.select(first_price(F.col("p"), venue, "BTC/KRW").alias("price"))
    assert price.first().price == first
    assert not venue.isascii() or "lower(" not in price._jdf.queryExecution().toString()
