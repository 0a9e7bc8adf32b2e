"""Realised gains against a plain queue on random ledgers, and prices of odd order details."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tickframe.operators.realised import fill_prices, realised_gains, volume_ranges
from tickframe.plans import portfolio
from tickframe.plans.inputs import Inputs
from tickframe.sources.journal import first_per_uuid
from tickframe.sources.schemas import FEEDS

TRADES = "uuid string, account_id bigint, type string, market string, executed_volume decimal(28,8), created_at timestamp_ntz"


def by_queue(orders):
    """(account, market, year) -> sold, unmatched, unpriced, proceeds, cost, from a queue of lots."""
    out = defaultdict(lambda: [Decimal(0), Decimal(0), Decimal(0), 0.0, 0.0])
    at = defaultdict(lambda: defaultdict(list))
    for account, market, kind, volume, price, when in orders:
        at[account, market][when, kind != "sell"].append((volume, price))
    for (account, market), instants in at.items():
        lots = []
        for (when, is_buy), rows in sorted(instants.items()):  # sells of an instant come before its buys
            volume, known = sum(v for v, _ in rows), [(float(v), p) for v, p in rows if p]
            price = sum(v * p for v, p in known) / sum(v for v, _ in known) if known else None
            if is_buy:
                lots.append([volume, price])
                continue
            total = out[account, market, when.year]
            total[0] += volume
            while volume and lots:
                part = min(volume, lots[0][0])
                if price and lots[0][1]:
                    total[3] += float(part) * price
                    total[4] += float(part) * lots[0][1]
                else:
                    total[2] += part
                volume -= part
                lots[0][0] -= part
                if not lots[0][0]:
                    lots.pop(0)
            total[1] += volume
    return out


def gains(spark, orders, **options):
    rows = [(f"o{i}", a, kind, m, v, when) for i, (a, m, kind, v, _, when) in enumerate(orders)]
    prices = [(f"o{i}", price) for i, (*_, price, _) in enumerate(orders)]
    return realised_gains(spark.createDataFrame(rows, TRADES), spark.createDataFrame(prices, "uuid string, price double"), **options)


def test_worked_example(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    row = gains(spark, [(1, "KRW-A", "buy", Decimal(2), 10.0, day[0]), (1, "KRW-A", "buy", Decimal(2), 20.0, day[1]),
                        (1, "KRW-A", "sell", Decimal(3), 30.0, day[2])]).first()
    assert (row.proceeds, row.cost, row.gain, row.unmatched_volume) == (90.0, 40.0, 50, 0)


@pytest.mark.parametrize("seed, block_hours", [(1, 24), (2, 7), (3, 24 * 60)])
def test_random_ledgers_equal_a_queue(spark, seed, block_hours):
    rng, orders = random.Random(seed), []
    for account, count, sells in ((1, 400, .45), (2, 300, .7), (3, 60, .1), (4, 5, 1)):
        for _ in range(count):
            when = dt.datetime(2023, 10, 1) + dt.timedelta(hours=rng.randrange(24 * 180))
            orders.append((account, rng.choice(["KRW-A", "KRW-A", "KRW-B"]), "sell" if rng.random() < sells else "buy",
                           Decimal(rng.randint(1, 10 ** 10)) / 10 ** 8, rng.choice([None, 5.0, 12.5, 80.0]), when))
    expected = by_queue(orders)
    got = {(r.account_id, r.market, r.year): r for r in gains(spark, orders, block_hours=block_hours).collect()}
    assert got.keys() == expected.keys()
    for key, (sold, unmatched, unpriced, proceeds, cost) in expected.items():
        row = got[key]
        assert (row.sold_volume, row.unmatched_volume, row.unpriced_volume) == (sold, unmatched, unpriced)
        assert (row.proceeds, row.cost) == pytest.approx((proceeds, cost)) and abs(row.gain - (proceeds - cost)) < 0.51


def test_fills_without_a_usable_price_or_volume_are_skipped(spark):
    fills = [[("10", "1"), ("20", "3")], [("10", "1"), (None, "3"), ("x", "1"), ("5", "0"), ("NaN", "2")], [("-1", "2")], []]
    rows = [(f"u{i}", "buy", "KRW-A", json.dumps({"trades": [{"price": p, "volume": v} for p, v in x]}), 1, None)
            for i, x in enumerate(fills)] + [("u4", "buy", "KRW-A", None, 1, None)]
    got = fill_prices(spark.createDataFrame(rows, FEEDS["trade_journal"])).collect()
    assert [r.price for r in sorted(got)] == [17.5, 10.0, None, None, None]


def journal(spark, folder, orders):
    """A made-up journal of (uuid, kind, volume, price), an order a day."""
    rows = [(uuid, kind, "KRW-A", json.dumps({"executed_volume": volume, "created_at": f"2024-01-{day:02}T09:00:00+09:00",
                                              "trades": [{"price": price, "volume": volume}]}), 1, dt.datetime(2024, 2, 1))
            for day, (uuid, kind, volume, price) in enumerate(orders, 1)]
    spark.createDataFrame(rows, FEEDS["trade_journal"]).write.parquet(f"{folder}/trade_journal.parquet")


def test_an_order_without_uuid_counts_but_has_no_price(spark, tmp_path):
    journal(spark, tmp_path, [("a", "buy", "2", "10"), (None, "buy", "1", "20"), ("b", "sell", "4", "30"), ("b", "sell", "4", "30")])
    row = portfolio.realised_gains(spark, str(tmp_path)).first()
    assert (row.sold_volume, row.unmatched_volume, row.unpriced_volume, row.gain) == (4, 1, 1, 40)


def test_trades_and_prices_share_one_read_of_the_journal(spark, tmp_path):
    journal(spark, tmp_path, [("a", "buy", "2", "10"), ("b", "sell", "1", "30")])
    inp = Inputs(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused before it runs
    try:
        ranges = volume_ranges(inp.trades(), fill_prices(first_per_uuid(inp.feed("trade_journal"))))
        plan = ranges._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("IsNull(uuid)" not in line for line in scans) == 1
