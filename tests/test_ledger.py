"""FIFO lot ledger: worked cases and random ledgers against a plain queue."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque
from decimal import Decimal

import pytest

from tickframe.operators.ledger import buy_lots, expired_volume, fifo_open_lots

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)
SCHEMA = "uuid string, account_id bigint, type string, market string, " \
         "executed_volume decimal(28,8), created_at timestamp_ntz"


def _trades(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _lots(spark, rows, **kw):
    out = fifo_open_lots(_trades(spark, rows), **kw).collect()
    return {(r.account_id, r.market, r.created_at): r.remaining for r in out}


def t(h):
    return T0 + dt.timedelta(hours=h)


def test_worked_cases(spark):
    rows = [
        ("a1", 1, "buy", "KRW-A", Decimal(5), t(1)), ("a2", 1, "buy", "KRW-A", Decimal(3), t(2)),
        ("a3", 1, "sell", "KRW-A", Decimal(6), t(3)),
        ("b1", 2, "buy", "KRW-A", Decimal(2), t(1)), ("b2", 2, "sell", "KRW-A", Decimal(5), t(2)),
        ("b3", 2, "buy", "KRW-A", Decimal(4), t(3)),
        ("c1", 3, "buy", "KRW-A", Decimal(3), t(1)), ("c2", 3, "sell", "KRW-A", Decimal(3), t(1)),
        # ignored rows: other type, missing volume, missing time
        ("d1", 4, "deposit", "KRW-A", Decimal(9), t(1)), ("d2", 4, "buy", "KRW-A", None, t(1)),
        ("d3", 4, "buy", "KRW-A", Decimal(1), None),
    ]
    lots = _lots(spark, rows)
    assert lots == {(1, "KRW-A", t(2)): Decimal(2), (2, "KRW-A", t(3)): Decimal(4),
                    (3, "KRW-A", t(1)): Decimal(3)}


def _queue(events):
    """Plain FIFO queue: the definition the ledger must match."""
    by_time = {}
    for kind, vol, ts in events:
        b, s = by_time.get(ts, (Decimal(0), Decimal(0)))
        by_time[ts] = (b + vol, s) if kind == "buy" else (b, s + vol)
    open_lots = deque()
    for ts in sorted(by_time):
        b, s = by_time[ts]
        while s > 0 and open_lots:
            lot_ts, left = open_lots[0]
            take = min(left, s)
            s -= take
            if take == left:
                open_lots.popleft()
            else:
                open_lots[0] = (lot_ts, left - take)
        if b > 0:
            open_lots.append((ts, b))
    return {ts: v for ts, v in open_lots if v > 0}


@pytest.mark.parametrize("block_hours", [1, 24, 24 * 30])
def test_random_ledgers_match_queue(spark, block_hours):
    rng = random.Random(7)
    rows, expected = [], {}
    for acct in range(150):
        events = []
        for i in range(rng.randint(1, 25)):
            kind = rng.choice(["buy", "buy", "sell"])
            vol = Decimal(rng.randint(1, 4000)) / Decimal(100)
            ts = t(rng.randint(0, 24 * 10))  # repeated instants on purpose
            events.append((kind, vol, ts))
            rows.append((f"{acct}-{i}", acct, kind, "KRW-X", vol, ts))
        for ts, v in _queue(events).items():
            expected[(acct, "KRW-X", ts)] = v
    assert _lots(spark, rows, block_hours=block_hours) == expected


def test_buy_lots_and_expiry_boundary(spark):
    cutoff = dt.datetime(2024, 11, 20)
    rows = [("x1", 1, "buy", "KRW-A", Decimal("1.5"), cutoff - dt.timedelta(seconds=1)),
            ("x2", 1, "buy", "KRW-A", Decimal("2.5"), cutoff - dt.timedelta(seconds=1)),
            ("x3", 1, "buy", "KRW-A", Decimal(7), cutoff)]
    trades = _trades(spark, rows)
    lots = {(r.created_at, r.volume, r.n_trades) for r in buy_lots(trades).collect()}
    assert lots == {(cutoff - dt.timedelta(seconds=1), Decimal(4), 2), (cutoff, Decimal(7), 1)}
    exp = expired_volume(fifo_open_lots(trades), "2024-12-30").collect()
    assert [(r.expired_volume, r.n_lots) for r in exp] == [(Decimal(4), 1)]
