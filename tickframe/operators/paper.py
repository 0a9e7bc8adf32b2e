"""Trade signals on paper: fills, cash and lots carried from date to date.

The buys of a date spend the cash that its own sells left, which depends on every date
before it, so an account's year runs in one grouped task.  Its input is one row for each
market and trading date, however large the tables behind the signals are; accounts run
side by side.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Iterator
from decimal import ROUND_DOWN, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP = 1000
EXPIRE_DAYS = 40
NEVER_TRADED = ("KRW-BTC",)
UNIT = Decimal("1E-8")
#: ``held`` rows are the balances at the end of a date, cash without a market; the others are fills.
PHASES = ("expiry", "sell", "buy", "held")
FILL_SCHEMA = ("account_id bigint, reg_date date, phase string, market string, volume decimal(28,8), price double, "
               "cash_after double, held_after decimal(28,8)")


class Account:
    """Cash and, for each market, the open lots with their dates, oldest first."""

    def __init__(self, cash: float):
        self.cash = cash
        self.lots: dict[str, list[tuple[dt.date, Decimal]]] = {}

    def held(self, market: str) -> Decimal:
        return sum((volume for _, volume in self.lots.get(market, ())), Decimal(0))

    def sell(self, market: str, volume: Decimal, price: float) -> None:
        """Sells use up the oldest lots first."""
        self.cash += float(volume) * price
        lots = self.lots.pop(market)
        while volume:
            day, size = lots.pop(0)
            if size > volume:
                lots.insert(0, (day, size - volume))
            volume -= min(size, volume)
        if lots:
            self.lots[market] = lots

    def buy(self, market: str, volume: Decimal, price: float, day: dt.date) -> None:
        self.cash = max(0.0, self.cash - float(volume) * price)  # the last digit may round past the budget
        self.lots.setdefault(market, []).append((day, volume))


def trade_day(account: Account, day: dt.date, prices: dict[str, float], longs: list[str], shorts: list[str],
              never: tuple[str, ...] = NEVER_TRADED, expire_days: int = EXPIRE_DAYS, step: int = STEP) -> Iterator[tuple]:
    """The fills of one date as (phase, market, volume, price, cash after, held after), and its last balances.

    Each phase sees the balances the one before it left.  A market without a positive
    price is not traded.
    """
    def expiring() -> Iterator[tuple[str, Decimal]]:
        before = day - dt.timedelta(days=expire_days)
        for market, lots in account.lots.items():
            if any(bought < before for bought, _ in lots):
                yield market, sum((volume for bought, volume in lots if bought >= before), Decimal(0))

    def budgeted() -> Iterator[tuple[str, Decimal]]:
        amount = math.floor(math.floor(account.cash) / len(longs) / step) * step if longs else 0
        for market in longs:
            if prices.get(market):
                yield market, (Decimal(amount) / Decimal(prices[market])).quantize(UNIT, ROUND_DOWN)

    for phase, orders in (("expiry", expiring), ("sell", lambda: ((m, account.held(m)) for m in shorts)), ("buy", budgeted)):
        fills = sorted((m, volume) for m, volume in orders() if volume > 0 and prices.get(m) and m not in never)
        for market, volume in fills:
            if phase == "buy":
                account.buy(market, volume, prices[market], day)
            else:
                account.sell(market, volume, prices[market])
        for market, volume in fills:
            yield phase, market, volume, prices[market], account.cash, account.held(market)
    yield "held", None, None, None, account.cash, None
    for market in account.lots:
        yield "held", market, None, None, account.cash, account.held(market)


def _traded(rows: pd.DataFrame) -> pd.DataFrame:
    account, out = Account(float(rows["cash"].iloc[0])), []
    for day, market in rows.sort_values(["reg_date", "market"]).groupby("reg_date"):
        priced = market[market["close"] > 0]
        fills = trade_day(account, day, dict(zip(priced["market"], priced["close"])),
                          market.loc[market["is_long"], "market"].tolist(), market.loc[market["is_short"], "market"].tolist())
        out += [(rows["account_id"].iloc[0], day, *fill) for fill in fills]
    return pd.DataFrame(out, columns=["account_id", "reg_date", "phase", "market", "volume", "price", "cash_after", "held_after"])


def paper_trades(signals: DataFrame, closes: DataFrame, cash: dict[int, float]) -> DataFrame:
    """Fills and end-of-day balances of accounts that start with ``cash`` and follow ``signals``.

    ``closes`` has market, reg_date and close on every trading date, with or without
    signals.  Expiry sells come first, then short markets, then buys of long markets with
    equal shares of the cash.
    """
    marks = signals.select("reg_date", "market", "is_long", "is_short")
    bought = marks.where("is_long").select("market").distinct()
    days = closes.select("reg_date").distinct()  # a date on which nothing held is priced is still a trading date
    rows = (closes.join(bought, "market", "left_semi").select("reg_date", "market", "close")
            .join(marks, ["reg_date", "market"], "full").join(days, "reg_date", "full")
            .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("is_long", "is_short")}))
    starts = F.explode(F.array(*(F.struct(F.lit(i).cast("bigint").alias("account_id"), F.lit(float(x)).alias("cash"))
                                 for i, x in cash.items())))
    return rows.withColumn("start", starts).select("*", "start.*").drop("start") \
        .groupBy("account_id").applyInPandas(_traded, FILL_SCHEMA)
