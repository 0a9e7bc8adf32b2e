"""Order plans: signals, balances and the lot ledger turned into order rows.

Plans are tables (account_id, market, side, ord_type, volume, price); nothing
here contacts an exchange.  A market buy spends an amount ('price' order), a
market sell sells a volume ('market' order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.coerce import VOLUME, market_id, side_to_type, text_to_decimal, text_to_whole

PLAN_COLUMNS = ["account_id", "market", "side", "ord_type", "volume", "price"]
EXCLUDED_MARKETS = ("KRW-BTC",)
CASH = "KRW"
STEP = 1000


def _sell(volume) -> dict:
    return {"side": F.lit("ask"), "ord_type": F.lit("market"),
            "volume": volume.cast(VOLUME), "price": F.lit(None).cast("bigint")}


def _buy(amount) -> dict:
    return {"side": F.lit("bid"), "ord_type": F.lit("price"),
            "volume": F.lit(None).cast(VOLUME), "price": amount.cast("bigint")}


def holdings_signal_join(accounts: DataFrame, shorts: DataFrame) -> DataFrame:
    """Held symbols that are short candidates, one row per (account, candidate market)."""
    cands = shorts.select("market", "symbol").where(F.col("symbol").isNotNull()).distinct()
    return accounts.join(cands, "symbol").select(
        "account_id", "market", "symbol", "balance", "locked")


def sell_plan(accounts: DataFrame, shorts: DataFrame, exclude=EXCLUDED_MARKETS) -> DataFrame:
    """Sell the whole positive balance of each held short candidate not excluded."""
    held = holdings_signal_join(accounts, shorts)
    return held.where((F.col("balance") > 0) & ~F.col("market").isin(*exclude)) \
        .withColumns(_sell(F.col("balance"))).select(*PLAN_COLUMNS)


def after_sells(accounts: DataFrame, sells: DataFrame) -> DataFrame:
    """Balances less the volumes that planned ``sells`` take from them."""
    sold = sells.groupBy(F.col("account_id").alias("_account"), F.col("market").alias("_market")).agg(
        F.sum("volume").alias("_sold"))
    same = (F.col("account_id") == F.col("_account")) & (market_id("unit_currency", "symbol") == F.col("_market"))
    left = (F.col("balance") - F.coalesce("_sold", F.lit(0))).cast(VOLUME)
    return accounts.join(sold, same, "left").withColumn("balance", left).select(*accounts.columns)


def cash_balances(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("symbol") == CASH).select("account_id", F.col("balance").alias("cash"))


def buy_plan(accounts: DataFrame, longs: DataFrame, as_of, exclude=EXCLUDED_MARKETS,
             step: int = STEP) -> DataFrame:
    """Split each account's cash equally over D's long candidates in ``step`` units.

    The divisor counts every candidate, excluded ones included, so an excluded
    market's share stays unspent.  Zero amounts give no row.  Each account's
    cash is the budget of plan date D and meets D's candidates through an
    equi-join on that date; the candidate side is one date's cross-section.
    """
    d = F.lit(as_of).cast("date")
    cands = longs.where(F.col("reg_date") == d).select("reg_date", "market")
    counted = cands.join(cands.groupBy("reg_date").agg(F.count(F.lit(1)).alias("n")), "reg_date")
    cash = cash_balances(accounts).where(F.col("cash").isNotNull()).withColumn("reg_date", d)
    amount = F.floor(F.floor("cash") / F.col("n") / step) * step
    plans = cash.join(counted, "reg_date").withColumn("amount", amount)
    return plans.where((F.col("amount") > 0) & ~F.col("market").isin(*exclude)) \
        .withColumns(_buy(F.col("amount"))).select(*PLAN_COLUMNS)


def expiry_plan(expired: DataFrame, accounts: DataFrame, sell: str = "remainder") -> DataFrame:
    """Sell positions that hold expired lots.

    By default the plan sells ``balance - expired_volume`` (the unexpired
    remainder) when positive, as the strategy was specified; ``sell="expired"``
    sells ``least(balance, expired_volume)`` instead.
    """
    held = accounts.withColumn("market", market_id("unit_currency", "symbol"))
    rows = expired.join(held.select("account_id", "market", "balance"), ["account_id", "market"])
    remain = (F.col("balance") - F.col("expired_volume")).cast(VOLUME)
    vol = remain if sell == "remainder" else F.least("balance", "expired_volume").cast(VOLUME)
    rows = rows.withColumn("remain_volume", remain).withColumn("_v", vol)
    return rows.where(F.col("_v") > 0).withColumns(_sell(F.col("_v"))).select(
        *PLAN_COLUMNS, "expired_volume", "remain_volume")


def recurring_buy_plan(account_ids: DataFrame, accounts: DataFrame, amount: int = 10_000,
                       market: str = "KRW-BTC") -> DataFrame:
    """A fixed-amount market buy per account when cash exceeds ``amount``, else a status."""
    cash = accounts.where(F.col("symbol") == CASH).select(
        "account_id", F.coalesce("balance", F.lit(0).cast(VOLUME)).alias("cash"),
        F.lit(True).alias("_has"))
    rows = account_ids.join(cash, "account_id", "left")
    status = (F.when(F.col("_has").isNull(), "no_cash_row")
              .when(F.col("cash") <= amount, "low_balance").otherwise("order"))
    order = status == "order"
    return rows.withColumn("status", status).select(
        "account_id", "status", F.col("cash").cast(VOLUME).alias("cash"),
        F.when(order, F.lit(market)).alias("market"),
        F.when(order, F.lit("bid")).alias("side"),
        F.when(order, F.lit("price")).alias("ord_type"),
        F.when(order, F.lit(amount)).cast("bigint").alias("price"))


def order_encoding(attempts: DataFrame) -> DataFrame:
    """Exchange order fields from plan rows: buys spend a whole amount, sells a volume."""
    kind = side_to_type("side")
    price = F.when(kind == "buy", text_to_whole("price"))
    volume = F.when(kind == "sell", text_to_decimal("volume"))
    valid = F.coalesce(F.when(kind == "buy", price > 0).when(kind == "sell", volume > 0),
                       F.lit(False))
    return attempts.select(
        "attempt_id", "market", kind.alias("type"),
        F.when(kind == "buy", "price").when(kind == "sell", "market").alias("ord_type"),
        price.alias("price"), volume.cast(VOLUME).alias("volume"), valid.alias("valid"))
