"""Historical loss estimates of present holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.metrics import CASH


def market_moves(candles: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Per market: the latest positive close up to D and the one-day moves of the last ``days`` dates."""
    d = F.lit(as_of).cast("date")
    series = Window.partitionBy("market").orderBy("reg_date")
    closes = candles.where((F.col("close") > 0) & (F.col("reg_date") <= d)).select("market", "reg_date", "close").withColumns(
        {"day_before": F.lag("reg_date").over(series), "close_before": F.lag("close").over(series)})
    recent = (F.col("reg_date") > F.date_sub(d, days)) & (F.col("day_before") == F.date_sub("reg_date", 1))
    move = F.struct("reg_date", (F.col("close") / F.col("close_before") - 1).alias("change"))
    return closes.groupBy("market").agg(F.max_by("close", "reg_date").alias("price"),
                                        F.collect_list(F.when(recent, move)).alias("moves"))


def portfolio_risk(accounts: DataFrame, candles: DataFrame, as_of, days: int = 365, tail: float = 0.05) -> DataFrame:
    """Value at risk and expected shortfall of each account's holdings over the past year's daily moves.

    Every date is replayed on today's holdings; a market without closes on both days
    adds nothing.  After the holdings have met their market's moves, everything stays
    within the account's partition, at most ``days`` rows per holding.
    """
    d = F.lit(as_of).cast("date")
    balance = F.col("balance").cast("double")
    held = accounts.where((F.col("symbol") != CASH) & (F.col("balance") > 0)).select(
        "account_id", balance.alias("balance"), F.concat(F.lit(f"{CASH}-"), "symbol").alias("market"))
    held = held.join(market_moves(candles, as_of, days), "market", "left").withColumn("worth", F.col("balance") * F.col("price"))
    cash = accounts.select("account_id", F.when((F.col("symbol") == CASH) & (F.col("balance") > 0), balance).alias("worth"))
    no_move = F.array().cast("array<struct<reg_date:date,change:double>>")
    holdings = held.select("account_id", "worth", "moves", F.col("price").isNull().alias("unpriced")).unionByName(
        cash.select("account_id", "worth", no_move.alias("moves"), F.lit(False).alias("unpriced"))).repartition("account_id")

    totals = holdings.groupBy("account_id").agg(F.coalesce(F.sum("worth"), F.lit(0.0)).alias("value"),
                                                F.count_if("unpriced").alias("n_unpriced"))
    zeros = totals.select("account_id", F.explode(F.sequence(F.date_sub(d, days - 1), d)).alias("reg_date"), F.lit(0.0).alias("result"))
    moved = holdings.select("account_id", "worth", F.explode("moves").alias("m")).select(
        "account_id", "m.reg_date", (F.col("worth") * F.col("m.change")).alias("result"))
    results = zeros.unionByName(moved).groupBy("account_id", "reg_date").agg(F.sum("result").alias("result"))
    losses = results.groupBy("account_id").agg(
        F.percentile("result", F.lit(tail)).alias("cut"), F.collect_list("result").alias("results"),
        F.min(F.struct("result", "reg_date")).alias("worst"))
    worst = F.filter("results", lambda r: r <= F.col("cut"))
    mean = F.aggregate(worst, F.lit(0.0), lambda acc, r: acc + r) / F.size(worst)
    return totals.join(losses, "account_id").select(
        "account_id", "value", "n_unpriced", (0 - F.col("cut")).alias("var_95"),
        F.greatest(0 - mean, 0 - F.col("cut")).alias("shortfall_95"),  # a mean of equal values may round past them
        F.col("worst.result").alias("worst_result"), F.col("worst.reg_date").alias("worst_date"))
