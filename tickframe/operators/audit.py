"""What trading costs, and whether balances agree with the journal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.coerce import VOLUME, text_to_decimal
from tickframe.functions.timecols import local_wall_clock
from tickframe.operators.ledger import EXACT
from tickframe.operators.metrics import CASH
from tickframe.sources.accounts import DENY_CURRENCIES


def execution_costs(trades: DataFrame, fills: DataFrame, candles: DataFrame) -> DataFrame:
    """Fees and slippage per account, market and month.

    Slippage compares what an order's fills cost with the same volume at the day's
    average price; positive is worse.  It is linear in amount and volume, so orders are
    summed per day before they meet the candles, and a busy account or market sends one
    row a day.  Orders on days without an average price are counted in ``n_unpriced``.
    """
    sign = F.when(F.col("type") == "buy", 1.0).otherwise(-1.0)
    daily = (trades.where(F.col("type").isin("buy", "sell") & F.col("created_at").isNotNull())
             .join(fills.where("amount is not null"), "uuid")
             .groupBy("account_id", "market", F.to_date("created_at").alias("reg_date"))
             .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"), F.sum("paid_fee").alias("fee"),
                  F.sum(sign * F.col("amount")).alias("net_amount"), F.sum(sign * F.col("filled")).alias("net_volume")))
    average = candles.where("volume > 0 and acc_trade_sum > 0").select(
        "market", "reg_date", (F.col("acc_trade_sum") / F.col("volume")).alias("average"))
    priced = F.col("average").isNotNull()
    return (daily.join(average, ["market", "reg_date"], "left")
            .groupBy("account_id", "market", F.trunc("reg_date", "month").alias("month"))
            .agg(F.sum("n").alias("n_orders"), F.sum("amount").alias("amount"), F.sum("fee").alias("fee"),
                 F.coalesce(F.sum(F.when(~priced, F.col("n"))), F.lit(0)).cast("bigint").alias("n_unpriced"),
                 F.sum(F.col("net_amount") - F.col("net_volume") * F.col("average")).alias("slippage"),
                 F.sum(F.when(priced, F.col("amount"))).alias("_priced"))
            .withColumn("slippage_pct", F.col("slippage") / F.col("_priced") * 100).drop("_priced"))


def balance_reconciliation(balances: DataFrame, trades: DataFrame, skip=(CASH, *DENY_CURRENCIES)) -> DataFrame:
    """Each snapshot's holdings against the previous snapshot's and the trades in between.

    What trades do not explain is a deposit, a withdrawal or an order missing from the
    journal.  Trades find their pair of snapshots by account and day, so those of a busy
    account spread over its days.
    """
    series = Window.partitionBy("account_id").orderBy("fetched_at")  # one row per snapshot
    snapshots = balances.select("account_id", "fetched_at").distinct().withColumns(
        {"previous": F.lag("fetched_at").over(series), "next": F.lead("fetched_at").over(series)})
    volume = text_to_decimal("balance") + text_to_decimal("locked")
    held = balances.where(~F.col("currency").isin(*skip)).groupBy(
        "account_id", "fetched_at", F.col("currency").alias("symbol")).agg(F.max(volume).cast(EXACT).alias("volume"))
    sides = held.join(snapshots, ["account_id", "fetched_at"]).select("account_id", "symbol", "volume", F.explode(F.array(
        F.struct(F.when(F.col("previous").isNotNull(), F.col("fetched_at")).alias("at"), F.lit("after").alias("kind")),
        F.struct(F.col("next").alias("at"), F.lit("before").alias("kind")))).alias("x")) \
        .select("account_id", "symbol", "volume", "x.*").where("at is not null")

    spans = snapshots.where("previous is not null").select(
        "account_id", F.col("fetched_at").alias("at"), local_wall_clock("previous").alias("from"),
        local_wall_clock("fetched_at").alias("to")) \
        .withColumn("day", F.explode(F.sequence(F.to_date("from"), F.to_date("to"))))
    signed = F.when(F.col("type") == "buy", F.col("executed_volume")).otherwise(-F.col("executed_volume"))
    counted = trades.where(F.col("type").isin("buy", "sell") & F.col("executed_volume").isNotNull()
                           & F.col("created_at").isNotNull() & F.col("market").startswith(f"{CASH}-")).select(
        "account_id", F.substring("market", len(CASH) + 2, 1 << 30).alias("symbol"), signed.cast(EXACT).alias("volume"),
        "created_at", F.to_date("created_at").alias("day")).where(~F.col("symbol").isin(*skip))
    between = counted.join(spans, ["account_id", "day"]).where("created_at > from and created_at <= to").select(
        "account_id", "symbol", "volume", "at", F.lit("traded").alias("kind"))

    def of(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("volume"))

    def holding(kind: str) -> Column:
        """The stored holding, NULL if unreadable; 0 where the snapshot has no such currency."""
        return F.when(F.count_if(F.col("kind") == kind) > 0, F.max(of(kind))).otherwise(F.lit(0)).cast(VOLUME)

    rows = sides.unionByName(between).groupBy("account_id", F.col("at").alias("fetched_at"), "symbol").agg(
        holding("before").alias("held_before"), holding("after").alias("held_after"),
        F.coalesce(F.sum(of("traded")), F.lit(0)).cast(VOLUME).alias("net_traded"))
    return rows.withColumn("unexplained", (F.col("held_after") - F.col("held_before") - F.col("net_traded")).cast(VOLUME))
