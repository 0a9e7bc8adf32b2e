"""Ledger, order-plan and portfolio-metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.formats import fixed, grouped, percent
from tickframe.functions.timecols import local_date
from tickframe.operators import audit, risk
from tickframe.operators import ledger as lg
from tickframe.operators import metrics as mt
from tickframe.operators import orders as od
from tickframe.operators import realised
from tickframe.operators import regime as rg
from tickframe.operators import indicators as ind
from tickframe.operators.indicators import stochastics
from tickframe.plans.features import signals
from tickframe.plans.inputs import AS_OF, Inputs
from tickframe.plans.storage import export_csv
from tickframe.plans.universe import rsi_fifths
from tickframe.session import run_dir
from tickframe.sources.accounts import daily_snapshots
from tickframe.sources.journal import first_per_uuid
from tickframe.sources.store import overwrite_partitions, run_stamp, stage


def fifo_open_lots(spark: SparkSession, root: str) -> DataFrame:
    """Open buy lots per account and market after FIFO consumption by sells."""
    return lg.fifo_open_lots(Inputs(spark, root).trades())


def buy_lots(spark: SparkSession, root: str) -> DataFrame:
    """Bought volume per account, market and creation instant."""
    return lg.buy_lots(Inputs(spark, root).trades())


def expired_volume(spark: SparkSession, root: str, as_of=AS_OF, expire_range: int = 40) -> DataFrame:
    """Open volume bought more than ``expire_range`` days before D."""
    return lg.expired_volume(lg.fifo_open_lots(Inputs(spark, root).trades()), as_of, expire_range)


def open_lot_ages(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Age profile of open holdings per account and market on D."""
    return lg.open_lot_ages(lg.fifo_open_lots(Inputs(spark, root).trades()), as_of)


def holdings_signal_join(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Held symbols of each account that are short candidates (RSI fifths) on D."""
    inp = Inputs(spark, root)
    return od.holdings_signal_join(inp.accounts(), rsi_fifths(inp, as_of).where("is_short"))


def sell_plan(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Sell whole balances of held short candidates (RSI fifths on D)."""
    inp = Inputs(spark, root)
    return od.sell_plan(inp.accounts(), rsi_fifths(inp, as_of).where("is_short"))


def buy_plan(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Split each account's cash over the long candidates (RSI fifths on D)."""
    inp = Inputs(spark, root)
    return od.buy_plan(inp.accounts(), rsi_fifths(inp, as_of).where("is_long"), as_of)


def expiry_plan(spark: SparkSession, root: str, as_of=AS_OF, expire_range: int = 40) -> DataFrame:
    """Sell the unexpired remainder of positions holding lots older than the expiry range."""
    inp = Inputs(spark, root)
    expired = lg.expired_volume(lg.fifo_open_lots(inp.trades()), as_of, expire_range)
    plan = stage(od.expiry_plan(expired, inp.accounts()))
    overwrite_partitions(plan.withColumn("update_dt", run_stamp()).withColumn("phase", F.lit("expiry")),
                         run_dir(spark, "order-plan"), ["phase"])
    return plan


def recurring_buy_plan(spark: SparkSession, root: str, amount: int = 10_000) -> DataFrame:
    """A fixed-amount KRW-BTC buy per account with enough cash, else a status row."""
    inp = Inputs(spark, root)
    ids = inp.feed("account_balances").select("account_id").distinct()
    return od.recurring_buy_plan(ids, inp.accounts(), amount)


def order_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Exchange order fields of every order attempt."""
    return od.order_encoding(Inputs(spark, root).feed("order_results"))


def rebalance_plan(spark: SparkSession, root: str, as_of=AS_OF, expire_range: int = 40,
                   after_sells: DataFrame | None = None) -> DataFrame:
    """The full daily plan: expiry sells, model-signal sells, then budgeted buys.

    Signals come from the return model fitted for D.  Sells are at market,
    so their proceeds are not known when the plan is made: buys are budgeted from the
    balances in ``after_sells``, read once the sells are filled, or else from the cash
    in the latest snapshot.  Signal sells take what the
    expiry sells leave of a balance.
    """
    inp = Inputs(spark, root)
    accounts = stage(inp.accounts())
    sig = stage(signals(inp, as_of))
    expired = lg.expired_volume(lg.fifo_open_lots(inp.trades()), as_of, expire_range)
    expiry = stage(od.expiry_plan(expired, accounts).select(*od.PLAN_COLUMNS))
    parts = [
        expiry.withColumn("phase", F.lit("expiry")),
        od.sell_plan(od.after_sells(accounts, expiry), sig.where("is_short")).withColumn("phase", F.lit("sell")),
        od.buy_plan(accounts if after_sells is None else after_sells, sig.where("is_long"), as_of).withColumn("phase", F.lit("buy")),
    ]
    plan = parts[0].unionByName(parts[1]).unionByName(parts[2])
    plan = plan.select(F.lit(as_of).cast("date").alias("plan_date"), "phase", *od.PLAN_COLUMNS)
    out = stage(plan)
    overwrite_partitions(out.withColumn("update_dt", run_stamp()), run_dir(spark, "order-plan"),
                         ["plan_date"])
    return out


def regime_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Regime label from a probability column (here stochK / 100) against its market mean."""
    df = stochastics(Inputs(spark, root).candles()).withColumn("p", F.col("stochK") / 100.0)
    return rg.threshold_regime(df, "p").select("reg_date", "market", "p", "regime")


def regime_mode_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing regimes filled with the market's most frequent regime."""
    df = stochastics(Inputs(spark, root).candles()).withColumn("p", F.col("stochK") / 100.0)
    labelled = rg.threshold_regime(df, "p").select("reg_date", "market", "regime")
    return rg.mode_fill(labelled).select("reg_date", "market", "regime", F.col("filled").cast("int"))


def markov_regime(spark: SparkSession, root: str) -> DataFrame:
    """Two-state Markov-switching regime per market and date of the candles table."""
    panel = stage(ind.indicator_panel(Inputs(spark, root).candles()))  # read by the fit and by the join with its result
    probs = rg.regime_probabilities(ind.standardised_returns(panel))
    out = rg.threshold_regime(probs, "regime_prob")
    return panel.select("reg_date", "market").join(out, ["market", "reg_date"], "left") \
        .select("reg_date", "market", "regime_prob", "regime")


def _values(inp: Inputs) -> DataFrame:
    """Daily account values; closes are read only over the snapshots' date span.

    The span is two scalars over the raw fetch times; it bounds the candle scan
    so candles outside the balance history are neither read nor deduplicated.
    """
    balances, day = inp.feed("account_balances"), local_date("fetched_at")
    daily = daily_snapshots(balances, day)
    lo, hi = balances.agg(F.min(day), F.max(day)).first()
    if lo is None:
        return mt.portfolio_value(daily, inp.candles())
    return mt.portfolio_value(daily, inp.candles(lo, hi))


def portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    """Daily value of each account's balances at that day's closes, and its daily return."""
    return _values(Inputs(spark, root))


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Annualised Sharpe ratio of each account's daily returns."""
    return mt.sharpe_ratio(_values(Inputs(spark, root)))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest fall from a running peak of each account's value."""
    return mt.max_drawdown(_values(Inputs(spark, root)))


def win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of closed sells priced above the average cost of earlier buys, per account."""
    inp = Inputs(spark, root)
    return mt.win_rate(inp.trades(), mt.execution_prices(first_per_uuid(inp.feed("trade_journal"))))


def realised_gains(spark: SparkSession, root: str) -> DataFrame:
    """Yearly gains per account and market, each sell matched to the buy lots it used up."""
    inp = Inputs(spark, root)
    return realised.realised_gains(inp.trades(), realised.fill_prices(first_per_uuid(inp.feed("trade_journal"))))


def daily_performance_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Each account's latest value, return, Sharpe ratio, drawdown and win rate as text.

    The report is also written to ``path`` (a fresh folder by default) as CSV with a
    header, sorted by date and account.
    """
    values = stage(_values(Inputs(spark, root)))
    latest = values.groupBy("account_id").agg(
        F.max_by(F.struct("reg_date", "value", "daily_return", "n_unpriced"), "reg_date").alias("_l")).select("account_id", "_l.*")
    for measure in (mt.sharpe_ratio(values).select("account_id", "sharpe"),
                    mt.max_drawdown(values).select("account_id", "max_drawdown"),
                    win_rate(spark, root).select("account_id", "win_rate")):
        latest = latest.join(measure, "account_id", "left")
    report = stage(latest.select(
        "account_id", "reg_date", grouped(F.col("value")).alias("value"), percent(F.col("daily_return")).alias("daily_return"),
        fixed(F.col("sharpe")).alias("sharpe"), percent(F.col("max_drawdown")).alias("max_drawdown"),
        percent(F.col("win_rate")).alias("win_rate"), "n_unpriced"))
    export_csv(report.orderBy("reg_date", "account_id"), path or run_dir(spark, "performance-report"))
    return report


def execution_costs(spark: SparkSession, root: str) -> DataFrame:
    """Fees, and fills worse than the day's average price, per account, market and month."""
    inp = Inputs(spark, root)
    fills = realised.fill_totals(first_per_uuid(inp.feed("trade_journal")))
    return audit.execution_costs(inp.trades(), fills, inp.candles())


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What changed between balance snapshots that the journalled trades do not explain."""
    inp = Inputs(spark, root)
    return audit.balance_reconciliation(inp.feed("account_balances"), inp.trades())


def portfolio_risk(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """How much each account could lose in a day, from the past year's price moves."""
    inp = Inputs(spark, root)
    return risk.portfolio_risk(inp.accounts(), inp.candles(last=as_of), as_of)
