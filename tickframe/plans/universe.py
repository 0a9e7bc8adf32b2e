"""Universe jobs: which markets are tradable on D, and their RSI fifths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import indicators as ind
from tickframe.operators import universe as uni
from tickframe.operators.signals import quantile_long_short, signal_summary as summarise
from tickframe.plans.inputs import AS_OF, Inputs

UNIVERSE_COLUMNS = ["reg_date", "market", "symbol", "open", "high", "low", "close", "volume"]


def universe_rows(inp: Inputs, as_of=AS_OF, train_size: int = 730, horizon: int = 7) -> DataFrame:
    """Universe candles; only the scan span and D's cap snapshot are read."""
    d = dt.date.fromisoformat(str(as_of))
    candles = inp.candles(d - dt.timedelta(days=train_size + 1), d + dt.timedelta(days=horizon))
    return uni.tradable_universe(candles, inp.market_caps(d), as_of, train_size)


def candle_scan(spark: SparkSession, root: str, as_of=AS_OF, train_size: int = 730,
                horizon: int = 7) -> DataFrame:
    """Candles of every KRW-quoted market over the model span D-731 .. D+7.

    The span bound is pushed to the landed text time, so only the span's files
    and row groups are read; BTC-quoted markets are dropped after dedupe.
    """
    d = dt.date.fromisoformat(str(as_of))
    candles = Inputs(spark, root).candles(d - dt.timedelta(days=train_size + 1),
                                          d + dt.timedelta(days=horizon))
    return uni.candle_span(candles, as_of, train_size, horizon).select(*UNIVERSE_COLUMNS)


def market_cap_scan(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """D's listing snapshot above the cap floor, without stablecoin-tagged listings.

    Only D's snapshot is read (an instant range on fetched_at reaches the
    scan); there is no fallback to an earlier snapshot when D has none.
    """
    caps = Inputs(spark, root).market_caps(as_of)
    return uni.eligible_listings(caps, as_of).select("reg_date", "id", "symbol", "market_cap", "tags")


def tradable_universe(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Candles of the markets tradable on D over D-731 .. D+7."""
    return universe_rows(Inputs(spark, root), as_of).select(*UNIVERSE_COLUMNS)


def rsi_fifths(inp: Inputs, as_of=AS_OF) -> DataFrame:
    """Universe markets on D marked long/short by 14-row RSI fifths (a stand-in score)."""
    scored = ind.rsi(universe_rows(inp, as_of)) \
        .where(F.col("reg_date") == F.lit(as_of).cast("date"))
    return quantile_long_short(scored, score="RSI").select(
        "reg_date", "market", "symbol", "RSI", "is_long", "is_short")


def rsi_universe_quintiles(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Which tradable markets are in the top and bottom fifth by RSI on D."""
    return rsi_fifths(Inputs(spark, root), as_of)


def signal_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Counts of scored, long and short candidates on D, before exclusions."""
    return summarise(rsi_fifths(Inputs(spark, root), as_of))


def cap_outliers(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Eligible listings on D outside the exact 0.5% / 99.5% cap quantiles."""
    return uni.cap_outliers(Inputs(spark, root).market_caps(as_of), as_of)


def outlier_anti_join(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Training candles of the universe with outlier symbols removed."""
    inp = Inputs(spark, root)
    caps = inp.market_caps(as_of)
    rows = uni.drop_outlier_symbols(universe_rows(inp, as_of), uni.cap_outliers(caps, as_of), as_of)
    return rows.select("reg_date", "market", "symbol", "close")


def cap_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 0.5% and 99.5% cap quantiles per snapshot date."""
    return uni.approx_cap_quantiles(Inputs(spark, root).market_caps())


def top_by_cap(spark: SparkSession, root: str) -> DataFrame:
    """The 5,000 largest listings by cap on each snapshot date."""
    return uni.top_by_cap(Inputs(spark, root).market_caps())
