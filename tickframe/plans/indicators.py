"""Indicator jobs over every market and date of the candles table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import indicators as ind
from tickframe.operators.factors import daily_rank_ic, rank_ic_summary
from tickframe.operators.signals import quantile_long_short as mark_fifths
from tickframe.operators import vintage
from tickframe.operators.universe import QUOTE_PREFIX
from tickframe.plans.inputs import AS_OF, Inputs
from tickframe.sources.candles import candle_versions

KEY = ["reg_date", "market"]


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-row RSI from simple means of one-row gains and losses."""
    return ind.rsi(Inputs(spark, root).candles()).select(*KEY, "gain", "loss", "RSI")


def stochastics(spark: SparkSession, root: str) -> DataFrame:
    """%K and %D from closes, stochastic RSI, and the typical price."""
    return ind.stochastics(Inputs(spark, root).candles()).select(
        *KEY, "stochK", "stochD", "stochRSI", "TP")


def cci(spark: SparkSession, root: str) -> DataFrame:
    """20-row commodity channel index."""
    return ind.cci(Inputs(spark, root).candles()).select(*KEY, "TP", "CCI")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Simple moving averages of close and volume over 3 to 200 rows."""
    cols = [f"SMA_{n}" for n in ind.SMA_SIZES] + [f"volSMA_{n}" for n in ind.SMA_SIZES]
    return ind.moving_averages(Inputs(spark, root).candles()).select(*KEY, *cols)


def macd(spark: SparkSession, root: str) -> DataFrame:
    """Simple-mean MACD, its signal gap, and the volume variant."""
    return ind.macd(Inputs(spark, root).candles()).select(
        *KEY, "MACD", "MACD_diff_signal", "volMACD", "volMACD_diff_signal")


def chaikin(spark: SparkSession, root: str) -> DataFrame:
    """Chaikin oscillator of non-accumulated money flow."""
    return ind.chaikin(Inputs(spark, root).candles()).select(*KEY, "flow", "Chaikin")


def bollinger(spark: SparkSession, root: str) -> DataFrame:
    """20-row Bollinger bands and width."""
    return ind.bollinger(Inputs(spark, root).candles()).select(
        *KEY, "Boll_mid", "Boll_up", "Boll_low", "Boll_width")


def gross_return_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Gross one-row return and its population z-score within the market."""
    df = ind.gross_return(Inputs(spark, root).candles())
    return ind.zscore_within(df, "ret", "z").select(*KEY, "ret", "z")


def forward_return(spark: SparkSession, root: str) -> DataFrame:
    """Percent change to the close seven rows later (the model's label)."""
    return ind.forward_return(Inputs(spark, root).candles()).select(*KEY, "y")


def indicator_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every indicator of the feature set for every market and date."""
    return ind.indicator_panel(Inputs(spark, root).candles()).select(*KEY, *ind.PANEL_COLUMNS)


def factor_rank_ic(spark: SparkSession, root: str) -> DataFrame:
    """How well each indicator ranks the markets by their next seven-row return, over all dates."""
    candles = Inputs(spark, root).candles().where(~F.col("market").startswith(QUOTE_PREFIX))
    labelled = ind.forward_return(ind.indicator_panel(candles))
    return rank_ic_summary(daily_rank_ic(labelled, ind.PANEL_COLUMNS), ind.PANEL_COLUMNS)


def quantile_long_short(spark: SparkSession, root: str) -> DataFrame:
    """Per date, top and bottom fifth of markets by RSI (exact interpolated quantiles)."""
    scored = ind.rsi(Inputs(spark, root).candles()).select(*KEY, F.col("RSI").alias("score"))
    return mark_fifths(scored, score="score").select(
        *KEY, "score", "q20", "q80", "is_long", "is_short")


def picks_as_known(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """RSI picks of the past year on the candles that had arrived by each trading time, and on all of them."""
    versions = candle_versions(Inputs(spark, root).feed("candle_feed")).where(~F.col("market").startswith(QUOTE_PREFIX))
    return vintage.picks_as_known(versions, as_of)
