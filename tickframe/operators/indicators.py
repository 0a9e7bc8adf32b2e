"""Rolling technical indicators per market, computed for all markets at once.

Every indicator is a window expression over ``partitionBy(market)`` ordered by
``reg_date``; frames count rows, not days, and are NULL until complete (see
``tickframe.functions.rolling``).  All same-spec windows share one shuffle and
one sort, and stacked indicators (%D over %K, MACD signal over MACD) reuse the
partitioning, so a whole panel costs a single exchange.  Divisions by zero give
NULL.  Nothing is exponentially smoothed: RSI, MACD and Chaikin use simple means.

A market has at most one row per calendar day, so a series (and its window
partition) is bounded by the calendar, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.rolling import (full_max, full_mean, full_mean_abs_dev, full_min,
                                         full_sd, safe_div, series_window, with_full_means)

SMA_SIZES = (3, 5, 10, 20, 50, 100, 200)

PANEL_COLUMNS = (
    ["RSI", "stochK", "stochD", "stochRSI", "TP"]
    + [f"SMA_{n}" for n in SMA_SIZES]
    + ["MACD", "MACD_diff_signal"]
    + [f"volSMA_{n}" for n in SMA_SIZES]
    + ["volMACD", "volMACD_diff_signal", "Chaikin", "Boll_mid", "Boll_up", "Boll_low",
       "Boll_width"]
)


def _w(key: str = "market", order: str = "reg_date"):
    return series_window((key,), order)


def gain_loss(df: DataFrame, key="market", order="reg_date") -> DataFrame:
    """One-row change in close split into gain and loss; 0 (not NULL) without a previous close."""
    d = F.col("close") - F.lag("close").over(_w(key, order))
    return df.withColumns({
        "gain": F.coalesce(F.greatest(d, F.lit(0.0)), F.lit(0.0)),
        "loss": F.coalesce(F.greatest(-d, F.lit(0.0)), F.lit(0.0)),
    })


def _rsi_expr(w, n: int) -> Column:
    au = full_mean(F.col("gain"), w, n)
    ad = full_mean(F.col("loss"), w, n)
    return F.lit(100.0) * safe_div(au, au + ad)


def rsi(df: DataFrame, window: int = 14, key="market", order="reg_date") -> DataFrame:
    """RSI = 100 * AU / (AU + AD) with AU, AD simple means of gains and losses."""
    return gain_loss(df, key, order).withColumn("RSI", _rsi_expr(_w(key, order), window))


def _stoch(x: Column, w, n: int) -> Column:
    lo, hi = full_min(x, w, n), full_max(x, w, n)
    return F.lit(100.0) * safe_div(x - lo, hi - lo)


def typical_price() -> Column:
    return (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)


def stochastics(df: DataFrame, k_window: int = 14, d_window: int = 3,
                rsi_window: int = 14, key="market", order="reg_date") -> DataFrame:
    """Stochastic %K and %D from closes (high and low unused) and stochastic RSI."""
    w = _w(key, order)
    out = rsi(df, rsi_window, key, order).withColumns({
        "stochK": _stoch(F.col("close"), w, k_window),
        "TP": typical_price(),
    })
    return out.withColumns({
        "stochD": full_mean(F.col("stochK"), w, d_window),
        "stochRSI": _stoch(F.col("RSI"), w, k_window),
    })


def cci(df: DataFrame, window: int = 20, key="market", order="reg_date") -> DataFrame:
    """CCI = (TP - mean_n(TP)) / (0.015 * MAD), MAD about that same frame's mean."""
    w = _w(key, order)
    tp = typical_price()
    out = df.withColumn("TP", tp)
    m = full_mean(F.col("TP"), w, window)
    mad = full_mean_abs_dev(F.col("TP"), w, window)
    return out.withColumn("CCI", safe_div(F.col("TP") - m, F.lit(0.015) * mad))


def moving_averages(df: DataFrame, sizes=SMA_SIZES, key="market", order="reg_date") -> DataFrame:
    """SMA_n of close and volSMA_n of volume (long frames composed from shorter ones)."""
    w = _w(key, order)
    out = with_full_means(df, "close", w, sizes, "SMA_{}")
    return with_full_means(out, "volume", w, sizes, "volSMA_{}")


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
         volume_slow_col: str = "close", key="market", order="reg_date") -> DataFrame:
    """Simple-mean MACD and its gap to a signal mean.

    The volume variant's slow leg reads ``volume_slow_col`` (close by default,
    as the strategy was specified).
    """
    w = _w(key, order)
    out = df.withColumns({
        "MACD": full_mean(F.col("close"), w, fast) - full_mean(F.col("close"), w, slow),
        "volMACD": (full_mean(F.col("volume"), w, fast)
                    - full_mean(F.col(volume_slow_col), w, slow)),
    })
    return out.withColumns({
        "MACD_diff_signal": F.col("MACD") - full_mean(F.col("MACD"), w, signal),
        "volMACD_diff_signal": F.col("volMACD") - full_mean(F.col("volMACD"), w, signal),
    })


def money_flow() -> Column:
    """((close - low) - (high - close)) / (high - low) * volume; NULL on a flat candle."""
    c, h, lo, v = F.col("close"), F.col("high"), F.col("low"), F.col("volume")
    return safe_div((c - lo) - (h - c), h - lo) * v


def chaikin(df: DataFrame, fast: int = 3, slow: int = 10, key="market",
            order="reg_date") -> DataFrame:
    """Chaikin = mean_fast(flow) - mean_slow(flow); the flow is not accumulated."""
    w = _w(key, order)
    out = df.withColumn("flow", money_flow())
    return out.withColumn(
        "Chaikin", full_mean(F.col("flow"), w, fast) - full_mean(F.col("flow"), w, slow))


def bollinger(df: DataFrame, window: int = 20, width: float = 2.0, key="market",
              order="reg_date") -> DataFrame:
    """Bollinger mid, bands at +-2 sample deviations of the same closes, and width."""
    w = _w(key, order)
    mid = full_mean(F.col("close"), w, window)
    sd = full_sd(F.col("close"), w, window)
    out = df.withColumns({"Boll_mid": mid, "_sd": sd})
    out = out.withColumns({
        "Boll_up": F.col("Boll_mid") + F.lit(width) * F.col("_sd"),
        "Boll_low": F.col("Boll_mid") - F.lit(width) * F.col("_sd"),
    })
    return out.withColumn("Boll_width", F.col("Boll_up") - F.col("Boll_low")).drop("_sd")


def gross_return(df: DataFrame, key="market", order="reg_date") -> DataFrame:
    """ret = close / previous close (a ratio), NULL on the first row."""
    return df.withColumn("ret", safe_div(F.col("close"), F.lag("close").over(_w(key, order))))


def standardised_returns(panel: DataFrame) -> DataFrame:
    """Panel rows with complete indicators, their standardised gross return ``z`` and the market's ``n_candles``.

    Returns and candles are taken over the full series, the standardisation over
    the rows that remain.
    """
    from pyspark.sql import Window
    counted = gross_return(panel).withColumn("n_candles", F.count(F.lit(1)).over(Window.partitionBy("market")))
    return zscore_within(counted.dropna(subset=PANEL_COLUMNS), "ret", "z")


def zscore_within(df: DataFrame, col: str, out: str, key="market") -> DataFrame:
    """Standardise ``col`` within each key with the population deviation; 0 if constant."""
    from pyspark.sql import Window
    g = Window.partitionBy(key)
    mean = F.avg(col).over(g)
    sd = F.stddev_pop(col).over(g)
    z = F.when(F.col(col).isNotNull(),
               F.when(sd == 0, F.lit(0.0)).otherwise((F.col(col) - mean) / sd))
    return df.withColumn(out, z)


def forward_return(df: DataFrame, horizon: int = 7, key="market", order="reg_date",
                   out: str = "y") -> DataFrame:
    """Percent change from today's close to the close ``horizon`` rows later."""
    ahead = F.lead("close", horizon).over(_w(key, order))
    return df.withColumn(out, safe_div(ahead - F.col("close"), F.col("close")) * F.lit(100.0))


def indicator_panel(candles: DataFrame, key="market", order="reg_date") -> DataFrame:
    """Every indicator of the model's feature set, one row per candle.

    Momentum (RSI, stochastics, TP), trend (SMA, MACD), volume (volSMA,
    volMACD, Chaikin) and volatility (Bollinger) bundles, planned as one
    exchange on ``key`` followed by stacked window layers.
    """
    w = _w(key, order)
    d = F.col("close") - F.lag("close").over(w)
    layer1 = candles.withColumns({
        "gain": F.coalesce(F.greatest(d, F.lit(0.0)), F.lit(0.0)),
        "loss": F.coalesce(F.greatest(-d, F.lit(0.0)), F.lit(0.0)),
        "flow": money_flow(),
    })
    cols = {
        "stochK": _stoch(F.col("close"), w, 14),
        "TP": typical_price(),
        "MACD": full_mean(F.col("close"), w, 12) - full_mean(F.col("close"), w, 26),
        "volMACD": full_mean(F.col("volume"), w, 12) - full_mean(F.col("close"), w, 26),
        "Chaikin": full_mean(F.col("flow"), w, 3) - full_mean(F.col("flow"), w, 10),
        "Boll_mid": full_mean(F.col("close"), w, 20),
        "_sd": full_sd(F.col("close"), w, 20),
    }
    layer2 = layer1.withColumn("RSI", _rsi_expr(w, 14)).withColumns(cols)
    layer2 = with_full_means(with_full_means(layer2, "close", w, SMA_SIZES, "SMA_{}"),
                             "volume", w, SMA_SIZES, "volSMA_{}")
    layer3 = layer2.withColumns({
        "stochD": full_mean(F.col("stochK"), w, 3),
        "stochRSI": _stoch(F.col("RSI"), w, 14),
        "MACD_diff_signal": F.col("MACD") - full_mean(F.col("MACD"), w, 9),
        "volMACD_diff_signal": F.col("volMACD") - full_mean(F.col("volMACD"), w, 9),
        "Boll_up": F.col("Boll_mid") + F.lit(2.0) * F.col("_sd"),
        "Boll_low": F.col("Boll_mid") - F.lit(2.0) * F.col("_sd"),
    })
    out = layer3.withColumn("Boll_width", F.col("Boll_up") - F.col("Boll_low"))
    return out.drop("gain", "loss", "flow", "_sd")
