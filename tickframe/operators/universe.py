"""Tradable universe: which markets' candles feed the model on date D."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAP_FLOOR = 1_000_000.0
EXCLUDED_TAG = "stablecoin"
QUOTE_PREFIX = "BTC"


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def candle_span(candles: DataFrame, as_of, train_size: int = 730, horizon: int = 7) -> DataFrame:
    """Candles from D - train_size - 1 to D + horizon, both ends inclusive.

    Markets quoted in BTC (case-sensitive prefix) are dropped; NULL markets stay.
    The date bound is a plain filter, so it reaches the Parquet scan.
    """
    d = _day(as_of)
    lo, hi = d - dt.timedelta(days=train_size + 1), d + dt.timedelta(days=horizon)
    return candles.where(F.col("reg_date").between(F.lit(lo), F.lit(hi))
                         & ~F.coalesce(F.col("market").startswith(QUOTE_PREFIX), F.lit(False)))


def above_floor(caps: DataFrame, floor: float = CAP_FLOOR, excluded_tag: str = EXCLUDED_TAG) -> DataFrame:
    """Listings above the cap floor (strictly) without a stablecoin-like tag.

    A tag fails when its text merely contains the excluded word, so
    'asset-backed-stablecoin' is excluded too; NULL or empty tags pass.
    """
    tagged = F.exists(F.col("tags"), lambda t: t.contains(excluded_tag))
    return caps.where((F.col("market_cap") > floor) & ~F.coalesce(tagged, F.lit(False)))


def eligible_listings(caps: DataFrame, as_of, floor: float = CAP_FLOOR,
                      excluded_tag: str = EXCLUDED_TAG) -> DataFrame:
    """Listings of exactly date D that are large enough and not tagged as stablecoins."""
    return above_floor(caps.where(F.col("reg_date") == F.lit(_day(as_of))), floor, excluded_tag)


def tradable_universe(candles: DataFrame, caps: DataFrame, as_of,
                      train_size: int = 730) -> DataFrame:
    """Candles of markets whose symbol is among D's eligible listings.

    A left-semi join: repeated symbols in the snapshot never multiply candle
    rows.  The listing side is one day's snapshot, bounded by the provider's
    list size, so the planner is free to broadcast it.
    """
    symbols = eligible_listings(caps, as_of).select("symbol")
    return candle_span(candles, as_of, train_size).join(symbols, "symbol", "left_semi")


def cap_bounds(caps: DataFrame, q: float = 0.005) -> DataFrame:
    """Exact (interpolated) low and high cap quantiles per snapshot date."""
    return caps.where(F.col("market_cap").isNotNull()).groupBy("reg_date").agg(
        F.percentile("market_cap", F.lit(q)).alias("q_low"),
        F.percentile("market_cap", F.lit(1.0 - q)).alias("q_high"),
    )


def outliers_per_date(listings: DataFrame, q: float = 0.005) -> DataFrame:
    """Listings whose cap lies below the low or above the high quantile of their own date."""
    side = (F.when(F.col("market_cap") < F.col("q_low"), "low")
            .when(F.col("market_cap") > F.col("q_high"), "high"))
    return listings.join(cap_bounds(listings, q), "reg_date").withColumn("side", side).where(F.col("side").isNotNull())


def cap_outliers(caps: DataFrame, as_of, q: float = 0.005) -> DataFrame:
    """Eligible listings on D whose cap lies below the low or above the high quantile."""
    return outliers_per_date(eligible_listings(caps, as_of), q).select("id", "symbol", "market_cap", "side")


def approx_cap_quantiles(caps: DataFrame, q: float = 0.005, accuracy: int = 10_000) -> DataFrame:
    """Approximate low and high cap quantiles per date with a mergeable sketch."""
    return caps.where(F.col("market_cap").isNotNull()).groupBy("reg_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("market_cap", F.array(F.lit(q), F.lit(1.0 - q)), accuracy)
        .alias("_q"),
    ).select("reg_date", "n", F.col("_q")[0].alias("q_low"), F.col("_q")[1].alias("q_high"))


def drop_outlier_symbols(universe: DataFrame, outliers: DataFrame, as_of) -> DataFrame:
    """Remove outlier symbols from training rows (before D); rows on or after D stay."""
    found = outliers.select(F.col("symbol").alias("_outlier"))
    return universe.join(found, (F.col("symbol") == F.col("_outlier"))
                         & (F.col("reg_date") < F.lit(_day(as_of))), "left_anti")


def top_by_cap(caps: DataFrame, k: int = 5000) -> DataFrame:
    """The k largest listings by cap on each date (ties: smaller id).

    ``row_number`` under a rank filter lets Spark keep only a per-task top-k
    before the shuffle.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("reg_date").orderBy(F.desc("market_cap"), F.asc("id"))
    return caps.where(F.col("market_cap").isNotNull()) \
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("reg_date", "id", "symbol", "market_cap", "rank")
