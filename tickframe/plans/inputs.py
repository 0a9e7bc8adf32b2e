"""Typed inputs of the jobs, derived from the landed feeds."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.sources.accounts import load_accounts
from tickframe.sources.candles import load_candles
from tickframe.sources.journal import extract_trades
from tickframe.sources.landed import read_feed
from tickframe.sources.market_caps import load_market_caps
from tickframe.session import LOCAL_ZONE
from tickframe.sources.sentiment import load_sentiment

AS_OF = "2024-12-30"
LOCAL_TZ = ZoneInfo(LOCAL_ZONE)


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


class Inputs:
    """The landed feeds under one folder and the tables loaded from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    def candles(self, first=None, last=None, keep_versions: bool = False) -> DataFrame:
        """Candles, optionally only of Seoul dates first .. last (inclusive).

        The bound is applied to the landed text time, which is fixed-width
        ISO, so it reaches the Parquet scan; the loader's own date parsing
        still decides which rows are valid.  ``keep_versions`` adds the version stamps.
        """
        feed = self.feed("candle_feed")
        if first is not None:
            feed = feed.where(F.col("candle_date_time_kst") >= _day(first).isoformat())
        if last is not None:
            end = (_day(last) + dt.timedelta(days=1)).isoformat()
            feed = feed.where(F.col("candle_date_time_kst") < end)
        return load_candles(feed, keep_versions)

    def market_caps(self, day=None) -> DataFrame:
        """Listing snapshots, optionally only the snapshot of one Seoul date.

        The date becomes an instant range on fetched_at, which reaches the scan.
        """
        feed = self.feed("cap_listings")
        if day is not None:
            start = dt.datetime.combine(_day(day), dt.time(), LOCAL_TZ)
            feed = feed.where((F.col("fetched_at") >= F.lit(start))
                              & (F.col("fetched_at") < F.lit(start + dt.timedelta(days=1))))
        return load_market_caps(feed)

    def sentiment(self) -> DataFrame:
        return load_sentiment(self.feed("sentiment_feed"))

    def accounts(self) -> DataFrame:
        return load_accounts(self.feed("account_balances"))

    def trades(self) -> DataFrame:
        return extract_trades(self.feed("trade_journal"))
