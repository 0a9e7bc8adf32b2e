"""Fear-and-greed sentiment: one reading per Seoul date.

Live readings carry ISO text with an offset; the bulk history carries epoch
seconds.  Both land in the same shape.  Per date the reading fetched last wins,
then the later reading time, then the larger value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.timecols import epoch_seconds_to_local, iso_to_local
from tickframe.sources.candles import latest_versions
from tickframe.sources.store import merge_latest

SENTIMENT_COLUMNS = ["reg_date", "value", "value_classification", "created_at"]
READING_ORDER = ["fetched_at", "created_at", "value", "value_classification"]


def _one_per_date(rows: DataFrame) -> DataFrame:
    rows = rows.where(F.col("created_at").isNotNull()) \
        .withColumn("reg_date", F.to_date("created_at"))
    return latest_versions(rows, ["reg_date"], READING_ORDER,
                           ["value", "value_classification", "created_at"]) \
        .select(*SENTIMENT_COLUMNS)


def live_readings(feed: DataFrame) -> DataFrame:
    """Live readings (source 'latest') with their Seoul date and fetch time, all versions."""
    rows = feed.where(F.col("source") == "latest").select(
        "value", "value_classification", "fetched_at",
        iso_to_local("update_time").alias("created_at"))
    return rows.where(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("reg_date"), *rows.columns)


def merge_readings(spark: SparkSession, path: str, readings: DataFrame) -> None:
    """Merge live readings into the one-per-date table at ``path``; the newest wins in any batch order.

    Dates are merged inside month partitions: one row per day would make day
    folders of single-row files.
    """
    merge_latest(spark, path, readings.withColumn("reg_month", F.trunc("reg_date", "month")),
                 ["reg_date"], READING_ORDER, ["reg_month"])


def load_sentiment(feed: DataFrame) -> DataFrame:
    """Live readings (source 'latest'), one per Seoul date."""
    return _one_per_date(live_readings(feed))


def load_sentiment_history(feed: DataFrame) -> DataFrame:
    """History readings (source 'history') keyed by epoch seconds, one per Seoul date."""
    rows = feed.where(F.col("source") == "history").select(
        "value", "value_classification", "fetched_at",
        epoch_seconds_to_local("timestamp").alias("created_at"))
    return _one_per_date(rows)


def sentiment_levels(sentiment: DataFrame, first=None, last=None) -> DataFrame:
    """Sentiment of dates first .. last (inclusive) with its numeric level.

    Levels follow the exact class names; odd casing or an unknown class
    gives a NULL level.
    """
    from tickframe.functions.coerce import sentiment_level
    out = sentiment
    if first is not None:
        out = out.where(F.col("reg_date") >= F.lit(first).cast("date"))
    if last is not None:
        out = out.where(F.col("reg_date") <= F.lit(last).cast("date"))
    return out.withColumn("level", sentiment_level("value_classification"))
