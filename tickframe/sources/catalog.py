"""Exchange market catalog from weekly market-list snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.timecols import local_date


def market_catalog(markets: DataFrame) -> DataFrame:
    """One row per market with its newest names and warning, first and last sighting.

    ``listed`` marks markets present in the newest snapshot overall; that
    newest time is a scalar subquery, not a join or a single-partition window.
    """
    newest = markets.select(F.max("fetched_at")).scalar()
    order = F.struct("fetched_at", "english_name", "korean_name", "market_warning")
    return markets.groupBy("market").agg(
        F.max_by(F.struct("korean_name", "english_name", "market_warning"), order).alias("_w"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    ).select(
        "market", "_w.korean_name", "_w.english_name", "_w.market_warning",
        "first_seen", "last_seen", (F.col("last_seen") == newest).alias("listed"),
    )


def status_history(markets: DataFrame) -> DataFrame:
    """Periods in which a market was listed with one warning status.

    A period is a run of successive snapshot days; it ends on the first snapshot day
    that shows another status (``ended_by`` 'status') or lacks the market ('absent'),
    and is open while it reaches the newest one.  Both windows are over snapshot days,
    so the calendar bounds them.
    """
    daily = markets.groupBy("market", local_date("fetched_at").alias("day")).agg(
        F.max(F.struct("fetched_at", "market_warning")).alias("_w")).select("market", "day", "_w.market_warning")
    calendar = Window.orderBy("day")
    days = markets.select(local_date("fetched_at").alias("day")).distinct().select(
        "day", F.lag("day").over(calendar).alias("day_before"), F.lead("day").over(calendar).alias("day_after"))
    series = Window.partitionBy("market").orderBy("day")
    goes_on = (F.lag("day").over(series).eqNullSafe(F.col("day_before")) & F.col("day_before").isNotNull()
               & F.lag("market_warning").over(series).eqNullSafe(F.col("market_warning")))
    runs = daily.join(F.broadcast(days), "day").withColumns({  # a row per snapshot day
        "starts": (~goes_on).cast("int"),
        "stays": F.coalesce(F.lead("day").over(series) == F.col("day_after"), F.lit(False)),
    }).withColumn("run", F.sum("starts").over(series))
    last = F.max_by(F.struct("day_after", "stays"), "day")
    return runs.groupBy("market", "run").agg(
        F.first("market_warning").alias("market_warning"), F.min("day").alias("valid_from"), last.alias("_l"),
        F.count("*").alias("n_snapshots"),
    ).select("market", "market_warning", "valid_from", F.col("_l.day_after").alias("valid_to"), "n_snapshots",
             F.when(F.col("_l.day_after").isNotNull(), F.when(F.col("_l.stays"), "status").otherwise("absent")).alias("ended_by"))
