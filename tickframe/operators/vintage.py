"""Signals as they looked on past dates, against signals on today's candles."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.timecols import utc_wall_clock
from tickframe.sources.candles import TIE_BREAK, VERSION_COLUMNS

RSI_ROWS = 14


def simple_rsi(closes: list[float | None], rows: int = RSI_ROWS) -> float | None:
    """RSI of the last of ``closes``, by simple means; None before ``rows`` closes or without a change."""
    if len(closes) < rows:
        return None
    recent = closes[-rows - 1:]
    changes = [b - a if a is not None and b is not None else 0.0 for a, b in zip(recent, recent[1:])]
    up, down = (sum(max(sign * c, 0.0) for c in changes) / rows for sign in (1, -1))
    return 100.0 * (up / (up + down)) if up + down else None


def close_changes(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each candle's close and the date from which it was known, one row per change.

    A version counts for a date when it was fetched before 00:00 UTC (09:00 in Seoul) of
    the next day.  Versions that were known by ``first`` are reduced to the newest; those
    after ``last`` get the day after it.
    """
    fetched = F.to_date(utc_wall_clock("fetched_at"))
    known = F.least(F.greatest(fetched, F.lit(first), F.col("reg_date")), F.lit(last + dt.timedelta(days=1)))
    newest = versions.where(F.col("reg_date") <= F.lit(last)).groupBy("market", "reg_date", known.alias("known")).agg(
        F.max_by("close", F.struct(*VERSION_COLUMNS, *TIE_BREAK)).alias("close"))
    series = Window.partitionBy("market", "reg_date").orderBy("known")
    same = F.lag("known").over(series).isNotNull() & F.lag("close").over(series).eqNullSafe(F.col("close"))
    return newest.withColumn("same", same).where("not same").drop("same")


def rsi_as_known(versions: DataFrame, as_of, days: int = 365) -> DataFrame:
    """``rsi_known`` and ``rsi_final`` per market and date of the ``days`` up to D.

    A market's changes form one group; the calendar bounds its candles, and refetches
    with an equal close add nothing to it.
    """
    last = dt.date.fromisoformat(str(as_of))
    first = last - dt.timedelta(days=days - 1)

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["known", "reg_date"])
        changes = [(k, d, None if pd.isna(c) else c) for k, d, c in zip(rows["known"], rows["reg_date"], rows["close"])]
        final = {d: c for _, d, c in changes}
        dates = sorted(final)
        closes = [final[d] for d in dates]
        known, out, at = {}, [], 0
        for i, day in enumerate(dates):
            if day < first:
                continue
            while at < len(changes) and changes[at][0] <= day:
                known[changes[at][1]] = changes[at][2]
                at += 1
            seen = []
            for d in reversed(dates[:i + 1] if day in known else []):
                if d in known:
                    seen.append(known[d])
                if len(seen) > RSI_ROWS:
                    break
            out.append((day, rows["market"].iloc[0], simple_rsi(seen[::-1]), simple_rsi(closes[max(i - RSI_ROWS, 0):i + 1])))
        return pd.DataFrame(out, columns=["reg_date", "market", "rsi_known", "rsi_final"])

    return close_changes(versions, first, last).groupBy("market").applyInPandas(
        replay, "reg_date date, market string, rsi_known double, rsi_final double")


def picks_as_known(versions: DataFrame, as_of, days: int = 365, long_q: float = 0.8, short_q: float = 0.2) -> DataFrame:
    """Long and short marks of both RSIs, each against the quantiles of its own set on that date."""
    rsi = rsi_as_known(versions, as_of, days).where("rsi_known is not null or rsi_final is not null")
    sets = ("known", "final")
    cuts = rsi.groupBy("reg_date").agg(*[
        F.percentile(f"rsi_{s}", F.lit(q)).alias(f"{side}_{s}_cut") for s in sets for side, q in (("long", long_q), ("short", short_q))])
    no = F.lit(False)
    return rsi.join(cuts, "reg_date").select(
        "reg_date", "market", "rsi_known", "rsi_final",
        *[F.coalesce(F.col(f"rsi_{s}") >= F.col(f"long_{s}_cut"), no).alias(f"long_{s}") for s in sets],
        *[F.coalesce(F.col(f"rsi_{s}") <= F.col(f"short_{s}_cut"), no).alias(f"short_{s}") for s in sets])
