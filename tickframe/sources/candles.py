"""Daily candles: normalise landed versions into one current row per market and date.

The exchange lands provisional intraday versions before the final one, and
backfill pages land the same candle again later.  The current version of a
(market, Seoul date) is the one fetched last (ties: the later last-trade time),
so loading the feed in any split into batches, or twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.coerce import market_symbol, no_nan
from tickframe.sources.schemas import CANDLE_COLUMNS

DENY_MARKETS = ["KRW-NFT"]
VERSION_COLUMNS = ["fetched_at", "ts"]
# Versions tied on fetch and trade time are ordered by their values (NULL lowest),
# so the winner never depends on arrival order.
TIE_BREAK = ["close", "volume", "high", "low", "open", "acc_trade_sum"]
KST_TEXT = "yyyy-MM-dd'T'HH:mm:ss"


def candle_versions(feed: DataFrame, deny=DENY_MARKETS) -> DataFrame:
    """Typed candle rows, one per landed version, with their version stamps.

    reg_date is the date of the Seoul candle time; rows without a market or with
    an unparsable time are dropped, as are deny-listed markets.  NaN prices and
    volumes become NULL.
    """
    reg_date = F.try_to_date(F.col("candle_date_time_kst"), KST_TEXT)
    return (
        feed.where(F.col("market").isNotNull() & ~F.col("market").isin(*deny))
        .select(
            reg_date.alias("reg_date"),
            F.col("market"),
            market_symbol("market").alias("symbol"),
            no_nan("opening_price").alias("open"),
            no_nan("high_price").alias("high"),
            no_nan("low_price").alias("low"),
            no_nan("trade_price").alias("close"),
            no_nan("candle_acc_trade_volume").alias("volume"),
            no_nan("candle_acc_trade_price").alias("acc_trade_sum"),
            F.col("fetched_at"),
            F.col("timestamp").alias("ts"),
        )
        .where(F.col("reg_date").isNotNull())
    )


def latest_versions(rows: DataFrame, keys, order_cols, payload_cols) -> DataFrame:
    """Keep, per key, the row with the largest ``order_cols`` (compared in order).

    Expressed as a grouped ``max_by`` so partial aggregation runs before the
    shuffle: each task ships one row per key, not every version.
    """
    winner = F.max_by(F.struct(*payload_cols), F.struct(*order_cols)).alias("_w")
    return rows.groupBy(*keys).agg(winner).select(*keys, "_w.*")


def current_candles(versions: DataFrame, keep_versions: bool = False) -> DataFrame:
    """One current row per (market, reg_date) from candle versions."""
    payload = [c for c in CANDLE_COLUMNS if c not in ("reg_date", "market")] + VERSION_COLUMNS
    out = latest_versions(versions, ["market", "reg_date"], VERSION_COLUMNS + TIE_BREAK, payload)
    cols = CANDLE_COLUMNS + (VERSION_COLUMNS if keep_versions else [])
    return out.select(*cols)


def load_candles(feed: DataFrame, keep_versions: bool = False) -> DataFrame:
    """The candles table content for a landed feed: one row per market and Seoul date.

    The newest version is picked with a partial aggregate before the shuffle,
    so repeated fetches of a busy market collapse inside each scan task and
    never pile up in one reducer.  Per-series windows then shuffle the
    deduplicated rows (at most one per market and day) by market.
    """
    return current_candles(candle_versions(feed), keep_versions)


def merge_candle_batch(spark, path: str, feed: DataFrame) -> None:
    """Load one landed batch into the stored candles table at ``path``.

    The table is partitioned by reg_date and keeps each row's version stamps.
    Only the dates present in the batch are rewritten: their stored rows and
    the batch's versions are reduced to the newest version per key, staged,
    and overwrite those partitions.  Re-loading a batch, or loading batches in
    any order, leaves the same table.
    """
    from tickframe.sources.store import (in_partitions, overwrite_partitions, read_table,
                                         run_stamp, stage)

    incoming = candle_versions(feed)
    table = read_table(spark, path)
    if table is not None:
        stored = in_partitions(table, incoming, ["reg_date"]).select(*incoming.columns)
        incoming = stored.unionByName(incoming)
    merged = current_candles(incoming, keep_versions=True).withColumn("update_dt", run_stamp())
    overwrite_partitions(stage(merged), path, ["reg_date"])


def candles_from_store(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CANDLE_COLUMNS)


def latest_landed_versions(feed: DataFrame) -> DataFrame:
    """Per landed (market, candle_date_time_kst) text key: the newest version and its count.

    Newest means the latest fetch, then the later last-trade time, then the
    larger close (NULL lowest), then the other values.  All columns of the
    winning row are returned.
    """
    cols = ["opening_price", "high_price", "low_price", "trade_price",
            "candle_acc_trade_volume", "candle_acc_trade_price", "timestamp", "fetched_at"]
    order = F.struct("fetched_at", "timestamp", "trade_price", "candle_acc_trade_volume",
                     "high_price", "low_price", "opening_price", "candle_acc_trade_price")
    return feed.groupBy("market", "candle_date_time_kst").agg(
        F.max_by(F.struct(*cols), order).alias("_w"),
        F.count(F.lit(1)).alias("n_versions"),
    ).select("market", "candle_date_time_kst", *[f"_w.{c}" for c in cols], "n_versions")


def newest_before(candles: DataFrame, end, count: int = 100) -> DataFrame:
    """Each market's ``count`` newest candles strictly before ``end``; pos 1 is the newest."""
    from pyspark.sql import Window
    w = Window.partitionBy("market").orderBy(F.desc("reg_date"))
    return candles.where(F.col("reg_date") < F.lit(end).cast("date")) \
        .withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= count)


def listing_age(candles: DataFrame, as_of, threshold: int = 570) -> DataFrame:
    """Markets with a candle strictly before D - threshold days, with that latest old candle."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), threshold)
    return candles.where(F.col("reg_date") < cutoff).groupBy("market").agg(
        F.max("reg_date").alias("old_date"),
        F.max_by("close", "reg_date").alias("old_close"))


def daily_rows(candles: DataFrame, as_of, threshold: int = 570) -> DataFrame:
    """The newest candle before D of every market listed for longer than ``threshold`` days."""
    eligible = listing_age(candles, as_of, threshold).select("market")
    payload = [c for c in candles.columns if c != "market"]
    newest = candles.where(F.col("reg_date") < F.lit(as_of).cast("date")).groupBy("market") \
        .agg(F.max_by(F.struct(*payload), "reg_date").alias("_w")).select("market", "_w.*")
    return newest.join(eligible, "market", "left_semi").select(*candles.columns)


def backfill_rows(candles: DataFrame, as_of, minimum: int = 570, threshold: int = 600,
                  page: int = 100) -> DataFrame:
    """Refill rows for markets with fewer than ``minimum`` candles before D.

    Page k (k = 0 .. threshold // page - 1) holds a market's ``page`` newest
    candles strictly before D - page*k days; pages step by calendar days but
    count rows, so they may overlap, and overlapping rows appear once.  The
    page plan is ``explode(sequence(...))``; each (market, page) is a bounded
    top-k.
    """
    from pyspark.sql import Window
    d = F.lit(as_of).cast("date")
    before = candles.where(F.col("reg_date") < d)
    short = before.groupBy("market").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") < minimum).select("market")
    rows = before.join(short, "market", "left_semi") \
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(threshold // page - 1))))
    rows = rows.where(F.col("reg_date") < F.date_sub(d, F.col("k") * page))
    w = Window.partitionBy("market", "k").orderBy(F.desc("reg_date"))
    paged = rows.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= page)
    return paged.select(*candles.columns).dropDuplicates(["market", "reg_date"])
