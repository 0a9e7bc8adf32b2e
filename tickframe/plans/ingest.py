"""Load the feeds batch by batch into lasting tables and log what each batch changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.timecols import local_date
from tickframe.plans.inputs import Inputs
from tickframe.session import run_dir
from tickframe.sources import candles as cdl
from tickframe.sources import market_caps as caps
from tickframe.sources import quotes as qt
from tickframe.sources import sentiment as moods
from tickframe.sources.schemas import CANDLE_COLUMNS
from tickframe.sources.store import merge_versions, read_table, run_stamp, written

LOG_SCHEMA = "table_name string, batch_month date, n_read bigint, n_new bigint, n_changed bigint, n_stored bigint"


@dataclass(frozen=True)
class Load:
    """How a feed becomes a table: its row versions, the key, what makes a version newer, and the table's columns."""

    feed: str
    versions: Callable[[DataFrame], DataFrame]
    keys: list[str]
    order: list[str]
    columns: list[str]


def _premiums(quotes: DataFrame) -> DataFrame:
    return qt.premium_versions(qt.snapshot_premium(quotes))


def _alerts(quotes: DataFrame) -> DataFrame:
    return qt.premium_alerts(qt.snapshot_premium(quotes)).withColumn("reg_date", local_date("observed_at"))


LOADS = {
    "candles": Load("candle_feed", cdl.candle_versions, ["market", "reg_date"],
                    cdl.VERSION_COLUMNS + cdl.TIE_BREAK, CANDLE_COLUMNS),
    "market_caps": Load("cap_listings", caps.listing_versions, ["reg_date", "id"], caps.VERSION_ORDER, caps.MARKET_CAP_COLUMNS),
    "sentiment": Load("sentiment_feed", moods.live_readings, ["reg_date"], moods.READING_ORDER, moods.SENTIMENT_COLUMNS),
    "venue_premium": Load("pair_quote_feed", _premiums, ["reg_date", "reg_hour"], qt.SNAPSHOT_ORDER, qt.PREMIUM_COLUMNS),
}
#: Alerts come from the same quotes as the premium and are kept beside it.
ALERTS = Load("pair_quote_feed", _alerts, ["reg_date", "snapshot_id"], ["observed_at", "diff_per"],
              ["reg_date", "snapshot_id", "observed_at", "diff_per"])


def load_batch(spark: SparkSession, path: str, load: Load, rows: DataFrame) -> tuple[int, int]:
    """Merge one batch of feed rows into the table at ``path``: numbers of new keys and of changed rows."""
    return merge_versions(spark, path, load.versions(rows), load.keys, load.order, load.columns)


def landed_batches(inp: Inputs, feed: str, months: list[dt.date] | None = None) -> DataFrame:
    """The feed's rows kept by the Seoul month they were fetched in, so that a batch reads only its own rows."""
    rows = inp.feed(feed).withColumn("batch_month", F.trunc(local_date("fetched_at"), "month"))
    if months is not None:
        rows = rows.where(F.col("batch_month").isin(months))
    return written(rows.hint("rebalance", "batch_month"), "batch_month")


def ingest_table(inp: Inputs, folder: str, name: str, months: list[dt.date] | None = None) -> list[tuple]:
    """Load one table's batches in order; a batch holds the rows fetched in one Seoul month."""
    load, spark = LOADS[name], inp.spark
    landed = landed_batches(inp, load.feed, months)
    sizes = dict(landed.groupBy("batch_month").count().collect())  # a row per calendar month
    stored = read_table(spark, f"{folder}/{name}")
    n_stored, log = stored.count() if stored is not None else 0, []
    for batch in sorted(sizes) if months is None else [m for m in months if m in sizes]:
        rows = landed.where(F.col("batch_month") == F.lit(batch)).drop("batch_month")
        n_new, n_changed = load_batch(spark, f"{folder}/{name}", load, rows)
        if name == "venue_premium":
            load_batch(spark, f"{folder}/premium_alerts", ALERTS, rows)
        n_stored += n_new
        log.append((name, batch, sizes[batch], n_new, n_changed, n_stored))
    return log


def incremental_ingest(spark: SparkSession, root: str, folder: str | None = None,
                       months: list[dt.date] | None = None) -> DataFrame:
    """Load monthly batches of the feeds into the tables under ``folder`` and return what each changed.

    ``folder`` is where the tables last (a fresh one by default): candles, market_caps,
    sentiment, venue_premium, premium_alerts and ingest_log.  All landed months are loaded,
    or only ``months``, in that order.  Tables do not share rows, so they load side by side.
    """
    folder = folder or run_dir(spark, "ingest")
    inp = Inputs(spark, root)
    with ThreadPool(len(LOADS)) as pool:
        logs = pool.map(lambda name: ingest_table(inp, folder, name, months), LOADS, chunksize=1)
    log = spark.createDataFrame([row for part in logs for row in part], LOG_SCHEMA)
    log.coalesce(1).withColumn("update_dt", run_stamp()).write.mode("append").parquet(f"{folder}/ingest_log")
    return log
