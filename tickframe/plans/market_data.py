"""Loader and audit jobs over the landed market-data feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.timecols import local_date, local_wall_clock
from tickframe.plans.inputs import AS_OF, Inputs
from tickframe.session import run_dir
from tickframe.sources import candles as cdl
from tickframe.sources import journal as jrn
from tickframe.sources import quotes as qt
from tickframe.sources.accounts import ACCOUNT_COLUMNS, load_accounts, typed_balances
from tickframe.sources.catalog import market_catalog as catalog
from tickframe.sources.catalog import status_history
from tickframe.sources.market_caps import MARKET_CAP_COLUMNS
from tickframe.sources.schemas import CANDLE_COLUMNS
from tickframe.sources.sentiment import (SENTIMENT_COLUMNS, live_readings, load_sentiment_history, merge_readings,
                                         sentiment_levels)
from tickframe.sources.store import (append, append_new, merge_versions, overwrite_partitions, read_table,
                                     replace_slices, run_stamp, stage)


# -- candles -----------------------------------------------------------------


def _before(day, days: int = 0) -> dt.date:
    """The last Seoul date strictly before ``day`` minus ``days``: a scan bound."""
    return dt.date.fromisoformat(str(day)) - dt.timedelta(days=days + 1)

def candle_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole candle feed into a candles table partitioned by reg_date."""
    path = run_dir(spark, "candles")
    cdl.merge_candle_batch(spark, path, Inputs(spark, root).feed("candle_feed"))
    return cdl.candles_from_store(spark, path)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed version of each (market, candle time) text key, with its version count."""
    return cdl.latest_landed_versions(Inputs(spark, root).feed("candle_feed"))


CANDLE_MONTH = ["reg_month"]


def _candle_table(spark: SparkSession, inp: Inputs, table: str | None, label: str) -> str:
    """The lasting table at ``table`` as it stands; where there is none yet, one with all landed candles."""
    path = table or run_dir(spark, label)
    if read_table(spark, path) is None:
        merge_versions(spark, path, cdl.candle_versions(inp.feed("candle_feed")), ["market", "reg_date"],
                       cdl.VERSION_COLUMNS + cdl.TIE_BREAK, CANDLE_COLUMNS)
    return path


def _stamped(candles: DataFrame) -> DataFrame:
    return stage(candles.withColumns({"update_dt": run_stamp(), "reg_month": F.trunc("reg_date", "month")}))


def daily_candle_load(spark: SparkSession, root: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Daily load for D: newest candle before D of each long-listed market.

    The rows replace only their own (market, reg_date) keys in the candles table at
    ``table`` (a fresh one by default), and only the months they fall in are written;
    applying them again changes nothing.
    """
    inp = Inputs(spark, root)
    path = _candle_table(spark, inp, table, "daily-candles")
    rows = _stamped(cdl.daily_rows(inp.candles(last=_before(as_of), keep_versions=True), as_of))
    replace_slices(spark, path, rows, rows.select("market", "reg_date", *CANDLE_MONTH), CANDLE_MONTH)
    stored = cdl.candles_from_store(spark, path)
    return stored.join(rows.select("market", "reg_date"), ["market", "reg_date"], "left_semi") \
        .select(*CANDLE_COLUMNS)


def history_backfill(spark: SparkSession, root: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Refill the history of short markets from six 100-candle pages ending at D.

    The stored rows of each short market are replaced by its pages in the candles
    table at ``table`` (a fresh one by default); other markets stay untouched.
    Returns the stored rows of the refilled markets.
    """
    inp = Inputs(spark, root)
    path = _candle_table(spark, inp, table, "backfill-candles")
    rows = _stamped(cdl.backfill_rows(inp.candles(last=_before(as_of), keep_versions=True), as_of))
    replace_slices(spark, path, rows, rows.select("market").distinct(), CANDLE_MONTH)
    stored = cdl.candles_from_store(spark, path)
    return stored.join(rows.select("market").distinct(), "market", "left_semi") \
        .select(*CANDLE_COLUMNS)


def latest_price(spark: SparkSession, root: str) -> DataFrame:
    """Current price of every landed market from its newest candle version."""
    feed = Inputs(spark, root).feed("candle_feed")
    return feed.groupBy("market").agg(
        F.max_by(F.struct("trade_price", "timestamp"),
                 F.struct("timestamp", "fetched_at", "trade_price")).alias("_w")
    ).select("market", F.col("_w.trade_price").alias("price"), F.col("_w.timestamp").alias("at"))


def candle_page(spark: SparkSession, root: str, end=AS_OF, count: int = 100) -> DataFrame:
    """The last ``count`` candles of each market strictly before ``end``.

    Only candles before ``end`` are scanned and deduplicated.
    """
    return cdl.newest_before(Inputs(spark, root).candles(last=_before(end)), end, count).select(
        "reg_date", "market", "close", F.col("pos").cast("int"))


def listing_age(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Markets listed long enough on D, with their latest candle before the threshold.

    Only candles before D minus 570 days are scanned and deduplicated.
    """
    return cdl.listing_age(Inputs(spark, root).candles(last=_before(as_of, 570)), as_of)


def short_history(spark: SparkSession, root: str, minimum: int = 570) -> DataFrame:
    """Raw table audit: markets with fewer than ``minimum`` landed rows."""
    return Inputs(spark, root).feed("candle_feed").groupBy("market").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("candle_date_time_kst").alias("n_distinct"),
    ).where(F.col("n") < minimum)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last date, row count and missing calendar days of each market."""
    return Inputs(spark, root).candles().groupBy("market").agg(
        F.min("reg_date").alias("first_date"), F.max("reg_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("n_gaps", (F.datediff("last_date", "first_date") + 1 - F.col("n_rows"))
                 .cast("bigint"))


def quality_counts(feed: DataFrame, late_days: int = 2) -> DataFrame:
    """Per-market data-quality counts of the landed candle feed, in three partial aggregations."""
    full = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("cnt"))
    day_end = F.date_add(F.try_to_date("candle_date_time_kst", cdl.KST_TEXT), 1 + late_days)
    late = local_wall_clock("fetched_at") > day_end.cast("timestamp_ntz")
    per_key = full.groupBy("market", "candle_date_time_kst").agg(
        F.sum("cnt").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct("trade_price", "candle_acc_trade_volume")).alias("variants"),
        F.sum(F.when(F.col("trade_price").isNull(), F.col("cnt")).otherwise(0)).alias("null_close"),
        F.sum(F.when(F.col("high_price") < F.col("low_price"), F.col("cnt")).otherwise(0))
        .alias("inverted"),
        F.sum(F.when(F.col("candle_acc_trade_volume") == 0, F.col("cnt")).otherwise(0))
        .alias("zero_volume"),
        F.sum(F.when(late, F.col("cnt")).otherwise(0)).alias("late"),
    )
    return per_key.groupBy("market").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("n_exact_repeats"),
        F.count_if(F.col("variants") > 1).alias("n_revised_keys"),
        F.sum("null_close").alias("n_null_close"),
        F.sum("inverted").alias("n_inverted"),
        F.sum("zero_volume").alias("n_zero_volume"),
        F.sum("late").alias("n_late"),
    )


def candle_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts per market; inverted candles are also quarantined to a side table."""
    feed = Inputs(spark, root).feed("candle_feed")
    append(feed.where(F.col("high_price") < F.col("low_price")),
           run_dir(spark, "quarantine-inverted"))
    return quality_counts(feed).select(
        "market", *[F.col(c).cast("bigint") for c in
                    ["n_rows", "n_keys", "n_exact_repeats", "n_revised_keys", "n_null_close",
                     "n_inverted", "n_zero_volume", "n_late"]])


# -- market caps, sentiment ---------------------------------------------------

def candle_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every landed candle version, typed: Seoul reg_date, symbol, OHLCV and version stamps.

    Unparsable candle times and deny-listed markets drop; NaN becomes NULL.
    Nothing is deduplicated, so this is the input every candle loader reduces.
    """
    return cdl.candle_versions(Inputs(spark, root).feed("candle_feed"))


def listing_flatten(spark: SparkSession, root: str, currency: str = "USD") -> DataFrame:
    """Every landed listing row with the quote of ``currency`` lifted to columns.

    The quote's own update time is left out; a listing without that currency
    keeps its row with NULL quote fields.
    """
    quote = F.try_element_at(F.col("quote"), F.lit(currency))
    return Inputs(spark, root).feed("cap_listings").select(
        "fetched_at", "id", "symbol", "name", "slug", "cmc_rank",
        *[quote.getField(f).alias(f) for f in ("price", "volume_24h", "market_cap",
                                               "percent_change_24h")])


def market_cap_load(spark: SparkSession, root: str) -> DataFrame:
    """Listing snapshots into market_caps, replaced by reg_date and read back."""
    path = run_dir(spark, "market-caps")
    rows = Inputs(spark, root).market_caps().withColumn("update_dt", run_stamp())
    overwrite_partitions(rows, path, ["reg_date"])
    return spark.read.parquet(path).select(*MARKET_CAP_COLUMNS)


def sentiment_load(spark: SparkSession, root: str) -> DataFrame:
    """Live sentiment, one reading per Seoul date, merged by date and read back."""
    path = run_dir(spark, "sentiment")
    merge_readings(spark, path, live_readings(Inputs(spark, root).feed("sentiment_feed")).withColumn(
        "update_dt", run_stamp()))
    return spark.read.parquet(path).select(*SENTIMENT_COLUMNS)


def sentiment_scan(spark: SparkSession, root: str, first=None, last=None,
                   as_of=AS_OF, train_size: int = 730, horizon: int = 7) -> DataFrame:
    """Sentiment of Seoul dates first .. last (inclusive) with its numeric level.

    The range defaults to the model span D-731 .. D+7.  The level follows the
    exact class name; odd casing or an unknown class gives a NULL level.
    """
    import datetime as dt
    d = dt.date.fromisoformat(str(as_of))
    first = first or d - dt.timedelta(days=train_size + 1)
    last = last or d + dt.timedelta(days=horizon)
    return sentiment_levels(Inputs(spark, root).sentiment(), first, last).select(
        "reg_date", F.col("value").alias("fear_greed_value"), "value_classification",
        F.col("level").alias("fear_greed_level"))


def sentiment_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Bulk sentiment history keyed by epoch seconds, one reading per Seoul date."""
    return load_sentiment_history(Inputs(spark, root).feed("sentiment_feed"))


def sentiment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Dates in the candle span without a usable sentiment level, with the reason."""
    inp = Inputs(spark, root)
    # Deduplicating versions never changes which dates exist, so the span is a
    # partial aggregate over the typed versions, not a shuffle of every candle.
    span = cdl.candle_versions(inp.feed("candle_feed")).agg(
        F.min("reg_date").alias("lo"), F.max("reg_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("reg_date"))
    from tickframe.functions.coerce import SENTIMENT_LEVELS
    s = inp.sentiment().select("reg_date", "value", "value_classification", F.lit(True).alias("_has"))
    reason = (F.when(F.col("_has").isNull(), "missing")
              .when(F.col("value").isNull(), "null_value")
              .when(~F.coalesce(F.col("value_classification").isin(*SENTIMENT_LEVELS), F.lit(False)),
                    "unknown_class"))
    return days.join(s, "reg_date", "left").select("reg_date", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


# -- venue premium -------------------------------------------------------------

def load_premium(spark: SparkSession, quotes: DataFrame, premium: str, alerts: str) -> None:
    """Load quote snapshots into the stored hourly premium and alert tables.

    The hours and alert snapshots that ``quotes`` holds are replaced, everything
    stored earlier stays.  Both tables are cut by month: at one row an hour, day
    folders would be small files.  The month is part of the slice keys, so only
    the months touched are searched for rows to replace.
    """
    snaps = qt.snapshot_premium(quotes)
    hourly = stage(qt.hourly_premium(snaps).withColumns({
        "update_dt": run_stamp(), "reg_month": F.trunc("reg_date", "month")}))
    replace_slices(spark, premium, hourly, hourly.select("reg_month", "reg_date", "reg_hour"), ["reg_month"])
    found = stage(qt.premium_alerts(snaps).withColumn("reg_month", F.trunc(local_date("observed_at"), "month")))
    seen = quotes.select(F.trunc(local_date("fetched_at"), "month").alias("reg_month"), "snapshot_id")
    replace_slices(spark, alerts, found, seen, ["reg_month"])


def venue_premium_load(spark: SparkSession, root: str) -> DataFrame:
    """Hourly premium of the whole quote feed, loaded into a new table with its alerts alongside."""
    path = run_dir(spark, "venue-premium")
    load_premium(spark, Inputs(spark, root).feed("pair_quote_feed"), path, run_dir(spark, "premium-alerts"))
    return spark.read.parquet(path).select(*qt.PREMIUM_COLUMNS)


def venue_premium(spark: SparkSession, root: str) -> DataFrame:
    """Per quote snapshot: base and local venue price and the local premium in percent.

    Each price is the first matching entry in payload order (venue name
    ignoring case, pair exactly); snapshots lacking either price drop.
    """
    snaps = qt.snapshot_premium(Inputs(spark, root).feed("pair_quote_feed"))
    return snaps.select("snapshot_id", "fetched_at", "base_price", "local_price", "diff_per")


def premium_by_venue(spark: SparkSession, root: str) -> DataFrame:
    """Hourly premium of every venue's KRW pair over the base USDT pair; an hour's last snapshot counts."""
    rows = qt.premium_versions(qt.venue_premiums(Inputs(spark, root).feed("pair_quote_feed")))
    return cdl.latest_versions(rows, ["venue", "reg_date", "reg_hour"], qt.SNAPSHOT_ORDER, ["diff_per", "base_price", "local_price"])


def premium_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Quote snapshots whose premium is at least 3 percent either way."""
    return qt.premium_alerts(qt.snapshot_premium(Inputs(spark, root).feed("pair_quote_feed")))


def premium_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per Seoul date: hours covered, premium range and mean, alert hours."""
    hourly = qt.hourly_premium(qt.snapshot_premium(Inputs(spark, root).feed("pair_quote_feed")))
    return qt.daily_premium_summary(hourly)


# -- accounts, journal, catalog ------------------------------------------------

def account_load(spark: SparkSession, root: str) -> DataFrame:
    """Latest typed balance snapshot of each account."""
    return load_accounts(Inputs(spark, root).feed("account_balances"))


def account_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every balance snapshot row typed: decimals from text, currency as symbol.

    Delisted currencies are dropped and repeated rows collapse; unlike
    ``account_load`` all snapshots are kept.
    """
    return typed_balances(Inputs(spark, root).feed("account_balances")).select(*ACCOUNT_COLUMNS)


def trade_json_extract(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades parsed from the journal's order-detail JSON."""
    return Inputs(spark, root).trades()


def load_journal(spark: SparkSession, path: str, results: DataFrame) -> None:
    """Append journal rows for accepted attempts whose uuid is not stored yet."""
    append_new(spark, path, jrn.journal_rows(results).withColumn("update_dt", run_stamp()), "uuid")


def order_journal_load(spark: SparkSession, root: str) -> DataFrame:
    """Journal rows appended from accepted order attempts; reloading adds nothing."""
    path = run_dir(spark, "journal")
    results = Inputs(spark, root).feed("order_results")
    load_journal(spark, path, results)
    return spark.read.parquet(path).select(*jrn.JOURNAL_COLUMNS)


def journal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Accepted orders missing from the journal and journal rows with no attempt."""
    inp = Inputs(spark, root)
    return jrn.reconcile(inp.feed("order_results"), inp.feed("trade_journal"))


def rejected_orders(spark: SparkSession, root: str) -> DataFrame:
    """Rejected order attempts per account, Seoul day and error name."""
    results = Inputs(spark, root).feed("order_results")
    return jrn.rejected_orders(results, local_date("sent_at"))


def market_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per market listed on the exchange, from its newest snapshot."""
    return catalog(Inputs(spark, root).feed("exchange_markets"))


def pair_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every venue quote of every snapshot as a row, in payload order."""
    return qt.pair_quotes(Inputs(spark, root).feed("pair_quote_feed"))


def market_status_history(spark: SparkSession, root: str) -> DataFrame:
    """When each market was listed, under warning or gone, so that past universes can leave it out."""
    return status_history(Inputs(spark, root).feed("exchange_markets"))
