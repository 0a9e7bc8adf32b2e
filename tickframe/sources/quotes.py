"""Cross-venue price premium from snapshots of one asset's venue quotes.

The premium compares the local venue's KRW pair with the base venue's USDT
pair inside each snapshot row with array functions (first match in payload
order), so no join or explode is needed; only the hourly reduction shuffles.
No currency conversion is applied.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.rolling import safe_div
from tickframe.functions.timecols import local_wall_clock
from tickframe.sources.candles import latest_versions

BASE_VENUE, BASE_PAIR = "binance", "BTC/USDT"
LOCAL_VENUE, LOCAL_PAIR = "upbit", "BTC/KRW"
ALERT_PERCENT = 3.0
PREMIUM_COLUMNS = ["reg_date", "reg_hour", "diff_per", "base_price", "local_price"]


def _lower_for(venue: str, name: Column) -> Column:
    """``name`` in lower case, as far as it matters for comparing it with ``venue``.

    The first ``lower`` in an executor builds case tables of all Unicode characters, which
    takes 5 to 30 CPU seconds.  Only A-Z and the Kelvin sign have an ASCII lower case.
    """
    return F.translate(name, ascii_uppercase + "\u212a", ascii_lowercase + "k") if venue.isascii() else F.lower(name)


def first_price(pairs: Column, venue: str, pair: str) -> Column:
    """Price of the first entry whose venue matches ignoring case and pair exactly."""
    hits = F.filter(pairs, lambda e: (e["market_pair"] == pair) & (_lower_for(venue, e["exchange_name"]) == venue.lower()))
    return F.get(hits, 0).getField("price")


def snapshot_premium(quotes: DataFrame, base=(BASE_VENUE, BASE_PAIR),
                     local=(LOCAL_VENUE, LOCAL_PAIR)) -> DataFrame:
    """Per snapshot: base and local price and diff_per; snapshots lacking a usable price drop."""
    out = quotes.select(
        "snapshot_id", "fetched_at",
        first_price(F.col("market_pairs"), *base).alias("base_price"),
        first_price(F.col("market_pairs"), *local).alias("local_price"),
    )
    diff = safe_div(F.col("local_price") - F.col("base_price"), F.col("base_price")) * 100.0
    out = out.withColumn("diff_per", diff)
    # A comparison with a missing price is no match, so this also leaves no NULL in diff_per.
    return out.where((F.col("base_price") != 0) & (F.col("local_price") != 0))


def venue_premiums(quotes: DataFrame, base=(BASE_VENUE, BASE_PAIR), pair: str = LOCAL_PAIR) -> DataFrame:
    """Premium of every venue's first ``pair`` price over the base price of the same snapshot.

    Venue names are compared in lower case.  A missing, NaN or zero price on either
    side gives no row.
    """
    offers = F.transform(F.filter("market_pairs", lambda e: e["exchange_name"].isNotNull() & (e["market_pair"] == pair)),
                         lambda e: F.struct(F.lower(e["exchange_name"]).alias("venue"), e["price"].alias("price")))
    firsts = F.filter("offers", lambda e, i: F.array_position(F.col("offers.venue"), e["venue"]) == i + 1)
    rows = quotes.select("snapshot_id", "fetched_at", first_price(F.col("market_pairs"), *base).alias("base_price"), offers.alias("offers")) \
        .select("snapshot_id", "fetched_at", "base_price", F.explode(firsts).alias("offer"))
    local, base_price = F.col("offer.price"), F.col("base_price")
    usable = ~F.isnan(local) & ~F.isnan(base_price) & (local != 0) & (base_price != 0)
    return rows.where(usable).select("snapshot_id", "fetched_at", F.col("offer.venue").alias("venue"), "base_price",
                                     local.alias("local_price"), (safe_div(local - base_price, base_price) * 100.0).alias("diff_per"))


#: The largest by these columns is an hour's last snapshot.
SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]


def premium_versions(snapshots: DataFrame) -> DataFrame:
    """Snapshot premiums with their Seoul date and hour."""
    local = local_wall_clock("fetched_at")
    return snapshots.withColumns({"reg_date": F.to_date(local), "reg_hour": F.hour(local)})


def hourly_premium(snapshots: DataFrame) -> DataFrame:
    """One premium per Seoul (date, hour): the snapshot fetched last (ties: larger id)."""
    return latest_versions(premium_versions(snapshots), ["reg_date", "reg_hour"], SNAPSHOT_ORDER,
                           ["diff_per", "base_price", "local_price"]).select(*PREMIUM_COLUMNS)


def premium_alerts(snapshots: DataFrame, threshold: float = ALERT_PERCENT) -> DataFrame:
    """Snapshots whose premium is at least ``threshold`` percent either way."""
    return snapshots.where(F.abs("diff_per") >= threshold).select(
        "snapshot_id", F.col("fetched_at").alias("observed_at"), "diff_per")


def daily_premium_summary(hourly: DataFrame, threshold: float = ALERT_PERCENT) -> DataFrame:
    return hourly.groupBy("reg_date").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.min("diff_per").alias("min_diff"),
        F.max("diff_per").alias("max_diff"),
        F.avg("diff_per").alias("avg_diff"),
        F.count_if(F.abs("diff_per") >= threshold).alias("n_alert_hours"),
    )


def pair_quotes(quotes: DataFrame) -> DataFrame:
    """One row per venue quote of each snapshot, keeping its position in the payload.

    ``pos`` (0-based) preserves payload order, which decides the first match
    when a venue lists the same pair twice.
    """
    return quotes.select("snapshot_id", "fetched_at",
                         F.posexplode("market_pairs").alias("pos", "q")).select(
        "snapshot_id", "fetched_at", "pos",
        F.col("q.exchange_name").alias("venue"), F.col("q.market_pair").alias("pair"),
        F.col("q.price").alias("price"), F.col("q.volume_usd").alias("volume_usd"))
