"""Market-cap listing snapshots: one row per listing per Seoul date, USD quote lifted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.coerce import text_to_double
from tickframe.functions.timecols import iso_to_local, local_date
from tickframe.sources.candles import latest_versions

MARKET_CAP_COLUMNS = ["reg_date", "id", "symbol", "market_cap", "tags", "platform",
                      "total_supply", "circulating_supply", "last_updated"]


#: The largest by these columns is a listing's newest version.
VERSION_ORDER = ["fetched_at", "market_cap", "symbol", "last_updated", "total_supply",
                 "circulating_supply", "platform"]


def listing_versions(listings: DataFrame, currency: str = "USD") -> DataFrame:
    """Every landed listing flattened, with its fetch time.

    ``platform`` is kept as JSON text and the supplies, landed as text, become
    doubles (NULL when empty or unparsable).
    """
    quote = F.try_element_at(F.col("quote"), F.lit(currency))
    return listings.select(
        local_date("fetched_at").alias("reg_date"),
        "id", "symbol",
        quote.getField("market_cap").alias("market_cap"),
        "tags",
        F.when(F.col("platform").isNotNull(),
               F.to_json("platform", {"ignoreNullFields": "false"})).alias("platform"),
        text_to_double("total_supply").alias("total_supply"),
        text_to_double("circulating_supply").alias("circulating_supply"),
        iso_to_local("last_updated").alias("last_updated"),
        "fetched_at",
    )


def load_market_caps(listings: DataFrame, currency: str = "USD") -> DataFrame:
    """The market_caps table of listing snapshots.

    Two listings may share a symbol; both stay.  Among repeats of a listing on
    one date the latest fetch wins.
    """
    rows = listing_versions(listings, currency)
    payload = [c for c in MARKET_CAP_COLUMNS if c not in ("reg_date", "id")]
    return latest_versions(rows, ["reg_date", "id"], VERSION_ORDER, payload) \
        .select(*MARKET_CAP_COLUMNS)
