"""Realised gains: every sell matched to the buy lots it used up, oldest first.

On an account's running bought volume of a market each lot is a range, and so is each
sell: it starts where the sells before it stopped.  Ranges that overlap are matches.  A
busy account and market is never sorted or compared as a whole.  Running sums are taken
within days and across them, days of sells meet the days of lots they reach, and only
the ranges inside such a pair of days are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.coerce import VOLUME, text_to_double
from tickframe.functions.timecols import time_block
from tickframe.operators.ledger import EXACT, GROUP
from tickframe.sources.store import stage


def fill_totals(journal: DataFrame) -> DataFrame:
    """``amount`` and ``filled`` volume of each order's fills, and its ``paid_fee`` (0 when missing).

    Only fills with a positive price and volume count; both totals are NULL without one.
    """
    detail = F.from_json("data", "paid_fee string, trades array<struct<price:string,volume:string>>")
    fills = F.transform(detail["trades"], lambda t: F.struct(t["price"].try_cast("double").alias("p"),
                                                             t["volume"].try_cast("double").alias("v")))
    usable = F.filter(fills, lambda f: f["p"].between(1e-300, 1e300) & f["v"].between(1e-300, 1e300))

    def total(value) -> Column:
        return F.when(F.size(usable) > 0, F.aggregate(usable, F.lit(0.0), lambda acc, f: acc + value(f)))

    return journal.select("uuid", total(lambda f: f["p"] * f["v"]).alias("amount"), total(lambda f: f["v"]).alias("filled"),
                          F.coalesce(text_to_double(detail["paid_fee"]), F.lit(0.0)).alias("paid_fee"))


def fill_prices(journal: DataFrame) -> DataFrame:
    """Volume-weighted price of each order's fills; NULL without a fill that has a positive price and volume."""
    return fill_totals(journal).select("uuid", F.try_divide("amount", "filled").alias("price"))


def volume_ranges(trades: DataFrame, prices: DataFrame, block_hours: int = 24) -> DataFrame:
    """Per account, market and instant: where its buys and its sells lie on the running bought volume.

    Orders of one instant count as one.  Sells beyond the lots open before them match
    nothing: their range is shorter than ``s``.
    """
    volume = F.col("executed_volume").cast(EXACT)
    orders = trades.where(F.col("type").isin("buy", "sell") & (F.col("executed_volume") > 0) & F.col("created_at").isNotNull())
    # Orders without a uuid have no price.  Apart from them, trades and prices of one journal share its scan and shuffle.
    orders = orders.where("uuid IS NOT NULL").join(prices, "uuid", "left") \
        .unionByName(orders.where("uuid IS NULL"), allowMissingColumns=True)
    orders = orders.withColumns({"block": time_block(F.col("created_at"), block_hours), "weight": volume.cast("double")})

    def of(kind: str, value) -> Column:
        return F.when(F.col("type") == kind, value)

    def price(kind: str) -> Column:
        known = F.when(F.col("price").isNotNull(), F.col("weight"))
        return F.try_divide(F.sum(of(kind, known * F.col("price"))), F.sum(of(kind, known)))

    zero = F.lit(0).cast(EXACT)
    rows = orders.repartition(*GROUP, "block").groupBy(*GROUP, "block", "created_at").agg(
        F.coalesce(F.sum(of("buy", volume)), zero).cast(EXACT).alias("b"),
        F.coalesce(F.sum(of("sell", volume)), zero).cast(EXACT).alias("s"),
        price("buy").alias("buy_price"), price("sell").alias("sell_price"))

    within = Window.partitionBy(*GROUP, "block").orderBy("created_at")
    upto, earlier = within.rowsBetween(Window.unboundedPreceding, 0), within.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"bl": F.sum("b").over(upto).cast(EXACT), "sl": F.sum("s").over(upto).cast(EXACT)})
    # How far the sells so far exceed the lots before them: the highest such excess was never matched.
    rows = rows.withColumn("excess", (F.col("sl") - F.col("bl") + F.col("b")).cast(EXACT))
    rows = rows.withColumns({"peak": F.max("excess").over(upto), "peak_before": F.max("excess").over(earlier)})

    before = Window.partitionBy(*GROUP).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*GROUP, "block").agg(F.sum("b").cast(EXACT).alias("bt"), F.sum("s").cast(EXACT).alias("st"),
                                               F.max("excess").alias("top"))
    blocks = blocks.withColumns({"bought": F.coalesce(F.sum("bt").over(before).cast(EXACT), zero),
                                 "sold": F.coalesce(F.sum("st").over(before).cast(EXACT), zero)})
    shift = (F.col("sold") - F.col("bought")).cast(EXACT)
    blocks = blocks.withColumn("lost", F.greatest(zero, F.max((shift + F.col("top")).cast(EXACT)).over(before)))

    rows = rows.join(blocks.select(*GROUP, "block", "bought", "sold", "lost"), [*GROUP, "block"])
    sold = (F.col("sold") + F.col("sl")).cast(EXACT)
    return rows.select(
        *GROUP, "block", "created_at", "b", "s", "buy_price", "sell_price",
        (F.col("bought") + F.col("bl") - F.col("b")).cast(EXACT).alias("lot_from"),
        (F.col("bought") + F.col("bl")).cast(EXACT).alias("lot_to"),
        (sold - F.col("s") - F.greatest("lost", (shift + F.col("peak_before")).cast(EXACT))).cast(EXACT).alias("sell_from"),
        (sold - F.greatest("lost", (shift + F.col("peak")).cast(EXACT))).cast(EXACT).alias("sell_to"))


def matches(ranges: DataFrame) -> DataFrame:
    """One row per piece of volume that a sell took from a lot, with both prices.

    Within a pair of days the ends of all ranges, taken from the top, cut the shared
    volume into pieces, each inside one lot and one sell.
    """
    lots = ranges.where("b > 0").select(*GROUP, F.col("block").alias("lot_block"), F.col("lot_from").alias("from"),
                                        F.col("lot_to").alias("to"), F.struct(F.col("buy_price").alias("price")).alias("lot"))
    sells = ranges.where("sell_to > sell_from").select(
        *GROUP, F.col("block").alias("sell_block"), F.col("sell_from").alias("from"), F.col("sell_to").alias("to"),
        F.struct(F.col("sell_price").alias("price"), "created_at").alias("sell"))

    def days(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(*GROUP, f"{side}_block").agg(F.min("from").alias(f"{side}_from"), F.max("to").alias(f"{side}_to"))

    pairs = days(sells, "sell").join(days(lots, "lot"), GROUP).where("sell_from < lot_to and lot_from < sell_to").select(
        *GROUP, "sell_block", "lot_block", F.greatest("sell_from", "lot_from").alias("low"), F.least("sell_to", "lot_to").alias("high"))
    pairs = stage(pairs)

    def ends(rows: DataFrame, side: str) -> DataFrame:
        return rows.join(pairs, [*GROUP, f"{side}_block"]).where("from < high and low < to").select(
            *GROUP, "sell_block", "lot_block", "low", F.least("to", "high").alias("to"), side)

    met = ends(sells, "sell").unionByName(ends(lots, "lot"), allowMissingColumns=True)
    down = Window.partitionBy(*GROUP, "sell_block", "lot_block").orderBy(F.desc("to"))
    so_far = down.rowsBetween(Window.unboundedPreceding, 0)
    return met.select(*GROUP, F.last("sell", ignorenulls=True).over(so_far).alias("sell"),
                      F.last("lot", ignorenulls=True).over(so_far).alias("lot"),
                      (F.col("to") - F.coalesce(F.lead("to").over(down), "low")).cast(EXACT).alias("volume")) \
        .where("volume > 0").select(*GROUP, "sell.created_at", "volume", F.col("sell.price").alias("sell_price"),
                                    F.col("lot.price").alias("lot_price"))


def realised_gains(trades: DataFrame, prices: DataFrame, block_hours: int = 24) -> DataFrame:
    """Per account, market and year of the sells: volumes sold, unmatched and unpriced, proceeds, cost and gain."""
    ranges = stage(volume_ranges(trades, prices, block_hours))
    key = [*GROUP, "year"]
    sold = ranges.where("s > 0").withColumn("year", F.year("created_at")).groupBy(*key).agg(
        F.sum("s").alias("sold"), F.sum(F.col("s") - (F.col("sell_to") - F.col("sell_from"))).alias("unmatched"))
    priced = F.col("sell_price").isNotNull() & F.col("lot_price").isNotNull()
    size = F.col("volume").cast("double")
    found = matches(ranges).withColumn("year", F.year("created_at")).groupBy(*key).agg(
        F.sum(F.when(~priced, F.col("volume"))).alias("unpriced"),
        F.sum(F.when(priced, size * F.col("sell_price"))).alias("proceeds"),
        F.sum(F.when(priced, size * F.col("lot_price"))).alias("cost"))
    none = F.lit(0.0)
    proceeds, cost = F.coalesce("proceeds", none), F.coalesce("cost", none)
    return sold.join(found, key, "left").select(
        *key, F.col("sold").cast(VOLUME).alias("sold_volume"), F.col("unmatched").cast(VOLUME).alias("unmatched_volume"),
        F.coalesce("unpriced", F.lit(0)).cast(VOLUME).alias("unpriced_volume"), proceeds.alias("proceeds"),
        cost.alias("cost"), F.round(proceeds - cost).cast("bigint").alias("gain"))
