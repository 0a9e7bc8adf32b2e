"""FIFO lot ledger over the order journal, without a per-row loop.

Sells consume open buy lots created strictly earlier, oldest first; sell
volume beyond every open earlier lot is forgotten.  Per (account, market),
with b and s the buy and sell volume at each instant and B, S their running
sums, the volume forgotten is ``max(0, max_t(S_t - (B_t - b_t)))``, the
volume consumed is ``S_total - forgotten``, and a lot keeps
``min(b, B - consumed)`` when ``B > consumed``.

Running sums are computed in two levels so a single busy (account, market)
never lands in one task: sums within time blocks (one window partition per
block), then prefix offsets across the small per-block table, joined back.
Arithmetic is exact decimal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.coerce import VOLUME
from tickframe.functions.timecols import time_block

GROUP = ["account_id", "market"]
# Running sums stay at 8 decimals: summing widens a decimal to 38 digits, and a
# difference of two 38-digit decimals would lose scale, so sums are pinned here.
EXACT = "decimal(32,8)"


def ledger_instants(trades: DataFrame, block_hours: int = 24) -> DataFrame:
    """Buy and sell volume per (account, market, instant), tagged with its time block."""
    valid = trades.where(F.col("type").isin("buy", "sell")
                         & F.col("executed_volume").isNotNull()
                         & F.col("created_at").isNotNull())
    vol = F.col("executed_volume").cast(EXACT)
    zero = F.lit(0).cast(EXACT)
    return (valid.withColumn("block", time_block(F.col("created_at"), block_hours))
            .repartition(*GROUP, "block")
            .groupBy(*GROUP, "block", "created_at")
            .agg(F.sum(F.when(F.col("type") == "buy", vol).otherwise(zero)).cast(EXACT).alias("b"),
                 F.sum(F.when(F.col("type") == "sell", vol).otherwise(zero)).cast(EXACT).alias("s")))


def fifo_open_lots(trades: DataFrame, block_hours: int = 24) -> DataFrame:
    """Open lots (account_id, market, created_at, remaining) after FIFO consumption."""
    inst = ledger_instants(trades, block_hours)
    wb = Window.partitionBy(*GROUP, "block").orderBy("created_at") \
        .rowsBetween(Window.unboundedPreceding, 0)
    inst = inst.withColumns({"bl": F.sum("b").over(wb).cast(EXACT),
                             "sl": F.sum("s").over(wb).cast(EXACT)})
    blocks = inst.groupBy(*GROUP, "block").agg(
        F.sum("b").cast(EXACT).alias("bt"), F.sum("s").cast(EXACT).alias("st"),
        F.max(F.col("sl") - F.col("bl") + F.col("b")).cast(EXACT).alias("peak"))
    before = Window.partitionBy(*GROUP).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*GROUP)
    zero = F.lit(0).cast(EXACT)
    blocks = blocks.withColumns({
        "off_b": F.coalesce(F.sum("bt").over(before).cast(EXACT), zero),
        "off_s": F.coalesce(F.sum("st").over(before).cast(EXACT), zero),
    })
    blocks = blocks.withColumns({
        "forgotten": F.greatest(zero, F.max(F.col("off_s") - F.col("off_b") + F.col("peak"))
                                .over(whole).cast(EXACT)),
        "sells": F.sum("st").over(whole).cast(EXACT),
    }).select(*GROUP, "block", "off_b", (F.col("sells") - F.col("forgotten")).alias("consumed"))
    lots = inst.where(F.col("b") > 0).join(blocks, [*GROUP, "block"])
    cum = (F.col("off_b") + F.col("bl")).cast(EXACT)
    remaining = F.least(F.col("b"), cum - F.col("consumed"))
    return lots.where(cum > F.col("consumed")).select(
        *GROUP, "created_at", remaining.cast(VOLUME).alias("remaining"))


def buy_lots(trades: DataFrame) -> DataFrame:
    """Bought volume and trade count per (account, market, creation instant)."""
    buys = trades.where((F.col("type") == "buy") & F.col("executed_volume").isNotNull()
                        & F.col("created_at").isNotNull())
    return buys.groupBy(*GROUP, "created_at").agg(
        F.sum("executed_volume").cast(VOLUME).alias("volume"),
        F.count_distinct("uuid").alias("n_trades"))


def local_midnight(day) -> F.Column:
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return F.lit(d).cast("timestamp_ntz")


def expired_volume(lots: DataFrame, as_of, expire_range: int = 40) -> DataFrame:
    """Open volume bought strictly before local midnight of D - expire_range days."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    cutoff = local_midnight(d - dt.timedelta(days=expire_range))
    return lots.where(F.col("created_at") < cutoff).groupBy(*GROUP).agg(
        F.sum("remaining").cast(VOLUME).alias("expired_volume"),
        F.count(F.lit(1)).alias("n_lots"))


def open_lot_ages(lots: DataFrame, as_of, old_days: int = 40) -> DataFrame:
    """Per (account, market): open volume, oldest and newest lot, volume older than ``old_days``."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    held = lots.where(F.col("created_at") < local_midnight(d + dt.timedelta(days=1)))
    age = F.datediff(F.lit(d), F.to_date("created_at"))
    zero = F.lit(0).cast(VOLUME)
    return held.groupBy(*GROUP).agg(
        F.sum("remaining").cast(VOLUME).alias("open_volume"),
        F.min("created_at").alias("oldest_lot"),
        F.max("created_at").alias("newest_lot"),
        F.coalesce(F.sum(F.when(age > old_days, F.col("remaining"))), zero).cast(VOLUME)
        .alias("volume_over_40"),
        F.count(F.lit(1)).alias("n_lots"))
