"""Which features a fitted model relies on, by exchanging their values between rows."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.model import FEATURES, SEED
from tickframe.sources.store import stage


def shuffled_positions(rows: DataFrame, key: list[str], seed: int = SEED, blocks: int = 256) -> DataFrame:
    """``rows`` with ``position``: 0 to n - 1 in a random order that reruns repeat.

    Rows are ordered within hash blocks, and the blocks' sizes shift each block's
    positions, so no task sorts all rows.
    """
    keyed = rows.withColumn("_hash", F.xxhash64(*key, F.lit(seed))).withColumn("_block", F.pmod("_hash", F.lit(blocks)))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("_block").agg(F.count("*").alias("_n")).select(
        "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))  # a row per block
    inside = F.row_number().over(Window.partitionBy("_block").orderBy("_hash", *key))
    return keyed.withColumn("_at", inside).join(F.broadcast(starts), "_block").withColumn(
        "position", F.col("_start") + F.col("_at") - 1).drop("_hash", "_block", "_at", "_start")


def permutation_importance(model: PipelineModel, rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Rise of the mean squared error when one feature's values are exchanged among all ``rows``.

    Every row takes the feature from the row a random distance further on in a random
    order.  Errors are compared row by row, so a feature that is constant has exactly 0.
    """
    own = F.array(*[F.col(c).cast("double") for c in FEATURES])
    scored = model.transform(rows.select("reg_date", "market", "y", *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    scored = stage(shuffled_positions(scored.select("reg_date", "market", "y", own.alias("own"), F.pow(F.col("pred") - F.col("y"), F.lit(2)).alias("error")),
                                      ["reg_date", "market"], seed))
    n, base = scored.agg(F.count("*"), F.avg("error")).first()
    draw = random.Random(seed)
    distances = F.array(*[F.lit(draw.randrange(1, n) if n > 1 else 0) for _ in FEATURES])
    takers = scored.select("y", "own", "error", "position", F.posexplode(distances).alias("feature", "distance")).withColumn(
        "donor", (F.col("position") + F.col("distance")) % n)
    mixed = takers.join(scored.select(F.col("position").alias("donor"), F.col("own").alias("other")), "donor").select(
        "feature", "y", "error", *[F.when(F.col("feature") == i, F.col("other")[i]).otherwise(F.col("own")[i]).alias(c)
                                   for i, c in enumerate(FEATURES)])
    rises = model.transform(mixed).groupBy("feature").agg(
        F.avg(F.pow(F.col("pred") - F.col("y"), F.lit(2)) - F.col("error")).alias("importance"))
    named = rises.select(F.array(*[F.lit(c) for c in FEATURES])[F.col("feature")].alias("feature"), "importance",
                         F.lit(base).alias("base_error"))
    return named.withColumn("position", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))  # a row per feature
