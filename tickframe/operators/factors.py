"""How well factors rank a date's markets by the return that follows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.rolling import safe_div

DAY = ["factor", "reg_date"]


def shared_rank(value: str, keys: list[str]) -> Column:
    """Rank of ``value`` within ``keys``; equal values share the mean of their ranks."""
    ties = F.count(F.lit(1)).over(Window.partitionBy(*keys, value))
    return F.rank().over(Window.partitionBy(*keys).orderBy(value)) + (ties - 1) / 2


def daily_rank_ic(panel: DataFrame, factors: list[str], target: str = "y") -> DataFrame:
    """Rank correlation of each factor with ``target`` per date, over the markets that have both.

    A date with fewer than two such markets, or with one value only on either side, has
    no row.  A window holds one factor's cross-section of one date.
    """
    long = panel.select("reg_date", F.col(target).alias("target"), *factors).unpivot(
        ["reg_date", "target"], factors, "factor", "value").where("value is not null and target is not null")
    ranked = long.withColumn("x", shared_rank("value", DAY)).withColumn("z", shared_rank("target", DAY))
    correlation = safe_div(F.covar_pop("x", "z"), F.stddev_pop("x") * F.stddev_pop("z"))  # NULL where one side is constant
    return ranked.groupBy(*DAY).agg(correlation.alias("ic")).where("ic is not null") \
        .withColumn("ic", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "ic")))  # rounding can pass the ends


def rank_ic_summary(daily: DataFrame, factors: list[str]) -> DataFrame:
    """Mean, deviation and their ratio over dates; every factor has a row."""
    names = daily.sparkSession.createDataFrame([(name,) for name in factors], "factor string")
    found = daily.groupBy("factor").agg(F.count("ic").alias("n"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("sd_ic"))
    return names.join(found, "factor", "left").select("factor", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_dates"),
                                                      "mean_ic", "sd_ic", safe_div(F.col("mean_ic"), F.col("sd_ic")).alias("ic_ratio"))
