"""Stored tables: idempotent loads, slice replacement, and streams equal to batch."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickframe.session import run_dir
from tickframe.sources.candles import candles_from_store, load_candles, merge_candle_batch
from tickframe.sources.landed import read_feed
from tickframe.sources.store import replace_slices


def _fresh(spark) -> str:
    return run_dir(spark, "test")


def _sorted(df):
    return sorted(df.collect(), key=lambda r: (r.market, r.reg_date))


def test_batches_in_any_order_and_reload_equal_one_load(spark):
    feed = read_feed(spark, data_dir("odd"), "candle_feed")
    whole = _sorted(load_candles(feed))
    parts = feed.withColumn("_p", F.pmod(F.xxhash64("market", "fetched_at", "trade_price"), F.lit(3)))
    path = os.path.join(_fresh(spark), "candles")
    for p in (2, 0, 1, 0):  # out of order, and one batch twice
        merge_candle_batch(spark, path, parts.where(F.col("_p") == p).drop("_p"))
    assert _sorted(candles_from_store(spark, path)) == whole


def test_replace_slices_golden_and_empty_predicate(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    path = os.path.join(_fresh(spark), "t")
    base = spark.createDataFrame([(d1, "a"), (d1, "b"), (d2, "a")], "reg_date date, market string")
    base.write.partitionBy("reg_date").parquet(path)
    new = spark.createDataFrame([(d1, "c")], "reg_date date, market string")
    for _ in range(2):
        replace_slices(spark, path, new, new.select("reg_date"), ["reg_date"])
    got = sorted((r.reg_date, r.market) for r in spark.read.parquet(path).collect())
    assert got == [(d1, "c"), (d2, "a")]
    try:
        replace_slices(spark, path, new, new.select(), ["reg_date"])
        raise AssertionError("empty predicate accepted")
    except ValueError:
        pass


def test_replace_by_market_empties_a_partition(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    path = os.path.join(_fresh(spark), "t")
    base = spark.createDataFrame([(d1, "a"), (d2, "a"), (d2, "b")], "reg_date date, market string")
    base.write.partitionBy("reg_date").parquet(path)
    new = spark.createDataFrame([(d2, "a")], "reg_date date, market string")
    replace_slices(spark, path, new, new.select("market"), ["reg_date"])
    got = sorted((r.reg_date, r.market) for r in spark.read.parquet(path).collect())
    assert got == [(d2, "a"), (d2, "b")]


def test_append_new_adds_only_unseen_keys(spark):
    from tickframe.sources.store import append_new
    path = os.path.join(_fresh(spark), "keyed")
    first = spark.createDataFrame([(f"k{i}", i) for i in range(0, 60)], "key string, v int")
    later = spark.createDataFrame([(f"k{i}", 1000 + i) for i in range(40, 100)], "key string, v int")
    append_new(spark, path, first, "key", buckets=8)
    append_new(spark, path, later, "key", buckets=8)
    append_new(spark, path, later, "key", buckets=8)
    stored = {r.key: r.v for r in spark.read.parquet(path).collect()}
    # the first write of a key wins; later copies of it are skipped
    assert stored == {**{f"k{i}": i for i in range(0, 60)},
                      **{f"k{i}": 1000 + i for i in range(60, 100)}}
    buckets = {r.bucket for r in spark.read.parquet(path).select("bucket").distinct().collect()}
    assert buckets <= set(range(8)) and len(buckets) > 1


def test_in_partitions_prunes_the_scan(spark):
    from tickframe.sources.store import in_partitions, overwrite_partitions
    path = os.path.join(_fresh(spark), "parts")
    d0 = dt.date(2024, 1, 1)
    rows = [(d0 + dt.timedelta(days=i % 10), i % 3, i) for i in range(60)]
    overwrite_partitions(spark.createDataFrame(rows, "reg_date date, b int, v int"), path,
                         ["reg_date", "b"])
    table = spark.read.parquet(path)
    batch = spark.createDataFrame([(d0, 0, -1), (d0 + dt.timedelta(days=3), 0, -2)],
                                  "reg_date date, b int, v int")
    one = in_partitions(table, batch, ["reg_date"])
    assert sorted({r.reg_date for r in one.collect()}) == [d0, d0 + dt.timedelta(days=3)]
    plan = one._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "reg_date" in filters and " IN (" in filters, filters
    two = in_partitions(table, batch, ["reg_date", "b"])
    assert {(r.reg_date, r.b) for r in two.collect()} == {(d0, 0), (d0 + dt.timedelta(days=3), 0)}
    assert in_partitions(table, batch.where("v > 0"), ["reg_date"]).count() == 0
