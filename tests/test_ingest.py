"""Batches loaded into lasting tables end in the same tables as one full load."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickframe.plans import ingest
from tickframe.plans.inputs import Inputs
from tickframe.plans.market_data import daily_candle_load
from tickframe.sources import quotes as qt
from tickframe.sources.candles import latest_versions
from tickframe.sources.store import merge_versions

MONTHS = [dt.date(2024, m, 1) for m in (1, 2, 3)]


def stored(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}")


def test_batches_end_in_the_tables_of_a_full_load(spark, tmp_path):
    root, folder = data_dir("odd"), str(tmp_path / "tables")
    inp = Inputs(spark, root)
    log = ingest.incremental_ingest(spark, root, folder, MONTHS[:2]).collect()
    log += ingest.incremental_ingest(spark, root, folder, MONTHS[2:]).collect()
    alerts = qt.premium_alerts(qt.snapshot_premium(inp.feed("pair_quote_feed").where("fetched_at >= '2023-12-31 15:00' and fetched_at < '2024-03-31 15:00'")))
    for name, load in ingest.LOADS.items():
        rows = [r for r in sorted(log) if r.table_name == name]
        landed = load.versions(inp.feed(load.feed).where(
            (F.col("fetched_at") >= "2023-12-31 15:00") & (F.col("fetched_at") < "2024-03-31 15:00")))
        full = latest_versions(landed, load.keys, load.order, [c for c in load.columns if c not in load.keys]).select(*load.columns)
        table = stored(spark, folder, name).select(*load.columns)
        assert table.exceptAll(full).isEmpty() and full.exceptAll(table).isEmpty() and not table.isEmpty()
        assert [r.n_stored for r in rows] == [sum(x.n_new for x in rows[:k + 1]) for k in range(len(rows))]
        assert rows[-1].n_stored == table.count()
    assert stored(spark, folder, "premium_alerts").count() == alerts.count()
    assert stored(spark, folder, "ingest_log").count() == len(log)

    before = {name: sorted(stored(spark, folder, name).select("update_dt", *load.keys).collect()) for name, load in ingest.LOADS.items()}
    again = ingest.incremental_ingest(spark, root, folder, MONTHS[:1]).collect()  # an old batch once more
    assert {(r.n_new, r.n_changed) for r in again} == {(0, 0)}
    for name, load in ingest.LOADS.items():
        assert sorted(stored(spark, folder, name).select("update_dt", *load.keys).collect()) == before[name]


def test_a_daily_load_writes_only_its_month_of_a_lasting_table(spark, tmp_path):
    root, table = data_dir("odd"), str(tmp_path / "candles")
    first = daily_candle_load(spark, root, "2024-06-15", table).count()
    files = {f: f.stat().st_mtime_ns for f in Path(table).rglob("*.parquet")}
    stored = {(r.market, r.reg_date): r.close for r in spark.read.parquet(table).collect()}
    rows = daily_candle_load(spark, root, "2024-06-15", table)
    months = {f"reg_month={r.reg_date:%Y-%m}-01" for r in rows.collect()}
    assert rows.count() == first > 0
    assert {(r.market, r.reg_date): r.close for r in spark.read.parquet(table).collect()} == stored
    assert {f for f in files if f.exists()} == {f for f in files if f.parent.name not in months}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_the_newest_version_stays_whatever_the_order(spark, tmp_path, order):
    day, path = dt.date(2024, 1, 1), str(tmp_path / "t")
    batches = [[("a", day, 1, 1.0), ("b", day, 1, None)], [("a", day, 2, 5.0), ("b", day, 2, None)], [("a", day, 3, 5.0)]]
    counts = []
    for i in order:
        rows = spark.createDataFrame(batches[i], "market string, reg_date date, v int, close double")
        counts.append(merge_versions(spark, path, rows, ["market", "reg_date"], ["v"], ["market", "reg_date", "close"]))
    assert {(r.market, r.v, r.close) for r in spark.read.parquet(path).collect()} == {("a", 3, 5.0), ("b", 2, None)}
    assert counts == ([(2, 0), (0, 1), (0, 0)] if order[0] == 0 else [(1, 0), (1, 0), (0, 0)])


def test_a_batch_reads_only_its_own_rows(spark):
    inp = Inputs(spark, data_dir("odd"))
    landed = ingest.landed_batches(inp, "candle_feed", MONTHS)
    files = [{r[0] for r in landed.where(F.col("batch_month") == F.lit(m)).select(F.input_file_name()).distinct().collect()} for m in MONTHS]
    assert all(files) and len(set().union(*files)) == sum(map(len, files))
    rows = inp.feed("candle_feed").where("fetched_at >= '2023-12-31 15:00' and fetched_at < '2024-03-31 15:00'")
    assert landed.drop("batch_month").exceptAll(rows).isEmpty() and landed.count() == rows.count()


def test_late_rows_leave_small_months_in_one_file(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "market string, reg_date date, v int, close double"
    days = [dt.date(2024, m, d) for m in (1, 2, 3) for d in range(1, 29)]

    def merge(rows):
        return merge_versions(spark, path, spark.createDataFrame(rows, schema), ["market", "reg_date"], ["v"], ["market", "reg_date", "close"])

    assert merge([(m, day, 1, 1.0) for day in days for m in ("a", "b", None)]) == (252, 0)
    march = set(Path(path).glob("reg_month=2024-03-01/*.parquet"))
    assert merge([(None, days[0], 2, 2.0), ("a", days[30], 2, None), ("c", days[30], 1, 1.0), ("b", days[-1], 0, 5.0)]) == (1, 2)
    assert [len(list(month.glob("*.parquet"))) for month in Path(path).glob("reg_month=*")] == [1, 1, 1]
    assert set(Path(path).glob("reg_month=2024-03-01/*.parquet")) == march
    assert spark.read.parquet(path).count() == 253


def test_a_merge_counts_its_rows_while_writing_them(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "market string, reg_date date, v int, close double"
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

    def merge(rows):
        with monkeypatch.context() as patch:  # no pass over the rows only to count them or list their months
            patch.setattr(type(spark.range(0)), "collect", lambda _: pytest.fail("rows were read again"))
            return merge_versions(spark, path, spark.createDataFrame(rows, schema), ["market", "reg_date"], ["v"], ["market", "reg_date", "close"])

    assert merge([]) == (0, 0) and not Path(path).exists()
    assert merge([("a", jan, 1, 1.0), ("a", jan, 2, 2.0), (None, None, 1, None)]) == (2, 0)
    assert merge([]) == (0, 0)
    assert merge([("a", jan, 3, 3.0), (None, None, 2, None), ("b", feb, 1, 1.0)]) == (1, 1)
    assert {(r.market, r.reg_date, r.v, r.close) for r in spark.read.parquet(path).collect()} == {
        ("a", jan, 3, 3.0), (None, None, 2, None), ("b", feb, 1, 1.0)}
