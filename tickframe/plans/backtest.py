"""Past performance jobs: the return model tested week by week, and the strategy traded on its signals."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.coerce import VOLUME, market_symbol
from tickframe.operators import metrics as mt
from tickframe.operators import model as mdl
from tickframe.operators.paper import paper_trades
from tickframe.operators.signals import quantile_long_short
from tickframe.operators.universe import QUOTE_PREFIX
from tickframe.operators.walk_forward import dated_feature_tables
from tickframe.plans.inputs import AS_OF, Inputs
from tickframe.session import run_dir
from tickframe.sources.store import overwrite_partitions, run_stamp, stage

TRAIN_SIZE, HORIZON = 730, 7
SCORES = "reg_date date, market string, symbol string, real double, pred double"
#: Models fitted at the same time; one fit alone leaves most of a cluster idle between its short steps.
FITS_AT_ONCE = 8
ROWS_PER_TASK = 1_000_000


def past_weeks(as_of=AS_OF, weeks: int = 52) -> list[dt.date]:
    """The dates 1 to ``weeks`` weeks before ``as_of``, oldest first."""
    return [dt.date.fromisoformat(str(as_of)) - dt.timedelta(weeks=k) for k in range(weeks, 0, -1)]


def score_dates(spark: SparkSession, tables: DataFrame, folder: str) -> DataFrame:
    """Fit one model for each ``as_of`` of ``tables`` on its training rows and score its markets.

    Feature rows and scores are stored under ``folder``, a part for each date, so a fit
    reads its own rows only.  Dates without training rows or markets have no scores.
    """
    overwrite_partitions(tables, f"{folder}/features", ["as_of"])
    stored = spark.read.schema(tables.schema).parquet(f"{folder}/features")
    sizes = stored.groupBy("as_of").agg(F.count_if("is_training").alias("n_training"),
                                        F.count_if(F.col("reg_date") == F.col("as_of")).alias("n_scored")) \
        .where("n_training > 0 and n_scored > 0").collect()
    dates = sorted((row.as_of, row.n_training) for row in sizes)

    def score(dated: tuple[dt.date, int]) -> None:
        date, n_training = dated
        rows = stored.where(F.col("as_of") == date)
        # The trees depend on the order of their rows, which must not depend on what else is stored.
        training = rows.where("is_training").repartition(n_training // ROWS_PER_TASK + 1, "market") \
            .sortWithinPartitions("market", "reg_date")
        model = mdl.fit(training, date)
        mdl.score(model, rows, date).drop("reg_date").write.mode("overwrite").parquet(f"{folder}/scores/reg_date={date}")

    with ThreadPool(FITS_AT_ONCE) as pool:
        pool.map(score, dates, chunksize=1)
    if not dates:
        return spark.createDataFrame([], SCORES)
    return spark.read.schema(SCORES).parquet(f"{folder}/scores")


def signal_returns(signals: DataFrame) -> DataFrame:
    """Mean known return of the long, the short and all scored markets of each date."""
    return signals.groupBy("reg_date").agg(
        F.avg(F.when(F.col("is_long"), F.col("real"))).alias("real_long"),
        F.avg(F.when(F.col("is_short"), F.col("real"))).alias("real_short"),
        F.avg("real").alias("real_all"), F.count(F.lit(1)).alias("n_scored"))


def walk_forward_scores(spark: SparkSession, root: str, as_of=AS_OF, weeks: int = 52, folder: str | None = None) -> DataFrame:
    """Signals of each past week's date from a model fitted on what was known by that date.

    ``real`` is the return that followed.  The mean returns of long, short and all markets
    per date are stored in ``signal_returns`` under ``folder`` (a fresh one by default).
    """
    folder = folder or run_dir(spark, "walk-forward")
    inp, dates = Inputs(spark, root), past_weeks(as_of, weeks)
    candles = inp.candles(dates[0] - dt.timedelta(days=TRAIN_SIZE + 1), dates[-1] + dt.timedelta(days=HORIZON))
    tables = dated_feature_tables(candles.where(~F.col("market").startswith(QUOTE_PREFIX)),
                                  inp.market_caps().where(F.col("reg_date").isin(dates)), inp.sentiment(),
                                  TRAIN_SIZE, HORIZON)
    signals = quantile_long_short(score_dates(spark, tables, folder)).select(
        "reg_date", "market", "symbol", "real", "pred", "is_long", "is_short")
    signal_returns(signals).withColumn("update_dt", run_stamp()).write.mode("overwrite").parquet(f"{folder}/signal_returns")
    return signals


def run_metrics(trades: DataFrame, closes: DataFrame, periods_per_year: int = 52) -> tuple[DataFrame, DataFrame]:
    """Value per date, and per account the total return, Sharpe ratio, largest drawdown and win rate of a paper run."""
    symbol = F.coalesce(market_symbol("market"), F.lit(mt.CASH))
    daily = trades.where("phase = 'held'").select(
        "account_id", "reg_date", symbol.alias("symbol"), F.coalesce("held_after", "cash_after").alias("balance"))
    values = stage(mt.portfolio_value(daily, closes))
    fills = trades.where("phase != 'held'").select(
        "account_id", "market", F.concat_ws("/", "account_id", "reg_date", "phase", "market").alias("uuid"),
        F.when(F.col("phase") == "buy", "buy").otherwise("sell").alias("type"), F.col("volume").alias("executed_volume"),
        F.col("reg_date").cast("timestamp_ntz").alias("created_at"), F.col("price").alias("exec_price"))
    first, last = (by("value", "reg_date") for by in (F.min_by, F.max_by))
    summary = values.groupBy("account_id").agg((last / first - 1).alias("total_return"))
    for part in (mt.sharpe_ratio(values, periods_per_year).select("account_id", "sharpe"),
                 mt.max_drawdown(values).select("account_id", "max_drawdown"),
                 mt.win_rate(fills.drop("exec_price"), fills.select("uuid", "exec_price")).select("account_id", "win_rate")):
        summary = summary.join(part, "account_id", "left")
    return values, summary


def strategy_backtest(spark: SparkSession, root: str, as_of=AS_OF, weeks: int = 52, cash: float = 10_000_000,
                      folder: str | None = None) -> DataFrame:
    """Every fill of a paper account that traded the model's signals week by week.

    The account's value per date and the run's return, Sharpe ratio, drawdown and win rate
    are stored in ``account_values`` and ``run_metrics`` under ``folder`` (a fresh one by default).
    """
    folder = folder or run_dir(spark, "backtest")
    dates = past_weeks(as_of, weeks)
    signals = walk_forward_scores(spark, root, as_of, weeks, folder)
    closes = stage(Inputs(spark, root).candles(dates[0], dates[-1]).where(F.col("reg_date").isin(dates))
                   .select("market", "reg_date", "close"))
    trades = stage(paper_trades(signals, closes, {1: cash}))
    for name, table in zip(("account_values", "run_metrics"), run_metrics(trades, closes)):
        table.withColumn("update_dt", run_stamp()).write.mode("overwrite").parquet(f"{folder}/{name}")
    return trades.where("phase != 'held'").select(
        "reg_date", "phase", "market", F.col("volume").cast(VOLUME).alias("volume"), "price", "cash_after", "held_after")
