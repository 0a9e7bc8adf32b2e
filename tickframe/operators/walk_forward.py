"""Model rows as they were known on many past dates at once.

Each date T has its own universe, training span and regime fit, but indicators look
back only, so they are computed once for all dates.  What differs per date (the regime,
the label and whether it was known by T) is computed on narrow rows keyed by date and
market, and the features join at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.coerce import sentiment_level
from tickframe.functions.rolling import safe_div
from tickframe.operators import indicators as ind
from tickframe.operators.model import FEATURES
from tickframe.operators.regime import regime_probabilities, threshold_regime
from tickframe.operators.universe import above_floor, outliers_per_date
from tickframe.sources.store import stage

SERIES = ["as_of", "market"]
#: Rows that the longest indicator frame needs.
WARM_UP = max(ind.SMA_SIZES)


def known_rows(panel: DataFrame, listings: DataFrame, train_size: int = 730, horizon: int = 7) -> DataFrame:
    """The rows each date's feature table holds, with their label and the date it became known.

    ``panel`` is the indicator panel over all spans with the gross return ``ret``;
    ``listings`` has the tradable symbols of each date ``as_of``.  A span starts
    ``train_size + 1`` days before its date, so its first rows have no complete
    indicators.  The regime of a date is fitted on rows up to that date.  Rows after
    it serve only as ends of labels.
    """
    complete = F.lit(True)
    for column in ind.PANEL_COLUMNS:
        complete = complete & F.col(column).isNotNull()
    narrow = panel.select("market", "symbol", "reg_date", "close", "ret", complete.alias("complete"))
    spans = narrow.join(listings.select("as_of", "symbol").distinct(), "symbol").where(
        F.col("reg_date").between(F.date_sub("as_of", train_size + 1), F.date_add("as_of", horizon)))
    series = Window.partitionBy(*SERIES)
    past = F.col("reg_date") <= F.col("as_of")
    spans = spans.withColumns({"pos": F.row_number().over(series.orderBy("reg_date")),
                               "n_candles": F.count_if(past).over(series)})
    spans = stage(spans.where(F.col("complete") & (F.col("pos") >= WARM_UP)).drop("complete", "pos"))

    returns = ind.zscore_within(spans.where(past), "ret", "z", key=SERIES)
    regimes = threshold_regime(regime_probabilities(returns, keys=SERIES), "regime_prob", key=SERIES)
    fitted = spans.join(regimes.select(*SERIES, "reg_date", "regime"), [*SERIES, "reg_date"], "left") \
        .withColumn("fitted", F.count("regime").over(series) > 0) \
        .where(F.col("fitted") & (F.col("regime").isNotNull() | ~past))
    ahead = series.orderBy("reg_date")
    close = F.lead("close", horizon).over(ahead)
    return fitted.withColumns({
        "y": safe_div(close - F.col("close"), F.col("close")) * F.lit(100.0),
        "label_date": F.lead("reg_date", horizon).over(ahead),
    }).where(past).select(*SERIES, "reg_date", "regime", "y", "label_date")


def dated_feature_tables(candles: DataFrame, caps: DataFrame, sentiment: DataFrame, train_size: int = 730,
                         horizon: int = 7) -> DataFrame:
    """Feature rows of every date ``as_of`` that ``caps`` has a snapshot of.

    ``y`` is the label as known today; ``is_training`` marks rows before the date whose
    label was known by then and whose symbol is no cap outlier of that date.
    """
    listed = above_floor(caps)
    listings = listed.select(F.col("reg_date").alias("as_of"), "symbol")
    outliers = outliers_per_date(listed).select(F.col("reg_date").alias("as_of"), "symbol").distinct() \
        .withColumn("is_outlier", F.lit(True))
    panel = stage(ind.gross_return(ind.indicator_panel(candles.join(listings.select("symbol"), "symbol", "left_semi"))))
    rows = known_rows(panel, listings, train_size, horizon)
    moods = sentiment.select("reg_date", F.col("value").alias("fear_greed_value"),
                             sentiment_level("value_classification").alias("fear_greed_level"))
    known = (F.col("reg_date") < F.col("as_of")) & (F.col("label_date") <= F.col("as_of")) & F.col("y").isNotNull()
    return (rows.join(panel.select("market", "symbol", "reg_date", *ind.PANEL_COLUMNS), ["market", "reg_date"])
            .join(F.broadcast(moods), "reg_date").dropna(subset=FEATURES)  # one mood per calendar date
            .join(outliers, ["as_of", "symbol"], "left")
            .withColumn("is_training", known & F.col("is_outlier").isNull())
            .select("as_of", "reg_date", "market", "symbol", *FEATURES, "y", "is_training"))
