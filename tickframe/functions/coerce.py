"""Lenient casts and small value mappings used by the loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOLUME = "decimal(28,8)"

# Fear-and-greed class names and their numeric level (exact, case-sensitive).
SENTIMENT_LEVELS = {
    "Extreme fear": -2,
    "Fear": -1,
    "Neutral": 0,
    "Greed": 1,
    "Extreme greed": 2,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_nan(x) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so keep it out."""
    x = _col(x)
    return F.when(~F.isnan(x), x)


def text_to_double(x) -> Column:
    """Number text to DOUBLE; empty, NaN or unparsable text gives NULL."""
    return no_nan(_col(x).try_cast("double"))


def text_to_decimal(x, dtype: str = VOLUME) -> Column:
    """Number text to an exact decimal; empty, NaN or unparsable text gives NULL."""
    return F.trim(_col(x)).try_cast(dtype)


def text_to_whole(x) -> Column:
    """Whole-number text to BIGINT; fractional or unparsable text gives NULL."""
    return _col(x).try_cast("bigint")


def market_symbol(market) -> Column:
    """Base symbol of a `QUOTE-BASE` market id (second dash token), NULL if absent."""
    return F.get(F.split(_col(market), "-"), 1)


def market_id(unit_currency, currency) -> Column:
    """`unit_currency-currency`; NULL when either part is NULL."""
    return F.concat(_col(unit_currency), F.lit("-"), _col(currency))


def sentiment_level(classification) -> Column:
    c = _col(classification)
    expr = None
    for name, level in SENTIMENT_LEVELS.items():
        expr = (F.when(c == name, F.lit(level)) if expr is None
                else expr.when(c == name, F.lit(level)))
    return expr.cast("int")


def side_to_type(side) -> Column:
    s = _col(side)
    return F.when(s == "bid", "buy").when(s == "ask", "sell")
