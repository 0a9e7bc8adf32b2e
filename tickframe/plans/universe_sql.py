"""Reference SQL for the universe jobs at D = 2024-12-30 (DuckDB dialect)."""

from tickframe.plans.feeds_sql import CANDLES_CTE, MARKET_CAPS_CTE, rolling

_ELIGIBLE = """eligible AS (
  SELECT * FROM market_caps
  WHERE reg_date = DATE '2024-12-30' AND market_cap > 1000000
    AND NOT coalesce(list_bool_or(list_transform(tags, lambda t: contains(t, 'stablecoin'))),
                     false))"""

_UNIVERSE = f"""WITH {CANDLES_CTE}, {MARKET_CAPS_CTE}, {_ELIGIBLE},
universe AS (
  SELECT * FROM candles
  WHERE reg_date BETWEEN DATE '2024-12-30' - 731 AND DATE '2024-12-30' + 7
    AND NOT coalesce(starts_with(market, 'BTC'), false)
    AND symbol IN (SELECT symbol FROM eligible))"""

CANDLE_SCAN_SQL = f"""WITH {CANDLES_CTE}
SELECT reg_date, market, symbol, "open", high, low, "close", volume FROM candles
WHERE reg_date BETWEEN DATE '2024-12-30' - 731 AND DATE '2024-12-30' + 7
  AND NOT coalesce(starts_with(market, 'BTC'), false)"""

MARKET_CAP_SCAN_SQL = f"""WITH {MARKET_CAPS_CTE}, {_ELIGIBLE}
SELECT reg_date, id, symbol, market_cap, tags FROM eligible"""

TRADABLE_UNIVERSE_SQL = _UNIVERSE + """
SELECT reg_date, market, symbol, "open", high, low, "close", volume FROM universe"""

_FIFTHS = _UNIVERSE + f""",
d AS (SELECT *, "close" - lag("close") OVER (PARTITION BY market ORDER BY reg_date) AS chg
      FROM universe),
g AS (SELECT *, CASE WHEN chg > 0 THEN chg ELSE 0 END AS gain,
             CASE WHEN -chg > 0 THEN -chg ELSE 0 END AS loss FROM d),
r AS (SELECT *, 100 * {rolling('avg', 'gain', 14)}
             / nullif({rolling('avg', 'gain', 14)} + {rolling('avg', 'loss', 14)}, 0) AS "RSI"
      FROM g),
s AS (SELECT * FROM r WHERE reg_date = DATE '2024-12-30' AND "RSI" IS NOT NULL),
q AS (SELECT quantile_cont("RSI", 0.2) AS q20, quantile_cont("RSI", 0.8) AS q80 FROM s),
fifths AS (SELECT reg_date, market, symbol, "RSI", "RSI" >= q80 AS is_long, "RSI" <= q20 AS is_short
           FROM s CROSS JOIN q)"""

RSI_UNIVERSE_QUINTILES_SQL = _FIFTHS + """
SELECT * FROM fifths"""

SIGNAL_SUMMARY_SQL = _FIFTHS + """
SELECT count(*) AS n_scored, count(*) FILTER (WHERE is_long) AS n_long,
       count(*) FILTER (WHERE is_short) AS n_short
FROM fifths"""

_OUTLIERS = f"""{_ELIGIBLE.replace('eligible AS', 'elig AS')},
bounds AS (SELECT quantile_cont(market_cap, 0.005) AS q_low, quantile_cont(market_cap, 0.995) AS q_high
           FROM elig WHERE market_cap IS NOT NULL),
outliers AS (SELECT id, symbol, market_cap,
                    CASE WHEN market_cap < q_low THEN 'low' WHEN market_cap > q_high THEN 'high' END
                    AS side
             FROM elig CROSS JOIN bounds
             WHERE market_cap < q_low OR market_cap > q_high)"""

CAP_OUTLIERS_SQL = f"""WITH {MARKET_CAPS_CTE}, {_OUTLIERS}
SELECT * FROM outliers"""

OUTLIER_ANTI_JOIN_SQL = _UNIVERSE + f""", {_OUTLIERS}
SELECT reg_date, market, symbol, "close" FROM universe u
WHERE reg_date >= DATE '2024-12-30'
   OR NOT EXISTS (SELECT 1 FROM outliers o WHERE o.symbol = u.symbol)"""

TOP_BY_CAP_SQL = f"""WITH {MARKET_CAPS_CTE}
SELECT reg_date, id, symbol, market_cap,
       CAST(row_number() OVER (PARTITION BY reg_date ORDER BY market_cap DESC, id) AS INTEGER) AS rank
FROM market_caps WHERE market_cap IS NOT NULL
QUALIFY rank <= 5000"""
