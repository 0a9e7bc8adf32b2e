"""Reference SQL for the indicator jobs (DuckDB dialect)."""

from tickframe.operators.indicators import PANEL_COLUMNS
from tickframe.plans.feeds_sql import CANDLES_CTE, rolling

_SIZES = (3, 5, 10, 20, 50, 100, 200)

_GAINS = f"""WITH {CANDLES_CTE},
d AS (SELECT *, "close" - lag("close") OVER (PARTITION BY market ORDER BY reg_date) AS chg
      FROM candles),
g AS (SELECT *, CASE WHEN chg > 0 THEN chg ELSE 0 END AS gain,
             CASE WHEN -chg > 0 THEN -chg ELSE 0 END AS loss FROM d),
r AS (SELECT *, 100 * {rolling('avg', 'gain', 14)}
             / nullif({rolling('avg', 'gain', 14)} + {rolling('avg', 'loss', 14)}, 0) AS "RSI"
      FROM g)"""

RSI_SQL = _GAINS + """
SELECT reg_date, market, gain, loss, "RSI" FROM r"""

STOCHASTICS_SQL = _GAINS + f""",
k AS (SELECT *, 100 * (("close" - {rolling('min', '"close"', 14)})
             / nullif({rolling('max', '"close"', 14)} - {rolling('min', '"close"', 14)}, 0)) AS "stochK",
             100 * (("RSI" - {rolling('min', '"RSI"', 14)})
             / nullif({rolling('max', '"RSI"', 14)} - {rolling('min', '"RSI"', 14)}, 0)) AS "stochRSI",
             (high + low + "close") / 3.0 AS "TP"
      FROM r)
SELECT reg_date, market, "stochK", {rolling('avg', '"stochK"', 3)} AS "stochD", "stochRSI", "TP"
FROM k"""

CCI_SQL = f"""WITH {CANDLES_CTE},
t AS (SELECT *, (high + low + "close") / 3.0 AS "TP" FROM candles),
f AS (SELECT *, {rolling('avg', '"TP"', 20)} AS m,
             list("TP") OVER (PARTITION BY market ORDER BY reg_date
                              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS frame
      FROM t)
SELECT reg_date, market, "TP",
       ("TP" - m) / nullif(0.015 * (list_sum(list_transform(frame, lambda v: abs(v - m))) / 20.0), 0)
       AS "CCI"
FROM f"""

MOVING_AVERAGES_SQL = f"""WITH {CANDLES_CTE}
SELECT reg_date, market,
       {', '.join(f'{rolling("avg", chr(34) + "close" + chr(34), n)} AS "SMA_{n}"' for n in _SIZES)},
       {', '.join(f'{rolling("avg", "volume", n)} AS "volSMA_{n}"' for n in _SIZES)}
FROM candles"""

_MACD = f"""WITH {CANDLES_CTE},
m AS (SELECT *, {rolling('avg', '"close"', 12)} - {rolling('avg', '"close"', 26)} AS "MACD",
             {rolling('avg', 'volume', 12)} - {rolling('avg', '"close"', 26)} AS "volMACD"
      FROM candles)"""

MACD_SQL = _MACD + f"""
SELECT reg_date, market, "MACD", "MACD" - {rolling('avg', '"MACD"', 9)} AS "MACD_diff_signal",
       "volMACD", "volMACD" - {rolling('avg', '"volMACD"', 9)} AS "volMACD_diff_signal"
FROM m"""

CHAIKIN_SQL = f"""WITH {CANDLES_CTE},
f AS (SELECT *, (("close" - low) - (high - "close")) / nullif(high - low, 0) * volume AS flow
      FROM candles)
SELECT reg_date, market, flow, {rolling('avg', 'flow', 3)} - {rolling('avg', 'flow', 10)} AS "Chaikin"
FROM f"""

BOLLINGER_SQL = f"""WITH {CANDLES_CTE},
b AS (SELECT *, {rolling('avg', '"close"', 20)} AS mid, {rolling('stddev_samp', '"close"', 20)} AS sd
      FROM candles)
SELECT reg_date, market, mid AS "Boll_mid", mid + 2 * sd AS "Boll_up", mid - 2 * sd AS "Boll_low",
       (mid + 2 * sd) - (mid - 2 * sd) AS "Boll_width"
FROM b"""

GROSS_RETURN_ZSCORE_SQL = f"""WITH {CANDLES_CTE},
r AS (SELECT *, "close" / nullif(lag("close") OVER (PARTITION BY market ORDER BY reg_date), 0) AS ret
      FROM candles),
s AS (SELECT *, avg(ret) OVER (PARTITION BY market) AS mu,
             stddev_pop(ret) OVER (PARTITION BY market) AS sd FROM r)
SELECT reg_date, market, ret,
       CASE WHEN ret IS NOT NULL THEN CASE WHEN sd = 0 THEN 0.0 ELSE (ret - mu) / sd END END AS z
FROM s"""

FORWARD_RETURN_SQL = f"""WITH {CANDLES_CTE}
SELECT reg_date, market,
       (lead("close", 7) OVER (PARTITION BY market ORDER BY reg_date) - "close")
       / nullif("close", 0) * 100 AS y
FROM candles"""

INDICATOR_PANEL_SQL = f"""WITH st AS ({STOCHASTICS_SQL}),
ma AS ({MOVING_AVERAGES_SQL}),
mc AS ({MACD_SQL}),
ch AS ({CHAIKIN_SQL}),
bo AS ({BOLLINGER_SQL}),
rs AS ({RSI_SQL})
SELECT reg_date, market, rs."RSI", st."stochK", st."stochD", st."stochRSI", st."TP",
       {', '.join(f'ma."SMA_{n}"' for n in _SIZES)}, mc."MACD", mc."MACD_diff_signal",
       {', '.join(f'ma."volSMA_{n}"' for n in _SIZES)}, mc."volMACD", mc."volMACD_diff_signal",
       ch."Chaikin", bo."Boll_mid", bo."Boll_up", bo."Boll_low", bo."Boll_width"
FROM rs JOIN st USING (reg_date, market) JOIN ma USING (reg_date, market)
JOIN mc USING (reg_date, market) JOIN ch USING (reg_date, market) JOIN bo USING (reg_date, market)"""

FACTOR_RANK_IC_SQL = f"""WITH panel AS ({INDICATOR_PANEL_SQL}), ahead AS ({FORWARD_RETURN_SQL}),
pairs AS (SELECT factor, reg_date, value, y FROM (UNPIVOT panel ON COLUMNS(* EXCLUDE (reg_date, market)) INTO NAME factor VALUE value)
          JOIN ahead USING (reg_date, market) WHERE value IS NOT NULL AND y IS NOT NULL AND market NOT LIKE 'BTC%'),
ranked AS (SELECT factor, reg_date,
                  rank() OVER (PARTITION BY factor, reg_date ORDER BY value) + (count(*) OVER (PARTITION BY factor, reg_date, value) - 1) / 2 AS a,
                  rank() OVER (PARTITION BY factor, reg_date ORDER BY y) + (count(*) OVER (PARTITION BY factor, reg_date, y) - 1) / 2 AS b
           FROM pairs),
daily AS (SELECT factor, reg_date, corr(a, b) AS ic FROM ranked GROUP BY ALL HAVING min(a) < max(a) AND min(b) < max(b)),
names AS (SELECT unnest({PANEL_COLUMNS}) AS factor)
SELECT factor, count(ic) AS n_dates, avg(ic) AS mean_ic, stddev_samp(ic) AS sd_ic, avg(ic) / nullif(stddev_samp(ic), 0) AS ic_ratio
FROM names LEFT JOIN daily USING (factor) GROUP BY factor"""

QUANTILE_LONG_SHORT_SQL = f"""WITH s AS (SELECT reg_date, market, "RSI" AS score FROM ({RSI_SQL}) x
                                   WHERE "RSI" IS NOT NULL),
q AS (SELECT reg_date, quantile_cont(score, 0.2) AS q20, quantile_cont(score, 0.8) AS q80
      FROM s GROUP BY reg_date)
SELECT reg_date, market, score, q20, q80, score >= q80 AS is_long, score <= q20 AS is_short
FROM s JOIN q USING (reg_date)"""

_THRESHOLD = f"""WITH k AS ({STOCHASTICS_SQL}),
p AS (SELECT reg_date, market, "stochK" / 100.0 AS p FROM k),
t AS (SELECT *, CASE WHEN p IS NOT NULL THEN CASE WHEN p >= avg(p) OVER (PARTITION BY market)
                     THEN 0 ELSE 1 END END AS regime FROM p)"""

REGIME_THRESHOLD_SQL = _THRESHOLD + """
SELECT reg_date, market, p, regime FROM t"""

REGIME_MODE_FILL_SQL = _THRESHOLD + """,
c AS (SELECT market, regime, count(*) AS n FROM t WHERE regime IS NOT NULL GROUP BY market, regime),
m AS (SELECT market, regime AS mode FROM c
      QUALIFY row_number() OVER (PARTITION BY market ORDER BY n DESC, regime) = 1)
SELECT reg_date, market, regime, coalesce(regime, mode) AS filled
FROM t LEFT JOIN m USING (market)"""


def _rsi_of(rows: str, key: str) -> str:
    gain, loss = (rolling("avg", x, 14, key) for x in ("gain", "loss"))
    return f"""SELECT {key}, reg_date, 100 * ({gain} / nullif({gain} + {loss}, 0)) AS rsi
  FROM (SELECT *, coalesce(greatest(chg, 0), 0) AS gain, coalesce(greatest(-chg, 0), 0) AS loss
        FROM (SELECT *, "close" - lag("close") OVER (PARTITION BY {key} ORDER BY reg_date) AS chg
              FROM {rows}))"""


# Every date's candles are picked anew from the versions that had arrived by then.
PICKS_AS_KNOWN_SQL = f"""WITH {CANDLES_CTE},
dates AS (SELECT CAST(DATE '2024-12-30' - CAST(k AS INTEGER) AS DATE) AS t FROM range(365) r(k)),
arrived AS (
  SELECT t, market, reg_date, "close" FROM dates
  JOIN candle_versions ON reg_date <= t AND timezone('Asia/Seoul', fetched_at) < t + INTERVAL 33 HOUR
  WHERE NOT starts_with(market, 'BTC')
  QUALIFY row_number() OVER (PARTITION BY t, market, reg_date
                             ORDER BY fetched_at DESC, ts DESC NULLS LAST,
                                      "close" DESC NULLS LAST, volume DESC NULLS LAST,
                                      high DESC NULLS LAST, low DESC NULLS LAST,
                                      "open" DESC NULLS LAST, acc_trade_sum DESC NULLS LAST) = 1),
k AS (SELECT reg_date, market, rsi FROM ({_rsi_of("arrived", "t, market")}) WHERE reg_date = t),
f AS (SELECT reg_date, market, rsi FROM ({_rsi_of("candles", "market")})
      WHERE reg_date IN (SELECT t FROM dates) AND NOT starts_with(market, 'BTC')),
r AS (SELECT reg_date, market, k.rsi AS rsi_known, f.rsi AS rsi_final
      FROM k FULL JOIN f USING (reg_date, market) WHERE k.rsi IS NOT NULL OR f.rsi IS NOT NULL),
q AS (SELECT reg_date, quantile_cont(rsi_known, 0.8) AS k8, quantile_cont(rsi_known, 0.2) AS k2,
             quantile_cont(rsi_final, 0.8) AS f8, quantile_cont(rsi_final, 0.2) AS f2
      FROM r GROUP BY reg_date)
SELECT reg_date, market, rsi_known, rsi_final,
       coalesce(rsi_known >= k8, false) AS long_known, coalesce(rsi_final >= f8, false) AS long_final,
       coalesce(rsi_known <= k2, false) AS short_known, coalesce(rsi_final <= f2, false) AS short_final
FROM r JOIN q USING (reg_date)"""
