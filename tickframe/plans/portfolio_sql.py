"""Reference SQL for the ledger, order-plan and metric jobs (DuckDB dialect).

D = 2024-12-30; the 40-day expiry cutoff is local midnight of 2024-11-20.
"""

from tickframe.plans.feeds_sql import ACCOUNTS_CTE, CANDLES_CTE, LOTS_CTE, TRADES_CTE
from tickframe.plans.universe_sql import _FIFTHS

FIFO_OPEN_LOTS_SQL = f"""WITH {TRADES_CTE}, {LOTS_CTE}
SELECT * FROM lots"""

BUY_LOTS_SQL = f"""WITH {TRADES_CTE}
SELECT account_id, market, created_at, CAST(sum(executed_volume) AS DECIMAL(28,8)) AS volume,
       count(DISTINCT uuid) AS n_trades
FROM trades
WHERE type = 'buy' AND executed_volume IS NOT NULL AND created_at IS NOT NULL
GROUP BY account_id, market, created_at"""

_EXPIRED = """expired AS (
  SELECT account_id, market, CAST(sum(remaining) AS DECIMAL(28,8)) AS expired_volume,
         count(*) AS n_lots
  FROM lots WHERE created_at < TIMESTAMP '2024-11-20 00:00:00'
  GROUP BY account_id, market)"""

EXPIRED_VOLUME_SQL = f"""WITH {TRADES_CTE}, {LOTS_CTE}, {_EXPIRED}
SELECT * FROM expired"""

OPEN_LOT_AGES_SQL = f"""WITH {TRADES_CTE}, {LOTS_CTE}
SELECT account_id, market, CAST(sum(remaining) AS DECIMAL(28,8)) AS open_volume,
       min(created_at) AS oldest_lot, max(created_at) AS newest_lot,
       CAST(coalesce(sum(remaining) FILTER (WHERE DATE '2024-12-30' - CAST(created_at AS DATE) > 40),
                     0) AS DECIMAL(28,8)) AS volume_over_40,
       count(*) AS n_lots
FROM lots WHERE created_at < TIMESTAMP '2024-12-31 00:00:00'
GROUP BY account_id, market"""

_HELD_SHORTS = _FIFTHS + f""", {ACCOUNTS_CTE},
held AS (SELECT a.account_id, s.market, s.symbol, a.balance, a.locked
         FROM accounts a
         JOIN (SELECT DISTINCT market, symbol FROM fifths WHERE is_short AND symbol IS NOT NULL) s
           ON a.symbol = s.symbol)"""

HOLDINGS_SIGNAL_JOIN_SQL = _HELD_SHORTS + """
SELECT * FROM held"""

SELL_PLAN_SQL = _HELD_SHORTS + """
SELECT account_id, market, 'ask' AS side, 'market' AS ord_type, balance AS volume,
       CAST(NULL AS BIGINT) AS price
FROM held WHERE balance > 0 AND market <> 'KRW-BTC'"""

BUY_PLAN_SQL = _FIFTHS + f""", {ACCOUNTS_CTE},
longs AS (SELECT market FROM fifths WHERE is_long),
n AS (SELECT count(*) AS n FROM longs),
budget AS (SELECT account_id, CAST(floor(floor(balance) / n / 1000) * 1000 AS BIGINT) AS amount
           FROM accounts CROSS JOIN n WHERE symbol = 'KRW' AND balance IS NOT NULL AND n > 0)
SELECT account_id, market, 'bid' AS side, 'price' AS ord_type, CAST(NULL AS DECIMAL(28,8)) AS volume,
       amount AS price
FROM budget CROSS JOIN longs WHERE amount > 0 AND market <> 'KRW-BTC'"""

EXPIRY_PLAN_SQL = f"""WITH {TRADES_CTE}, {LOTS_CTE}, {_EXPIRED}, {ACCOUNTS_CTE},
j AS (SELECT e.account_id, e.market, e.expired_volume,
             CAST(a.balance - e.expired_volume AS DECIMAL(28,8)) AS remain_volume
      FROM expired e JOIN accounts a
        ON a.account_id = e.account_id AND a.unit_currency || '-' || a.symbol = e.market)
SELECT account_id, market, 'ask' AS side, 'market' AS ord_type, remain_volume AS volume,
       CAST(NULL AS BIGINT) AS price, expired_volume, remain_volume
FROM j WHERE remain_volume > 0"""

RECURRING_BUY_PLAN_SQL = f"""WITH {ACCOUNTS_CTE},
ids AS (SELECT DISTINCT account_id FROM account_balances),
cash AS (SELECT account_id, coalesce(balance, 0) AS cash FROM accounts WHERE symbol = 'KRW'),
s AS (SELECT i.account_id, c.cash,
             CASE WHEN c.account_id IS NULL THEN 'no_cash_row'
                  WHEN c.cash <= 10000 THEN 'low_balance' ELSE 'order' END AS status
      FROM ids i LEFT JOIN cash c USING (account_id))
SELECT account_id, status, CAST(cash AS DECIMAL(28,8)) AS cash,
       CASE WHEN status = 'order' THEN 'KRW-BTC' END AS market,
       CASE WHEN status = 'order' THEN 'bid' END AS side,
       CASE WHEN status = 'order' THEN 'price' END AS ord_type,
       CASE WHEN status = 'order' THEN CAST(10000 AS BIGINT) END AS price
FROM s"""

ORDER_ENCODING_SQL = """WITH e AS (
  SELECT attempt_id, market, CASE side WHEN 'bid' THEN 'buy' WHEN 'ask' THEN 'sell' END AS type,
         CASE side WHEN 'bid' THEN 'price' WHEN 'ask' THEN 'market' END AS ord_type,
         CASE WHEN side = 'bid' AND regexp_full_match(trim(price), '[+-]?[0-9]+')
              THEN try_cast(trim(price) AS BIGINT) END AS price,
         CASE WHEN side = 'ask' THEN try_cast(trim(volume) AS DECIMAL(28,8)) END AS volume
  FROM order_results)
SELECT *, coalesce(CASE type WHEN 'buy' THEN price > 0 WHEN 'sell' THEN volume > 0 END, false)
          AS valid
FROM e"""

PORTFOLIO_VALUE_CTE = f"""{CANDLES_CTE},
snaps AS (SELECT *, CAST(timezone('Asia/Seoul', fetched_at) AS DATE) AS reg_date
          FROM account_balances),
daily AS (
  SELECT DISTINCT account_id, reg_date, currency AS symbol, unit_currency,
         try_cast(trim(balance) AS DECIMAL(28,8)) AS balance,
         try_cast(trim(locked) AS DECIMAL(28,8)) AS locked,
         CASE WHEN NOT isnan(try_cast(avg_buy_price AS DOUBLE))
              THEN try_cast(avg_buy_price AS DOUBLE) END AS avg_buy_price,
         avg_buy_price_modified, fetched_at
  FROM snaps s
  WHERE currency NOT IN ('P', 'LUNA2', 'LUNC')
    AND fetched_at = (SELECT max(fetched_at) FROM snaps t
                      WHERE t.account_id = s.account_id AND t.reg_date = s.reg_date)),
cash AS (SELECT account_id, reg_date, sum(CAST(balance AS DOUBLE)) AS cash FROM daily
         WHERE symbol = 'KRW' GROUP BY account_id, reg_date),
held AS (SELECT d.account_id, d.reg_date, sum(CAST(d.balance AS DOUBLE) * c."close") AS held,
                count(*) FILTER (WHERE c."close" IS NULL) AS n_unpriced
         FROM daily d LEFT JOIN candles c ON c.market = 'KRW-' || d.symbol AND c.reg_date = d.reg_date
         WHERE d.symbol <> 'KRW' GROUP BY d.account_id, d.reg_date),
days AS (SELECT DISTINCT account_id, reg_date FROM daily),
v AS (SELECT account_id, reg_date, coalesce(cash, 0) + coalesce(held, 0) AS value,
             CAST(coalesce(n_unpriced, 0) AS BIGINT) AS n_unpriced
      FROM days LEFT JOIN cash USING (account_id, reg_date) LEFT JOIN held USING (account_id, reg_date)),
pv AS (SELECT *, value / nullif(lag(value) OVER (PARTITION BY account_id ORDER BY reg_date), 0) - 1
                 AS daily_return
       FROM v)"""

PORTFOLIO_VALUE_SQL = f"""WITH {PORTFOLIO_VALUE_CTE}
SELECT * FROM pv"""

SHARPE_RATIO_SQL = f"""WITH {PORTFOLIO_VALUE_CTE},
s AS (SELECT account_id, count(*) AS n, avg(daily_return) AS mean, stddev_samp(daily_return) AS sd
      FROM pv WHERE daily_return IS NOT NULL GROUP BY account_id)
SELECT *, CASE WHEN n >= 2 AND sd <> 0 THEN mean / sd * sqrt(365) END AS sharpe FROM s"""

MAX_DRAWDOWN_SQL = f"""WITH {PORTFOLIO_VALUE_CTE},
r AS (SELECT *, max(value) OVER (PARTITION BY account_id ORDER BY reg_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM pv),
pk AS (SELECT r.*, (SELECT min(p.reg_date) FROM pv p WHERE p.account_id = r.account_id
                    AND p.reg_date <= r.reg_date AND p.value = r.peak) AS peak_date
       FROM r WHERE peak > 0),
best AS (SELECT account_id, 1 - value / peak AS dd, peak_date, reg_date AS trough_date FROM pk
         QUALIFY row_number() OVER (PARTITION BY account_id
                                    ORDER BY 1 - value / peak DESC, reg_date) = 1)
SELECT a.account_id, coalesce(b.dd, 0.0) AS max_drawdown, b.peak_date, b.trough_date
FROM (SELECT DISTINCT account_id FROM pv) a LEFT JOIN best b USING (account_id)"""

EXECUTION_COSTS_SQL = f"""WITH {CANDLES_CTE}, {TRADES_CTE},
stored AS (
  SELECT uuid, CASE WHEN json_valid(data) THEN data END AS data FROM trade_journal
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY update_dt, data NULLS FIRST, type NULLS FIRST,
                                                       market NULLS FIRST, account_id NULLS FIRST) = 1),
fills AS (
  SELECT uuid, try_cast(json_extract_string(fill, '$.price') AS DOUBLE) AS p,
         try_cast(json_extract_string(fill, '$.volume') AS DOUBLE) AS v
  FROM (SELECT uuid, unnest(json_extract(data, '$.trades[*]')) AS fill FROM stored)),
filled AS (SELECT uuid, sum(p * v) AS amount, sum(v) AS filled FROM fills WHERE p > 0 AND v > 0 GROUP BY uuid),
orders AS (
  SELECT t.account_id, t.market, t.type, CAST(t.created_at AS DATE) AS day, f.amount, f.filled,
         coalesce(try_cast(json_extract_string(s.data, '$.paid_fee') AS DOUBLE), 0) AS fee,
         CASE WHEN c.volume > 0 AND c.acc_trade_sum > 0 THEN c.acc_trade_sum / c.volume END AS average
  FROM trades t JOIN stored s USING (uuid) JOIN filled f USING (uuid)
  LEFT JOIN candles c ON c.market = t.market AND c.reg_date = CAST(t.created_at AS DATE)
  WHERE t.type IN ('buy', 'sell') AND t.created_at IS NOT NULL),
slips AS (SELECT *, CASE type WHEN 'buy' THEN 1 ELSE -1 END * (amount - filled * average) AS slip FROM orders)
SELECT account_id, market, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_orders,
       sum(amount) AS amount, sum(fee) AS fee, count(*) FILTER (WHERE average IS NULL) AS n_unpriced,
       sum(slip) AS slippage, sum(slip) / sum(amount) FILTER (WHERE average IS NOT NULL) * 100 AS slippage_pct
FROM slips GROUP BY ALL"""

BALANCE_RECONCILIATION_SQL = f"""WITH {TRADES_CTE},
snaps AS (SELECT account_id, fetched_at, lag(fetched_at) OVER (PARTITION BY account_id ORDER BY fetched_at) AS before
          FROM (SELECT DISTINCT account_id, fetched_at FROM account_balances)),
held AS (SELECT account_id, fetched_at, currency AS symbol,
                max(try_cast(trim(balance) AS DECIMAL(28,8)) + try_cast(trim(locked) AS DECIMAL(28,8))) AS volume
         FROM account_balances WHERE currency NOT IN ('KRW', 'P', 'LUNA2', 'LUNC') GROUP BY ALL),
moves AS (SELECT s.account_id, s.fetched_at, substr(t.market, 5) AS symbol,
                 sum(CASE t.type WHEN 'buy' THEN executed_volume ELSE -executed_volume END) AS net
          FROM snaps s JOIN trades t ON t.account_id = s.account_id
           AND t.created_at > timezone('Asia/Seoul', s.before) AND t.created_at <= timezone('Asia/Seoul', s.fetched_at)
          WHERE t.type IN ('buy', 'sell') AND executed_volume IS NOT NULL AND starts_with(t.market, 'KRW-')
            AND substr(t.market, 5) NOT IN ('KRW', 'P', 'LUNA2', 'LUNC')
          GROUP BY ALL),
keys AS (SELECT s.account_id, s.fetched_at, s.before, h.symbol FROM snaps s JOIN held h
           ON h.account_id = s.account_id AND h.fetched_at IN (s.fetched_at, s.before) WHERE s.before IS NOT NULL
         UNION SELECT s.account_id, s.fetched_at, s.before, symbol FROM moves JOIN snaps s USING (account_id, fetched_at)),
r AS (SELECT k.account_id, k.fetched_at, k.symbol,
             CASE WHEN b.symbol IS NULL THEN 0 ELSE b.volume END AS held_before,
             CASE WHEN a.symbol IS NULL THEN 0 ELSE a.volume END AS held_after, coalesce(m.net, 0) AS net_traded
      FROM keys k
      LEFT JOIN held b ON b.account_id = k.account_id AND b.fetched_at = k.before AND b.symbol = k.symbol
      LEFT JOIN held a ON a.account_id = k.account_id AND a.fetched_at = k.fetched_at AND a.symbol = k.symbol
      LEFT JOIN moves m ON m.account_id = k.account_id AND m.fetched_at = k.fetched_at AND m.symbol = k.symbol)
SELECT *, held_after - held_before - net_traded AS unexplained FROM r"""

PORTFOLIO_RISK_SQL = f"""WITH {CANDLES_CTE}, {ACCOUNTS_CTE},
good AS (SELECT market, reg_date, "close" FROM candles WHERE "close" > 0 AND reg_date <= DATE '2024-12-30'),
prices AS (SELECT market, arg_max("close", reg_date) AS price FROM good GROUP BY market),
held AS (SELECT account_id, 'KRW-' || symbol AS market, CAST(balance AS DOUBLE) AS balance
         FROM accounts WHERE balance > 0 AND symbol <> 'KRW'),
worth AS (SELECT account_id, market, balance * price AS worth FROM held LEFT JOIN prices USING (market)),
ids AS (SELECT account_id, coalesce(sum(CAST(balance AS DOUBLE)) FILTER (WHERE symbol = 'KRW' AND balance > 0), 0) AS cash
        FROM accounts GROUP BY account_id),
totals AS (SELECT i.account_id, cash + coalesce(sum(worth), 0) AS value,
                  count(*) FILTER (WHERE w.market IS NOT NULL AND worth IS NULL) AS n_unpriced
           FROM ids i LEFT JOIN worth w USING (account_id) GROUP BY i.account_id, cash),
moves AS (SELECT a.market, a.reg_date, a."close" / b."close" - 1 AS change
          FROM good a JOIN good b ON b.market = a.market AND b.reg_date = a.reg_date - 1),
dates AS (SELECT CAST(DATE '2024-12-30' - CAST(k AS INTEGER) AS DATE) AS reg_date FROM range(365) r(k)),
results AS (SELECT i.account_id, d.reg_date, coalesce(sum(w.worth * m.change), 0) AS result
            FROM ids i CROSS JOIN dates d LEFT JOIN worth w ON w.account_id = i.account_id
            LEFT JOIN moves m ON m.market = w.market AND m.reg_date = d.reg_date
            GROUP BY i.account_id, d.reg_date),
cuts AS (SELECT account_id, quantile_cont(result, 0.05) AS cut, min(result) AS worst_result FROM results GROUP BY account_id)
SELECT account_id, value, n_unpriced, -cut AS var_95,
       (SELECT -avg(result) FROM results r WHERE r.account_id = c.account_id AND r.result <= c.cut) AS shortfall_95,
       worst_result,
       (SELECT min(reg_date) FROM results r WHERE r.account_id = c.account_id AND r.result = c.worst_result) AS worst_date
FROM totals JOIN cuts c USING (account_id)"""
