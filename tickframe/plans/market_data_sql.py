"""Reference SQL for the loader and audit jobs (DuckDB dialect)."""

from tickframe.plans.feeds_sql import (ACCOUNTS_CTE, CANDLE_VERSIONS_CTE, CANDLES_CTE,
                                       MARKET_CAPS_CTE, SENTIMENT_CTE, TRADES_CTE)

_COLS = 'reg_date, market, symbol, "open", high, low, "close", volume, acc_trade_sum'

CANDLE_FEED_LOAD_SQL = f"""WITH {CANDLES_CTE}
SELECT {_COLS} FROM candles"""

LATEST_PER_KEY_SQL = """SELECT market, candle_date_time_kst, opening_price, high_price, low_price,
       trade_price, candle_acc_trade_volume, candle_acc_trade_price, "timestamp", fetched_at,
       count(*) OVER (PARTITION BY market, candle_date_time_kst) AS n_versions
FROM candle_feed
QUALIFY row_number() OVER (
  PARTITION BY market, candle_date_time_kst
  ORDER BY fetched_at DESC, "timestamp" DESC NULLS LAST, trade_price DESC NULLS LAST,
           candle_acc_trade_volume DESC NULLS LAST, high_price DESC NULLS LAST,
           low_price DESC NULLS LAST, opening_price DESC NULLS LAST,
           candle_acc_trade_price DESC NULLS LAST) = 1"""

DAILY_CANDLE_LOAD_SQL = f"""WITH {CANDLES_CTE},
elig AS (SELECT DISTINCT market FROM candles WHERE reg_date < DATE '2024-12-30' - 570),
newest AS (SELECT * FROM candles WHERE reg_date < DATE '2024-12-30'
           QUALIFY row_number() OVER (PARTITION BY market ORDER BY reg_date DESC) = 1)
SELECT {_COLS} FROM newest WHERE market IN (SELECT market FROM elig)"""

HISTORY_BACKFILL_SQL = f"""WITH {CANDLES_CTE},
before AS (SELECT * FROM candles WHERE reg_date < DATE '2024-12-30'),
short AS (SELECT market FROM before GROUP BY market HAVING count(*) < 570),
pages AS (
  SELECT b.*, t.k FROM before b JOIN short USING (market) CROSS JOIN range(0, 6) t(k)
  WHERE b.reg_date < DATE '2024-12-30' - CAST(100 * t.k AS INTEGER)
  QUALIFY row_number() OVER (PARTITION BY b.market, t.k ORDER BY b.reg_date DESC) <= 100)
SELECT DISTINCT {_COLS} FROM pages"""

LATEST_PRICE_SQL = """SELECT market, trade_price AS price, "timestamp" AS at FROM candle_feed
QUALIFY row_number() OVER (PARTITION BY market ORDER BY "timestamp" DESC NULLS LAST,
                           fetched_at DESC, trade_price DESC NULLS LAST) = 1"""

CANDLE_PAGE_SQL = f"""WITH {CANDLES_CTE}
SELECT reg_date, market, "close", CAST(row_number() OVER (PARTITION BY market ORDER BY reg_date DESC)
                                       AS INTEGER) AS pos
FROM candles WHERE reg_date < DATE '2024-12-30'
QUALIFY pos <= 100"""

LISTING_AGE_SQL = f"""WITH {CANDLES_CTE}
SELECT market, max(reg_date) AS old_date, arg_max("close", reg_date) AS old_close
FROM candles WHERE reg_date < DATE '2024-12-30' - 570 GROUP BY market"""

SHORT_HISTORY_SQL = """SELECT market, count(*) AS n, count(DISTINCT candle_date_time_kst) AS n_distinct
FROM candle_feed GROUP BY market HAVING count(*) < 570"""

DATE_BOUNDS_SQL = f"""WITH {CANDLES_CTE}
SELECT market, min(reg_date) AS first_date, max(reg_date) AS last_date, count(*) AS n_rows,
       CAST(max(reg_date) - min(reg_date) + 1 - count(*) AS BIGINT) AS n_gaps
FROM candles GROUP BY market"""

CANDLE_QUALITY_REPORT_SQL = """WITH
full_rows AS (SELECT market, count(*) AS n_distinct_rows
              FROM (SELECT DISTINCT * FROM candle_feed) d GROUP BY market),
keys AS (SELECT market, candle_date_time_kst,
                count(DISTINCT struct_pack(p := trade_price, v := candle_acc_trade_volume)) AS variants
         FROM candle_feed GROUP BY market, candle_date_time_kst),
rows AS (
  SELECT market, count(*) AS n_rows, count(DISTINCT candle_date_time_kst) AS n_keys,
         count(*) FILTER (WHERE trade_price IS NULL) AS n_null_close,
         count(*) FILTER (WHERE high_price < low_price) AS n_inverted,
         count(*) FILTER (WHERE candle_acc_trade_volume = 0) AS n_zero_volume,
         count(*) FILTER (WHERE timezone('Asia/Seoul', fetched_at) > CAST(
           CAST(try_strptime(candle_date_time_kst, '%Y-%m-%dT%H:%M:%S') AS DATE) + 3 AS TIMESTAMP))
           AS n_late
  FROM candle_feed GROUP BY market)
SELECT r.market, r.n_rows, r.n_keys, r.n_rows - f.n_distinct_rows AS n_exact_repeats,
       (SELECT count(*) FROM keys k WHERE k.market IS NOT DISTINCT FROM r.market AND k.variants > 1)
         AS n_revised_keys,
       r.n_null_close, r.n_inverted, r.n_zero_volume, r.n_late
FROM rows r JOIN full_rows f ON f.market IS NOT DISTINCT FROM r.market"""

MARKET_CAP_LOAD_SQL = f"""WITH {MARKET_CAPS_CTE}
SELECT * FROM market_caps"""

SENTIMENT_LOAD_SQL = f"""WITH {SENTIMENT_CTE}
SELECT * FROM sentiment"""

SENTIMENT_HISTORY_LOAD_SQL = """SELECT CAST(created_at AS DATE) AS reg_date, value, value_classification,
       created_at
FROM (SELECT value, value_classification, fetched_at,
             timezone('Asia/Seoul', to_timestamp(try_cast("timestamp" AS BIGINT))) AS created_at
      FROM sentiment_feed WHERE source = 'history') v
WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(created_at AS DATE)
                           ORDER BY fetched_at DESC, created_at DESC, value DESC NULLS LAST,
                                    value_classification DESC NULLS LAST) = 1"""

SENTIMENT_COVERAGE_SQL = f"""WITH {CANDLES_CTE}, {SENTIMENT_CTE},
span AS (SELECT min(reg_date) AS lo, max(reg_date) AS hi FROM candles),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS reg_date FROM span),
j AS (SELECT d.reg_date,
             CASE WHEN s.reg_date IS NULL THEN 'missing'
                  WHEN s.value IS NULL THEN 'null_value'
                  WHEN s.value_classification IS NULL OR s.value_classification NOT IN
                       ('Extreme fear', 'Fear', 'Neutral', 'Greed', 'Extreme greed')
                  THEN 'unknown_class' END AS reason
      FROM days d LEFT JOIN sentiment s ON s.reg_date = d.reg_date)
SELECT reg_date, reason FROM j WHERE reason IS NOT NULL"""

PREMIUM_CTE = """snap AS (
  SELECT snapshot_id, fetched_at,
         list_filter(market_pairs, lambda e: lower(e.exchange_name) = 'binance'
                                             AND e.market_pair = 'BTC/USDT')[1].price AS base_price,
         list_filter(market_pairs, lambda e: lower(e.exchange_name) = 'upbit'
                                             AND e.market_pair = 'BTC/KRW')[1].price AS local_price
  FROM pair_quote_feed),
prem AS (
  SELECT *, (local_price - base_price) / base_price * 100 AS diff_per FROM snap
  WHERE base_price IS NOT NULL AND base_price <> 0 AND local_price <> 0),
hourly AS (
  SELECT CAST(timezone('Asia/Seoul', fetched_at) AS DATE) AS reg_date,
         CAST(hour(timezone('Asia/Seoul', fetched_at)) AS INTEGER) AS reg_hour,
         diff_per, base_price, local_price
  FROM prem
  QUALIFY row_number() OVER (PARTITION BY CAST(timezone('Asia/Seoul', fetched_at) AS DATE),
                                          hour(timezone('Asia/Seoul', fetched_at))
                             ORDER BY fetched_at DESC, snapshot_id DESC) = 1)"""

VENUE_PREMIUM_LOAD_SQL = f"""WITH {PREMIUM_CTE}
SELECT reg_date, reg_hour, diff_per, base_price, local_price FROM hourly"""

PREMIUM_ALERTS_SQL = f"""WITH {PREMIUM_CTE}
SELECT snapshot_id, fetched_at AS observed_at, diff_per FROM prem WHERE abs(diff_per) >= 3"""

PREMIUM_DAILY_SUMMARY_SQL = f"""WITH {PREMIUM_CTE}
SELECT reg_date, count(*) AS n_hours, min(diff_per) AS min_diff, max(diff_per) AS max_diff,
       avg(diff_per) AS avg_diff, count(*) FILTER (WHERE abs(diff_per) >= 3) AS n_alert_hours
FROM hourly GROUP BY reg_date"""

ACCOUNT_LOAD_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT * FROM accounts"""

TRADE_JSON_EXTRACT_SQL = f"""WITH {TRADES_CTE}
SELECT * FROM trades"""

_ACCEPTED = """accepted AS (
  SELECT response.uuid AS uuid, CASE side WHEN 'bid' THEN 'buy' WHEN 'ask' THEN 'sell' END AS type,
         market, account_id, detail AS data
  FROM order_results
  WHERE (CASE WHEN response.error IS NULL THEN response.uuid END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY response.uuid ORDER BY attempt_id) = 1)"""

ORDER_JOURNAL_LOAD_SQL = f"""WITH {_ACCEPTED}
SELECT uuid, type, market, account_id, data FROM accepted"""

JOURNAL_RECONCILIATION_SQL = f"""WITH {_ACCEPTED},
stored AS (SELECT uuid, account_id, market FROM trade_journal
           QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY update_dt, data NULLS FIRST,
                                      type NULLS FIRST, market NULLS FIRST,
                                      account_id NULLS FIRST) = 1)
SELECT coalesce(a.uuid, j.uuid) AS uuid,
       CASE WHEN j.uuid IS NULL THEN 'missing_in_journal' ELSE 'unknown_attempt' END AS status,
       coalesce(a.account_id, j.account_id) AS account_id, coalesce(a.market, j.market) AS market
FROM accepted a FULL OUTER JOIN stored j ON a.uuid = j.uuid
WHERE a.uuid IS NULL OR j.uuid IS NULL"""

REJECTED_ORDERS_SQL = """SELECT account_id, CAST(timezone('Asia/Seoul', sent_at) AS DATE) AS reg_date,
       response.error.name AS error_name, count(*) AS n
FROM order_results WHERE response.error IS NOT NULL
GROUP BY account_id, CAST(timezone('Asia/Seoul', sent_at) AS DATE), response.error.name"""

MARKET_CATALOG_SQL = """WITH r AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY market) AS first_seen,
         max(fetched_at) OVER (PARTITION BY market) AS last_seen
  FROM exchange_markets
  QUALIFY row_number() OVER (PARTITION BY market
                             ORDER BY fetched_at DESC, english_name DESC NULLS LAST,
                                      korean_name DESC NULLS LAST,
                                      market_warning DESC NULLS LAST) = 1)
SELECT market, korean_name, english_name, market_warning, first_seen, last_seen,
       last_seen = (SELECT max(fetched_at) FROM exchange_markets) AS listed
FROM r"""

PAIR_QUOTES_SQL = """WITH q AS (
  SELECT snapshot_id, fetched_at, CAST(generate_subscripts(market_pairs, 1) - 1 AS INTEGER) AS pos,
         unnest(market_pairs) AS e
  FROM pair_quote_feed)
SELECT snapshot_id, fetched_at, pos, e.exchange_name AS venue, e.market_pair AS pair,
       e.price AS price, e.volume_usd AS volume_usd
FROM q"""

CANDLE_NORMALIZE_SQL = f"""WITH {CANDLE_VERSIONS_CTE}
SELECT * FROM candle_versions"""

LISTING_FLATTEN_SQL = """SELECT fetched_at, id, symbol, name, slug, cmc_rank,
       quote['USD'].price AS price, quote['USD'].volume_24h AS volume_24h,
       quote['USD'].market_cap AS market_cap,
       quote['USD'].percent_change_24h AS percent_change_24h
FROM cap_listings"""

SENTIMENT_SCAN_SQL = f"""WITH {SENTIMENT_CTE}
SELECT reg_date, value AS fear_greed_value, value_classification,
       CASE value_classification WHEN 'Extreme fear' THEN -2 WHEN 'Fear' THEN -1
            WHEN 'Neutral' THEN 0 WHEN 'Greed' THEN 1 WHEN 'Extreme greed' THEN 2 END
         AS fear_greed_level
FROM sentiment
WHERE reg_date BETWEEN DATE '2024-12-30' - 731 AND DATE '2024-12-30' + 7"""

PREMIUM_BY_VENUE_SQL = """WITH offers AS (
  SELECT snapshot_id, fetched_at, unnest(market_pairs) AS e, generate_subscripts(market_pairs, 1) AS pos,
         list_filter(market_pairs, lambda x: lower(x.exchange_name) = 'binance' AND x.market_pair = 'BTC/USDT')[1].price AS base_price
  FROM pair_quote_feed),
firsts AS (SELECT snapshot_id, fetched_at, fetched_at AT TIME ZONE 'Asia/Seoul' AS t, lower(e.exchange_name) AS venue, base_price, e.price AS local_price
           FROM offers WHERE e.market_pair = 'BTC/KRW' AND e.exchange_name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY snapshot_id, lower(e.exchange_name) ORDER BY pos) = 1)
SELECT venue, CAST(t AS DATE) AS reg_date, hour(t) AS reg_hour, (local_price - base_price) / base_price * 100 AS diff_per, base_price, local_price
FROM firsts WHERE NOT isnan(base_price) AND NOT isnan(local_price) AND base_price <> 0 AND local_price <> 0
QUALIFY row_number() OVER (PARTITION BY venue, CAST(t AS DATE), hour(t) ORDER BY fetched_at DESC, snapshot_id DESC) = 1"""

VENUE_PREMIUM_SQL = f"""WITH {PREMIUM_CTE}
SELECT snapshot_id, fetched_at, base_price, local_price, diff_per FROM prem"""

ACCOUNT_NORMALIZE_SQL = """SELECT DISTINCT account_id, currency AS symbol, unit_currency,
       try_cast(trim(balance) AS DECIMAL(28,8)) AS balance,
       try_cast(trim(locked) AS DECIMAL(28,8)) AS locked,
       CASE WHEN NOT isnan(try_cast(avg_buy_price AS DOUBLE))
            THEN try_cast(avg_buy_price AS DOUBLE) END AS avg_buy_price,
       avg_buy_price_modified, fetched_at
FROM account_balances
WHERE currency NOT IN ('P', 'LUNA2', 'LUNC')"""

MARKET_STATUS_HISTORY_SQL = """WITH s AS (
  SELECT market, market_warning, CAST(timezone('Asia/Seoul', fetched_at) AS DATE) AS day
  FROM exchange_markets
  QUALIFY row_number() OVER (PARTITION BY market, CAST(timezone('Asia/Seoul', fetched_at) AS DATE)
                             ORDER BY fetched_at DESC, market_warning DESC NULLS LAST) = 1),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS pos FROM (SELECT DISTINCT day FROM s)),
runs AS (SELECT market, market_warning, pos,
                pos - row_number() OVER (PARTITION BY market, market_warning ORDER BY pos) AS run
         FROM s JOIN days USING (day)),
periods AS (SELECT market, market_warning, min(pos) AS a, max(pos) AS b, count(*) AS n_snapshots
            FROM runs GROUP BY market, market_warning, run)
SELECT p.market, p.market_warning, f.day AS valid_from, t.day AS valid_to, n_snapshots,
       CASE WHEN t.day IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM s WHERE s.market = p.market AND s.day = t.day) THEN 'status'
            ELSE 'absent' END AS ended_by
FROM periods p JOIN days f ON f.pos = p.a LEFT JOIN days t ON t.pos = p.b + 1"""
