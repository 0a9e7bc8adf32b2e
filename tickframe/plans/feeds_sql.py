"""Reference SQL (DuckDB dialect) for the loaded tables, as common table expressions.

Each constant is a CTE over the landed feeds registered as views under their
names; the per-query reference SQL in the ``*_sql`` modules builds on them.
The tests run these statements on DuckDB and compare with the Spark jobs.
"""

# candle_feed -> candle_versions: every landed version, typed; NaN becomes NULL.
CANDLE_VERSIONS_CTE = """candle_versions AS (
  SELECT * FROM (
    SELECT CAST(try_strptime(candle_date_time_kst, '%Y-%m-%dT%H:%M:%S') AS DATE) AS reg_date,
           market, string_split(market, '-')[2] AS symbol,
           CASE WHEN NOT isnan(opening_price) THEN opening_price END AS "open",
           CASE WHEN NOT isnan(high_price) THEN high_price END AS high,
           CASE WHEN NOT isnan(low_price) THEN low_price END AS low,
           CASE WHEN NOT isnan(trade_price) THEN trade_price END AS "close",
           CASE WHEN NOT isnan(candle_acc_trade_volume) THEN candle_acc_trade_volume END AS volume,
           CASE WHEN NOT isnan(candle_acc_trade_price) THEN candle_acc_trade_price END AS acc_trade_sum,
           fetched_at, "timestamp" AS ts
    FROM candle_feed
    WHERE market IS NOT NULL AND market <> 'KRW-NFT') v
  WHERE reg_date IS NOT NULL)"""

# candle_versions -> candles: newest version per (market, Seoul date).
CANDLES_CTE = CANDLE_VERSIONS_CTE + """,
candles AS (
  SELECT reg_date, market, symbol, "open", high, low, "close", volume, acc_trade_sum
  FROM candle_versions
  QUALIFY row_number() OVER (PARTITION BY market, reg_date
                             ORDER BY fetched_at DESC, ts DESC NULLS LAST,
                                      "close" DESC NULLS LAST, volume DESC NULLS LAST,
                                      high DESC NULLS LAST, low DESC NULLS LAST,
                                      "open" DESC NULLS LAST, acc_trade_sum DESC NULLS LAST) = 1)"""

# cap_listings -> market_caps: one row per (Seoul date, listing id), USD quote lifted.
MARKET_CAPS_CTE = """market_caps AS (
  SELECT reg_date, id, symbol, market_cap, tags, platform, total_supply, circulating_supply,
         last_updated
  FROM (
    SELECT CAST(timezone('Asia/Seoul', fetched_at) AS DATE) AS reg_date, id, symbol,
           quote['USD'].market_cap AS market_cap, tags,
           CASE WHEN platform IS NOT NULL THEN CAST(to_json(platform) AS VARCHAR) END AS platform,
           CASE WHEN NOT isnan(try_cast(total_supply AS DOUBLE))
                THEN try_cast(total_supply AS DOUBLE) END AS total_supply,
           CASE WHEN NOT isnan(try_cast(circulating_supply AS DOUBLE))
                THEN try_cast(circulating_supply AS DOUBLE) END AS circulating_supply,
           timezone('Asia/Seoul', try_cast(last_updated AS TIMESTAMPTZ)) AS last_updated,
           fetched_at
    FROM cap_listings) v
  QUALIFY row_number() OVER (PARTITION BY reg_date, id
                             ORDER BY fetched_at DESC, market_cap DESC NULLS LAST,
                                      symbol DESC NULLS LAST, last_updated DESC NULLS LAST,
                                      total_supply DESC NULLS LAST,
                                      circulating_supply DESC NULLS LAST,
                                      platform DESC NULLS LAST) = 1)"""

# sentiment_feed (live readings) -> sentiment: one reading per Seoul date.
SENTIMENT_CTE = """sentiment AS (
  SELECT CAST(created_at AS DATE) AS reg_date, value, value_classification, created_at
  FROM (
    SELECT value, value_classification, fetched_at,
           timezone('Asia/Seoul', try_cast(update_time AS TIMESTAMPTZ)) AS created_at
    FROM sentiment_feed WHERE source = 'latest') v
  WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(created_at AS DATE)
                             ORDER BY fetched_at DESC, created_at DESC, value DESC NULLS LAST,
                                      value_classification DESC NULLS LAST) = 1)"""

# account_balances -> accounts: latest snapshot per account, typed.
ACCOUNTS_CTE = """accounts AS (
  SELECT DISTINCT account_id, currency AS symbol, unit_currency,
         try_cast(trim(balance) AS DECIMAL(28,8)) AS balance,
         try_cast(trim(locked) AS DECIMAL(28,8)) AS locked,
         CASE WHEN NOT isnan(try_cast(avg_buy_price AS DOUBLE))
              THEN try_cast(avg_buy_price AS DOUBLE) END AS avg_buy_price,
         avg_buy_price_modified, fetched_at
  FROM account_balances b
  WHERE currency NOT IN ('P', 'LUNA2', 'LUNC')
    AND fetched_at = (SELECT max(fetched_at) FROM account_balances c
                      WHERE c.account_id = b.account_id))"""

# trade_journal -> trades: first stored row per uuid, typed from its JSON detail.
TRADES_CTE = """trades AS (
  SELECT uuid, account_id, type, market,
         CASE WHEN json_valid(data) THEN
           try_cast(trim(json_extract_string(data, '$.executed_volume')) AS DECIMAL(28,8)) END
           AS executed_volume,
         CASE WHEN json_valid(data) THEN timezone('Asia/Seoul',
           try_cast(json_extract_string(data, '$.created_at') AS TIMESTAMPTZ)) END AS created_at
  FROM trade_journal
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY update_dt, data NULLS FIRST,
                                                       type NULLS FIRST, market NULLS FIRST,
                                                       account_id NULLS FIRST) = 1)"""

# trades -> lots: open FIFO lots in closed form over running sums per (account, market).
LOTS_CTE = """inst AS (
  SELECT account_id, market, created_at,
         CAST(sum(CASE WHEN type = 'buy' THEN executed_volume ELSE 0 END) AS DECIMAL(38,8)) AS b,
         CAST(sum(CASE WHEN type = 'sell' THEN executed_volume ELSE 0 END) AS DECIMAL(38,8)) AS s
  FROM trades
  WHERE type IN ('buy', 'sell') AND executed_volume IS NOT NULL AND created_at IS NOT NULL
  GROUP BY account_id, market, created_at),
run AS (
  SELECT *, sum(b) OVER w AS bb, sum(s) OVER w AS ss FROM inst
  WINDOW w AS (PARTITION BY account_id, market ORDER BY created_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
grp AS (
  SELECT account_id, market, sum(s) - greatest(0, max(ss - bb + b)) AS consumed
  FROM run GROUP BY account_id, market),
lots AS (
  SELECT account_id, market, created_at, CAST(least(b, bb - consumed) AS DECIMAL(28,8)) AS remaining
  FROM run JOIN grp USING (account_id, market)
  WHERE b > 0 AND bb > consumed)"""


def rolling(agg: str, x: str, n: int, key: str = "market", order: str = "reg_date") -> str:
    """A complete-frame rolling aggregate: NULL unless all n rows have a value."""
    frame = f"(PARTITION BY {key} ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"(CASE WHEN count({x}) OVER {frame} = {n} THEN {agg}({x}) OVER {frame} END)"
