"""Reference SQL for the table-maintenance jobs (DuckDB dialect)."""

from tickframe.plans.feeds_sql import CANDLES_CTE, MARKET_CAPS_CTE, SENTIMENT_CTE
from tickframe.plans.market_data_sql import DAILY_CANDLE_LOAD_SQL, MARKET_CATALOG_SQL

REPLACE_WHERE_SQL = f"""WITH {CANDLES_CTE},
incoming AS ({DAILY_CANDLE_LOAD_SQL})
SELECT reg_date, market, "close" FROM candles
WHERE reg_date IS NULL OR reg_date NOT IN (SELECT reg_date FROM incoming)
UNION ALL
SELECT reg_date, market, "close" FROM incoming"""

ENSURE_TABLE_SQL = f"""WITH {MARKET_CAPS_CTE}
SELECT reg_date, id, market_cap FROM market_caps"""

APPEND_TABLE_SQL = f"""WITH {SENTIMENT_CTE}
SELECT reg_date, value FROM sentiment
UNION ALL
SELECT reg_date, value FROM sentiment"""

SQL_TEMPLATE_SQL = f"""WITH {CANDLES_CTE}
SELECT market, count(*) AS n FROM candles
WHERE reg_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-30' GROUP BY market"""

COLUMN_PATCH_SQL = f"""WITH c AS ({MARKET_CATALOG_SQL})
SELECT market, CASE WHEN market_warning = 'CAUTION' THEN 'NONE' ELSE market_warning END
               AS market_warning
FROM c"""

UNION_BATCHES_SQL = """SELECT market, candle_date_time_kst, trade_price,
       CASE WHEN fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00:00' THEN NULL
            ELSE prev_closing_price END AS prev_closing_price
FROM candle_feed"""

ORDERED_OUTPUT_SQL = f"""WITH {CANDLES_CTE}
SELECT row_number() OVER (ORDER BY reg_date, market) AS position, * FROM candles"""
