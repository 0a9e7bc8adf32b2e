"""Declared schemas of the landed feeds.

Feeds are read with these schemas instead of inference, so a new file with an
extra or reordered column cannot change a job's types.
"""

FEEDS = {
    "candle_feed": (
        "market string, candle_date_time_utc string, candle_date_time_kst string, "
        "opening_price double, high_price double, low_price double, trade_price double, "
        "timestamp bigint, candle_acc_trade_price double, candle_acc_trade_volume double, "
        "prev_closing_price double, fetched_at timestamp"
    ),
    "exchange_markets": (
        "market string, korean_name string, english_name string, market_warning string, "
        "fetched_at timestamp"
    ),
    "cap_listings": (
        "id bigint, symbol string, name string, slug string, cmc_rank bigint, "
        "tags array<string>, "
        "platform struct<id:bigint,name:string,symbol:string,slug:string,token_address:string>, "
        "total_supply string, circulating_supply string, last_updated string, "
        "quote map<string,struct<price:double,volume_24h:double,market_cap:double,"
        "percent_change_24h:double,last_updated:string>>, fetched_at timestamp"
    ),
    "sentiment_feed": (
        "source string, value bigint, value_classification string, update_time string, "
        "timestamp string, fetched_at timestamp"
    ),
    "pair_quote_feed": (
        "snapshot_id bigint, slug string, "
        "market_pairs array<struct<exchange_name:string,market_pair:string,price:double,"
        "volume_usd:double>>, fetched_at timestamp"
    ),
    "account_balances": (
        "account_id bigint, fetched_at timestamp, currency string, unit_currency string, "
        "balance string, locked string, avg_buy_price string, avg_buy_price_modified boolean"
    ),
    "trade_journal": (
        "uuid string, type string, market string, data string, account_id bigint, "
        "update_dt timestamp_ntz"
    ),
    "order_results": (
        "attempt_id bigint, account_id bigint, sent_at timestamp, market string, side string, "
        "ord_type string, volume string, price string, "
        "response struct<uuid:string,error:struct<name:string,message:string>>, detail string"
    ),
}

# Stored candles table: one row per (market, reg_date), partitioned by reg_date.
CANDLE_COLUMNS = ["reg_date", "market", "symbol", "open", "high", "low", "close",
                  "volume", "acc_trade_sum"]
