"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tickframe.session import build_session

FEEDS = ["candle_feed", "exchange_markets", "cap_listings", "sentiment_feed", "pair_quote_feed",
         "account_balances", "trade_journal", "order_results"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
