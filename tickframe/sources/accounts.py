"""Account balance snapshots: the latest typed snapshot of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.coerce import text_to_decimal, text_to_double

DENY_CURRENCIES = ["P", "LUNA2", "LUNC"]
ACCOUNT_COLUMNS = ["account_id", "symbol", "unit_currency", "balance", "locked",
                   "avg_buy_price", "avg_buy_price_modified", "fetched_at"]


def typed_balances(balances: DataFrame, deny=DENY_CURRENCIES) -> DataFrame:
    """Cast balance text to decimals, rename currency to symbol, drop delisted currencies."""
    return balances.where(~F.col("currency").isin(*deny)).select(
        "account_id",
        F.col("currency").alias("symbol"),
        "unit_currency",
        text_to_decimal("balance").alias("balance"),
        text_to_decimal("locked").alias("locked"),
        text_to_double("avg_buy_price").alias("avg_buy_price"),
        "avg_buy_price_modified",
        "fetched_at",
    ).dropDuplicates()


def latest_snapshot(balances: DataFrame, keys=("account_id",)) -> DataFrame:
    """Rows of each account's newest snapshot (all rows sharing its largest fetched_at).

    The newest time per account is a partially aggregated group-by joined back,
    so a very active account is split by the skew-aware join rather than sorted
    as one window partition.
    """
    newest = balances.groupBy(*keys).agg(F.max("fetched_at").alias("fetched_at"))
    return balances.join(newest, [*keys, "fetched_at"], "left_semi")


def load_accounts(balances: DataFrame) -> DataFrame:
    """The accounts table: latest snapshot per account, typed, one row per symbol."""
    return typed_balances(latest_snapshot(balances)).select(*ACCOUNT_COLUMNS)


def daily_snapshots(balances: DataFrame, zone_date) -> DataFrame:
    """Typed rows of each account's last snapshot of each local date."""
    rows = balances.withColumn("reg_date", zone_date)
    return typed_balances(latest_snapshot(rows, ("account_id", "reg_date"))) \
        .withColumn("reg_date", zone_date)
