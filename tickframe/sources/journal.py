"""Order journal and order attempts.

The journal stores one row per accepted order with the exchange's order detail
as JSON text.  Typed trades parse executed volume and the Seoul creation time
from that text with a single ``from_json`` per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.coerce import VOLUME, side_to_type, text_to_decimal
from tickframe.functions.timecols import iso_to_local

DETAIL_SCHEMA = "executed_volume string, created_at string"
TRADE_COLUMNS = ["uuid", "account_id", "type", "market", "executed_volume", "created_at"]
JOURNAL_COLUMNS = ["uuid", "type", "market", "account_id", "data"]


def first_per_uuid(journal: DataFrame) -> DataFrame:
    """One journal row per uuid: the earliest written (ties: the smaller detail text)."""
    winner = F.min(F.struct("update_dt", "data", "type", "market", "account_id")).alias("_w")
    return journal.groupBy("uuid").agg(winner).select(
        "uuid", "_w.type", "_w.market", "_w.account_id", "_w.data", "_w.update_dt")


def extract_trades(journal: DataFrame) -> DataFrame:
    """Typed trades: executed_volume as decimal(28,8) and created_at in Seoul wall-clock."""
    detail = F.from_json("data", DETAIL_SCHEMA)
    rows = first_per_uuid(journal).withColumn("_d", detail)
    return rows.select(
        "uuid", "account_id", "type", "market",
        text_to_decimal(F.col("_d.executed_volume")).cast(VOLUME).alias("executed_volume"),
        iso_to_local(F.col("_d.created_at")).alias("created_at"),
    )


def accepted_attempts(results: DataFrame) -> DataFrame:
    """Attempts the exchange accepted: a uuid and no error."""
    return results.where(F.col("response.error").isNull()
                         & F.col("response.uuid").isNotNull())


def journal_rows(results: DataFrame) -> DataFrame:
    """Journal rows for accepted attempts, one per uuid; rejected attempts give none."""
    rows = accepted_attempts(results).select(
        F.col("response.uuid").alias("uuid"),
        side_to_type("side").alias("type"),
        "market", "account_id", F.col("detail").alias("data"), "attempt_id")
    winner = F.min_by(F.struct("type", "market", "account_id", "data"), "attempt_id")
    return rows.groupBy("uuid").agg(winner.alias("_w")).select("uuid", "_w.*")


def rejected_orders(results: DataFrame, reg_date) -> DataFrame:
    """Rejected attempts per account, local day and error name."""
    return results.where(F.col("response.error").isNotNull()).groupBy(
        "account_id", reg_date.alias("reg_date"),
        F.col("response.error.name").alias("error_name"),
    ).agg(F.count(F.lit(1)).alias("n"))


def reconcile(results: DataFrame, journal: DataFrame) -> DataFrame:
    """uuids accepted but missing from the journal, and journal uuids with no attempt."""
    accepted = accepted_attempts(results).groupBy(F.col("response.uuid").alias("uuid")).agg(
        F.min_by(F.struct("account_id", "market"), "attempt_id").alias("a"))
    stored = first_per_uuid(journal).select(
        "uuid", F.struct("account_id", "market").alias("j"))
    both = accepted.join(stored, "uuid", "full_outer")
    return both.where(F.col("a").isNull() | F.col("j").isNull()).select(
        "uuid",
        F.when(F.col("j").isNull(), "missing_in_journal").otherwise("unknown_attempt")
        .alias("status"),
        F.coalesce("a.account_id", "j.account_id").alias("account_id"),
        F.coalesce("a.market", "j.market").alias("market"),
    )
