"""Read a landed feed from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.sources.schemas import FEEDS


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(root, name))
