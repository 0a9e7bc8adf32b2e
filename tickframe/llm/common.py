"""Table access, staging and text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import run_dir

#: Words of normalised text: runs of anything but ASCII punctuation, space and control characters.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps start from files.

    The files outlive lost executors and cut the plan's lineage.
    """
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: Column) -> Column:
    """The normalised words of ``text``, each followed by one space; empty for null or no word."""
    spaced = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), WORD_GAP, " ")
    return F.concat(F.trim(spaced), F.when(F.trim(spaced) == "", "").otherwise(" "))


def word_count(spaced: Column) -> Column:
    """Number of words in a ``spaced_words`` value."""
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))).cast("long")


def hash_split(key: Column, folds: int) -> Column:
    """CRC-32 of the key's text modulo ``folds``: a split that never changes between runs."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds
