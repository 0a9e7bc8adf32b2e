"""Prepare a training corpus: five filtering and sampling stages over ``documents``.

Each stage takes all documents its predecessor kept, drops what it rejects and
hands on whole rows; the last one decides how many words the mix takes of each.
``run`` writes every stage's result as Parquet, so a lost executor costs at most
the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm.common import read_table, staged
from tickframe.llm.contamination import remove_contaminated
from tickframe.llm.language import keep_known_languages
from tickframe.llm.mixing import mix_documents
from tickframe.llm.simhash import keep_first
from tickframe.llm.toxicity import drop_toxic


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_known_languages(spark, docs)


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents predicted toxic; learns from the ``labels`` table."""
    return drop_toxic(spark, docs, read_table(spark, root, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_first(spark, docs)


def not_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents, some several times over, until sources have their target weights."""
    return mix_documents(spark, docs)


STAGES = [
    ("language", known_languages),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("benchmark_passages", not_contaminated),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The mixed corpus of the ``documents`` table in ``root``: its columns and ``mix_words``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, root), name)
    return docs
