"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its typical n-grams.  The filters share
their hash functions and are stored side by side, one bit per language in each
slot, so one lookup returns up to 63 languages that may hold an n-gram.  Per
language, the hits of a text's n-grams are counted and the hits expected by
chance taken off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.common import hash_split, read_table, staged

GRAM_SIZES = (3, 4)
SLOT_BITS = 20
#: Training rows of each language, picked by hash; more add little to n-gram statistics.
FIT_ROWS = 5_000
#: Languages whose bits share a long; further ones have longs of their own.
BLOCK = 63
#: Characters whose n-grams are hashed and looked up at once.
PART_CHARS = 1 << 18
#: N-grams of a language counted together before they are handed on.
COUNTED_GRAMS = 1 << 22
#: A language holds an n-gram if its relative frequency there is at least this share of the highest.
MIN_SHARE = 0.25
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def gram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a text's lower-cased words, each word between spaces.

    They come in parts of bounded size, so a long text takes little more than itself.
    """
    letters = _NO_LETTERS.sub(" ", text or "").strip().lower()
    if not any(map(str.isalpha, letters)):  # fractions and the like are word characters, too
        return
    letters = f" {letters} "
    for start in range(0, len(letters), PART_CHARS):
        part = letters[start:start + PART_CHARS + max(GRAM_SIZES) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        for n in GRAM_SIZES:
            count = min(PART_CHARS, len(codes) - n + 1)  # n-grams that start in this part
            if count > 0:
                value = np.full(count, n, np.uint64)
                for i in range(n):
                    value = (value ^ codes[i:count + i]) * _MIX[0]
                    value ^= value >> np.uint64(29)
                yield value


def slots_of(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both filter positions of each n-gram."""
    shift = np.uint64(64 - SLOT_BITS)
    return (grams * _MIX[0]) >> shift, (grams * _MIX[1]) >> shift


@dataclass(frozen=True)
class LanguageFilters:
    """``slots``: a row per ``BLOCK`` languages, one bit each; ``chance``: each language's share of n-grams that hit by chance."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with most hits and its share of all languages' hits."""
        hits, total = np.zeros(len(self.languages), np.int64), 0
        for grams in gram_hashes(text):
            first, second = slots_of(grams)
            held = [block[first] & block[second] for block in self.slots]
            hits += [np.count_nonzero(held[i // BLOCK] & np.uint64(1 << i % BLOCK)) for i in range(len(hits))]
            total += len(grams)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        hits = np.maximum((hits - total * self.chance) / (1 - self.chance), 0)
        best = int(hits.argmax())
        return self.languages[best], float(hits[best] / hits.sum()) if hits.any() else 0.0


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(lang: str, parts: list[np.ndarray]) -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)),
                                           pa.array(n, pa.int64())], ["lang", "gram", "n"])

    for batch in batches:
        held: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for grams in gram_hashes(text.as_py()):
                held.setdefault(lang, []).append(grams)
                sizes[lang] = sizes.get(lang, 0) + len(grams)
                if sizes[lang] >= COUNTED_GRAMS:
                    yield counted(lang, held.pop(lang))
                    sizes[lang] = 0
        for lang, parts in held.items():
            yield counted(lang, parts)


def _gram_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = np.concatenate(slots_of(batch.column(0).to_numpy().view(np.uint64))).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.tile(batch.column(1).to_numpy(), 2))],
                                         ["slot", "number"])


def fit_filters(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageFilters:
    """Learn from ``text`` and non-null ``lang`` of about ``fit_rows`` rows a language, picked by the hash of the text.

    A language with fewer rows is used whole, however rare it is.  Only the
    filters, at most one row a slot and block of languages, come to the driver.
    """
    labelled = labelled.where("lang is not null")
    sizes = dict(sorted(labelled.groupBy("lang").count().collect()))
    names = tuple(sizes)
    slots = np.zeros((-(-len(names) // BLOCK), 1 << SLOT_BITS), np.uint64)
    if not names:
        return LanguageFilters((), slots, np.zeros(0))
    spark = labelled.sparkSession
    limits = spark.createDataFrame([(x, int(min(1.0, fit_rows / n) * (1 << 40))) for x, n in sizes.items()],
                                   "lang string, below long")
    picked = (labelled.join(F.broadcast(limits), "lang")  # a row per language
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("below")))
    counts = staged(spark, picked.select("lang", "text").mapInArrow(_gram_counts, "lang string, gram long, n long")
                    .groupBy("gram", "lang").agg(F.sum("n").alias("n")), "gram-counts")  # read twice, counted once
    totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
    numbers = spark.createDataFrame([(x, i, float(totals.get(x) or 1)) for i, x in enumerate(names)],
                                    "lang string, number int, total double")
    same = Window.partitionBy("gram")
    held = (counts.join(F.broadcast(numbers), "lang").withColumn("rate", F.col("n") / F.col("total"))
            .withColumns({"top": F.max("rate").over(same), "everywhere": F.sum("n").over(same)})
            .where((F.col("everywhere") > 1) & (F.col("rate") >= F.col("top") * MIN_SHARE)))
    bit = F.expr(f"shiftleft(1L, number % {BLOCK})")
    rows = (held.select("gram", "number").mapInArrow(_gram_slots, "slot long, number int")
            .groupBy("slot", F.expr(f"number div {BLOCK}").alias("block")).agg(F.bit_or(bit).alias("languages")).toPandas())
    slots[rows["block"].to_numpy(), rows["slot"].to_numpy()] = rows["languages"].to_numpy().astype(np.uint64)
    full = np.array([np.mean(slots[i // BLOCK] >> np.uint64(i % BLOCK) & np.uint64(1)) for i in range(len(names))])
    return LanguageFilters(names, slots, full ** 2)


def with_language(spark: SparkSession, docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``language``: a struct of ``lang_pred`` and ``score`` (0 to 1).

    A null text and one without a letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(filters)  # 8 bytes a slot and block of languages

    @F.pandas_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang_pred", "score"])

    return docs.withColumn("language", language("text"))


def predict_languages(spark: SparkSession, docs: DataFrame, folds: int = 4, held_out: int = 2,
                      fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row.

    Rows whose hashed ``doc_id`` falls in the held-out fold are never learned from;
    a null ``doc_id`` hashes as the empty text.
    """
    out = hash_split(F.col("doc_id"), folds) == held_out
    filters = fit_filters(docs.where(~out).select("lang", "text"), fit_rows)
    return with_language(spark, docs.select("doc_id", "text"), filters).select(
        "doc_id", out.alias("held_out"), "language.lang_pred", "language.score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``docs`` without the rows whose language cannot be told; learns from the same rows as ``predict_languages``."""
    out = hash_split(F.col("doc_id"), folds) == held_out
    filters = fit_filters(docs.where(~out).select("lang", "text"))
    rows = with_language(spark, docs.select(F.struct("*").alias("row"), "text"), filters)  # any column name may be taken
    return rows.where(F.col("language.lang_pred") != UNDETERMINED).select("row.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text of the ``documents`` table."""
    return predict_languages(spark, read_table(spark, root, "documents"))
