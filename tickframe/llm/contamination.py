"""Find and remove benchmark passages in training documents.

A benchmark item is a set of windows of 13 consecutive normalised words (a
shorter item is one window).  A window that stands in a document covers one of
the document's fixed, non-overlapping grams of about half a window, so only
those grams are probed against the benchmark's grams; where one hits, the exact
windows around it are compared.  Windows of a few words are looked up as they are,
so a very short item does not shrink everyone's grams.  Everything is Spark SQL
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table, spaced_words, staged, word_count

WINDOW = 13
#: A document is contaminated when at least one word in this many is hit.
MIN_SHARE = 20
#: Benchmark grams are broadcast up to this many (some 100 bytes each), else shuffled.
BROADCAST_ROWS = 500_000


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _document_key() -> list[Column]:
    """Names a document's content, so repeated rows count once and clashing ids stay apart."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id``, ``size`` in words and ``passage`` of every window."""
    words = F.split(F.rtrim(spaced_words(F.col("text"))), " ")
    return (benchmark.select("item_id", words.alias("words")).where("words[0] != ''")
            .select("item_id", "words", F.least(F.size("words"), F.lit(window)).alias("size"))
            .select("item_id", "size", "words", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("at"))
            .select("item_id", "size", _joined(F.slice("words", F.col("at"), F.col("size"))).alias("passage")).distinct())


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``text_hash``, ``at`` (first word, from 0), ``size``, ``item_id`` of every occurrence."""
    windows = benchmark_windows(benchmark, window)
    sizes = {r[0]: r[1] for r in windows.groupBy("size").count().collect()}  # at most ``window`` rows
    short = {s: n for s, n in sizes.items() if 2 * s <= window}
    found = [search(docs, windows.where(F.col("size").isin(*part)), part, window)
             for search, part in ((_short_hits, short), (_long_hits, {s: n for s, n in sizes.items() if s not in short})) if part]
    if not found:
        return docs.select(*_document_key(), F.lit(0).alias("at"), F.lit(0).alias("size"),
                           F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id")).where("false")
    return reduce(DataFrame.union, found)


def _short_hits(docs: DataFrame, windows: DataFrame, sizes: dict[int, int], window: int) -> DataFrame:
    """Every run of as many words as a short window has, looked up among these."""
    def runs(size: int) -> Column:
        starts = F.expr(f"if(size(words) >= {size}, sequence(0, size(words) - {size}), array())")
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"),
                                                      _joined(F.slice("words", i + 1, size)).alias("passage")))

    return (docs.select(*_document_key(), F.split(F.rtrim(spaced_words(F.col("text"))), " ").alias("words"))
            .select("doc_id", "text_hash", F.explode(F.flatten(F.array(*map(runs, sorted(sizes))))).alias("x")).select("doc_id", "text_hash", "x.*")
            .join(_small(windows, sum(sizes.values())), ["size", "passage"])
            .select("doc_id", "text_hash", "at", "size", "item_id").distinct())


def _long_hits(docs: DataFrame, windows: DataFrame, sizes: dict[int, int], window: int) -> DataFrame:
    step, total = (min(sizes) + 1) // 2, sum(sizes.values())
    words = F.split("passage", " ")
    grams = (windows.select(F.explode(F.transform(
        F.expr(f"sequence(1, size - {step} + 1)"), lambda i: _joined(F.slice(words, i, step)))).alias("gram")).distinct())

    # Every step-th gram of a document with the words within a window's reach on both sides.
    reach = window - step
    around = (docs.select(*_document_key(), F.split(F.rtrim(spaced_words(F.col("text"))), " ").alias("words"))
              .where(f"size(words) >= {min(sizes)}")
              .select("doc_id", "text_hash", F.explode(F.transform(
                  F.expr(f"sequence(0, size(words) - {step}, {step})"),
                  lambda i: F.struct(i.alias("at"), F.greatest(i - reach, F.lit(0)).alias("start"),
                                     F.slice("words", F.greatest(i - reach, F.lit(0)) + 1,
                                             i + window - F.greatest(i - reach, F.lit(0))).alias("words")))).alias("x"))
              .select("doc_id", "text_hash", "x.*")
              .withColumn("gram", _joined(F.slice("words", F.col("at") - F.col("start") + 1, step))))
    near = around.join(_small(grams, total * (window - step + 1)), "gram", "left_semi")
    starts = F.explode(F.expr("sequence(1, size(words) - size + 1)"))
    passages = (near.withColumn("size", F.explode(F.array(*[F.lit(s) for s in sorted(sizes)])))
                .where("size(words) >= size").withColumn("i", starts)
                .select("doc_id", "text_hash", (F.col("start") + F.col("i") - 1).alias("at"), "size",
                        _joined(F.slice("words", F.col("i"), F.col("size"))).alias("passage")))
    return (passages.join(_small(windows, total), ["size", "passage"])
            .select("doc_id", "text_hash", "at", "size", "item_id").distinct())


def _covered(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Words inside any hit and items hit, per document; a word under several windows counts once."""
    found = staged(docs.sparkSession, hits(docs, benchmark, window), "benchmark-hits")  # read twice, found once
    spans = found.groupBy("doc_id", "text_hash", "at").agg(F.max("size").alias("size"))
    words = (spans.select("doc_id", "text_hash", F.explode(F.expr("sequence(at, at + size - 1)")).alias("word"))
             .distinct().groupBy("doc_id", "text_hash").agg(F.count("*").alias("n_hit")))
    items = (found.select("doc_id", "text_hash", "item_id").distinct().groupBy("doc_id", "text_hash")
             .agg(F.count("*").alias("n_items"),
                  F.array_join(F.sort_array(F.collect_list(F.col("item_id").cast("string"))), ",").alias("items")))
    return (words.join(items.withColumnRenamed("doc_id", "_id"),
                       (F.col("doc_id").eqNullSafe(F.col("_id"))) & (words["text_hash"] == items["text_hash"]))
            .select("doc_id", words["text_hash"], "n_hit", "n_items", "items"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  min_share: int = MIN_SHARE) -> DataFrame:
    """One row per document with the words and items that benchmark windows hit.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of
    the sorted item ids, comma-joined; of the empty text without a hit) and
    ``contaminated`` (at least one word in ``min_share`` is hit).  Null texts have
    no words, repeated rows keep a row each, other columns are ignored.
    """
    sized = docs.select(*_document_key(), word_count(spaced_words(F.col("text"))).alias("n_words"))
    found = _covered(docs, benchmark, window).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (sized.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce("items", F.lit("")).cast("binary"), 256).alias("items_sha256"),
                    ((n_hit > 0) & (n_hit * min_share >= F.col("n_words"))).alias("contaminated")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        min_share: int = MIN_SHARE) -> DataFrame:
    """``docs`` without the documents that ``contamination`` marks; all columns stay."""
    sized = word_count(spaced_words(docs["text"]))
    bad = (_covered(docs, benchmark, window)
           .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("n_hit").alias("_hit")))
    same = docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_hash"])
    return docs.join(bad, same & (bad["_hit"] * min_share >= sized), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of the whole ``documents`` table."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
