"""Mix sources to target weights by whole random epochs and an exact cut.

Every document gets a hash-random key.  A source's documents in key order are a
random permutation of it; the mix takes as many whole passes as its budget
holds and cuts one more pass at the exact word.  The running word count comes
from two levels of sums, over key ranges and inside them, so a source with a
third of all rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.common import read_table, staged

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: Mean rows of a key range.
RANGE_ROWS = 5_000


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` words to one row per source (``source``, ``source_size``).

    The targets share the size of all sources by weight; weights repeat over the
    sources in name order, null last.  A target stops at ``max_epochs`` times its
    source; the excess goes to the others by weight.  Sources that stop are those
    with the least room per weight: as they are taken out in that order, the others'
    level (words per weight) rises up to the right one and then falls.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    room = Window.orderBy("room", F.col("source").isNull(), "source")
    before = room.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    cap = F.col("source_size") * max_epochs
    return (totals.withColumn("weight", weight).withColumn("room", cap / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
            .withColumn("heavy", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.col("heavy"))
            .withColumn("target", F.least(cap.cast("double"), F.max("level").over(every) * F.col("weight")))
            .select("source", "source_size", "n_rows", "target"))


def take_words(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS,
               max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``doc_id``, ``source``, ``text_hash``, ``size``, ``source_size``, ``target``, ``taken`` per document.

    ``taken`` counts words with repeats: ``size`` for each whole pass, and in the
    last pass ``size``, nothing, or for the one document at the cut a part.
    Repeated rows count one by one.  Null texts have size 0, null sources are one
    source.
    """
    sizes = staged(spark, docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "source", F.xxhash64("text")).alias("key")), "sizes")
    totals = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows")),
                            weights, max_epochs).withColumnRenamed("source", "_source")
    ranges = F.ceil(F.col("n_rows") / RANGE_ROWS)
    placed = (sizes.join(totals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("range", F.floor((F.shiftrightunsigned("key", 1) / F.lit(2.0 ** 63)) * ranges)))
    starts = (placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .withColumn("start", F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words"))
              .select(F.col("source").alias("_source"), F.col("range").alias("_range"), "start"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "text_hash")
    budget = F.round("target").cast("long")
    rest = F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0)
    return (placed.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
            .withColumn("part", F.greatest(F.lit(0), F.least("size", rest - (F.col("start") + F.col("end") - F.col("size")))))
            .select("doc_id", "text_hash", "source", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + F.col("part")).cast("long").alias("taken")))


def mix_documents(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                  max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents that the mix takes, with all their columns and ``mix_words``.

    ``mix_words`` is the number of words to read from the document, over the text
    again and again; documents of which the mix takes nothing are left out.  Rows that
    repeat share what it takes of them evenly.  A column of that name is replaced.
    """
    taken = (take_words(spark, docs, weights, max_epochs)
             .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"))
             .agg(F.round(F.avg("taken")).cast("long").alias("words")).where("words > 0"))
    same = (docs["doc_id"].eqNullSafe(taken["_id"]) & docs["source"].eqNullSafe(taken["_source"])
            & (F.xxhash64(docs["text"]) == taken["_hash"]))
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns if c != "mix_words"], taken["words"].alias("mix_words"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the whole ``documents`` table takes from each document."""
    return take_words(spark, read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
