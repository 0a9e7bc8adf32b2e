"""Toxic documents by compression distance to two trained dictionaries.

One zstandard dictionary is trained on ordinary text, one on the words that set
toxic text apart.  A window is one word with marked boundaries: where the toxic
dictionary holds it whole it shrinks to a single match, and if the ordinary
dictionary needs more bytes, the window counts as toxic.  The byte thresholds
and what a number of toxic windows means are calibrated on the labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import hash_split, read_table

#: Rows of each label to learn from, picked by hash.
FIT_ROWS = 8_000
ORDINARY_BYTES, TOXIC_BYTES = 1 << 16, 1 << 11
#: A word sets toxic text apart if it is in this share of toxic texts and so many times rarer elsewhere.
MIN_SHARE, MIN_TEXTS, MIN_RATIO = 0.015, 5, 20
#: Windows counted apart when turning their number into a score.
MOST_WINDOWS = 3
KNOWN_WORDS = 500_000

_WORDS = re.compile(r"[^\W\d_]+")
_EDGE = "\0\0\0"
#: Follows each window and is in both dictionaries: matches are not looked for in a text's last bytes.
_TAIL = b"#0123456789abcdefghijklmnopqrstuvwxyz#"


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def _marked(words) -> bytes:
    return (_EDGE + _EDGE.join(words) + _EDGE).encode("utf-8", "replace")


def _trained(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary; where the samples are too few to train on, their own last bytes."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _compressor(dictionary: bytes):
    """Bytes that a short text takes beside ``dictionary``, its entropy tables unused so literals cost whole bytes."""
    data = zstandard.ZstdCompressionDict(dictionary + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        compression_level=3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0,
        min_match=4, strategy=zstandard.STRATEGY_GREEDY, window_log=18, hash_log=17, chain_log=17, search_log=6)
    compress = zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress
    bare = len(compress(_TAIL))
    return lambda window: len(compress(window + _TAIL)) - bare


@dataclass
class ToxicityModel:
    """Both dictionaries, the byte thresholds of a toxic window, and the score by number of windows."""

    ordinary: bytes
    toxic: bytes
    most_bytes: int = 3
    least_gain: int = 1
    scores: tuple[float, ...] = (0.0,) * (MOST_WINDOWS + 1)
    known: dict[str, bool] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")} | {"known": {}}

    def lengths(self, word: str) -> tuple[int, int]:
        """Compressed bytes of a word's window with the ordinary and the toxic dictionary."""
        if "_sizes" not in self.__dict__:
            self._sizes = _compressor(self.ordinary), _compressor(self.toxic)
        window = _marked([word])
        return self._sizes[0](window), self._sizes[1](window)

    def is_toxic(self, word: str) -> bool:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            ordinary, toxic = self.lengths(word)
            found = self.known[word] = toxic <= self.most_bytes and ordinary - toxic >= self.least_gain
        return found

    def score(self, text: str | None) -> float:
        """0 to 1; distinct words of the whole text count, an empty text has none."""
        return self.scores[min(MOST_WINDOWS, sum(map(self.is_toxic, set(words_of(text)))))]


def train(rows: list[tuple[str | None, int]], weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Fit on texts with labels (1: toxic); ``weights`` says how many rows each ordinary and each toxic one stands for."""
    texts, n = (Counter(), Counter()), Counter(label for _, label in rows)
    for text, label in rows:
        texts[label].update(set(words_of(text)))
    least = max(MIN_TEXTS, MIN_SHARE * n[1])
    telling = {w for w, k in texts[1].items()
               if k >= least and k * max(n[0], 1) > MIN_RATIO * (texts[0][w] + 0.5) * n[1]}
    if not telling:
        rate = n[1] * weights[1] / max(1.0, n[0] * weights[0] + n[1] * weights[1])
        return ToxicityModel(b"", b"", most_bytes=-1, scores=(rate,) * (MOST_WINDOWS + 1))
    samples = [_marked(w for w in words_of(text) if w in telling) for text, label in rows if label]
    model = ToxicityModel(_trained(ORDINARY_BYTES, [_marked(words_of(t)) for t, label in rows if not label]),
                          _trained(TOXIC_BYTES, [s for s in samples if len(s) > 2 * len(_EDGE)] * 8))

    # Bytes of every word that could pass the widest thresholds, then the thresholds with the fewest errors.
    sizes = {w: s for w in texts[0] | texts[1] if (s := model.lengths(w))[1] <= 4 and s[0] > s[1]}
    held = [([sizes[w] for w in set(words_of(text)) if w in sizes], label) for text, label in rows]

    def windows(most: int, gain: int) -> list[int]:
        return [min(MOST_WINDOWS, sum(t <= most and o - t >= gain for o, t in found)) for found, _ in held]

    def errors(limits: tuple[int, int]) -> float:
        return sum(weights[label] * ((k > 0) != label) for k, (_, label) in zip(windows(*limits), held))

    model.most_bytes, model.least_gain = min(((t, g) for t in (3, 4) for g in (1, 2, 3, 4)), key=errors)
    count = Counter(zip(windows(model.most_bytes, model.least_gain), (label for _, label in held)))
    found = [(count[k, 0] * weights[0], count[k, 1] * weights[1]) for k in range(MOST_WINDOWS + 1)]
    rates = [(toxic + 0.5) / (ordinary + toxic + 1) for ordinary, toxic in found]
    model.scores = tuple(max(rates[:k + 1]) for k in range(len(rates)))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                 fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from about ``fit_rows`` documents of each label outside the held-out fold, picked by hash.

    A label with fewer is used whole, however rare it is.  That sample, whose size
    does not grow with the input, is all that comes to the driver; its ids go to the
    documents, so no text is shuffled to find it.
    """
    marks = labels.where("toxic in (0, 1)").where(hash_split(F.col("doc_id"), folds) != held_out)
    marks = marks.groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    sizes = dict(marks.groupBy("_toxic").count().collect())
    shares = [min(1.0, fit_rows / sizes.get(label, 1)) for label in (0, 1)]
    share = F.when(F.col("_toxic") == 1, shares[1]).otherwise(shares[0])
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * (1 << 40))
    rows = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "_toxic").collect()
    return train(sorted(((r[0] or "", int(r[1])) for r in rows)), (1 / shares[0], 1 / shares[1]))


def _scores(spark: SparkSession, model: ToxicityModel):
    shared = spark.sparkContext.broadcast(model)  # two dictionaries of fixed size

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return score(F.col("text"))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int = 5,
                   held_out: int = 0) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 at a score of 0.5 or more) of every row.

    Null and empty texts have the score of a text without toxic windows.
    """
    model = fit_toxicity(docs, labels, folds, held_out)
    return (docs.select("doc_id", (hash_split(F.col("doc_id"), folds) == held_out).alias("held_out"),
                        _scores(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted toxic; all columns stay."""
    return (docs.select(F.struct("*").alias("row"), _scores(spark, fit_toxicity(docs, labels)).alias("toxicity"))
            .where("toxicity < 0.5").select("row.*"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text of the ``documents`` table."""
    return score_toxicity(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"))
