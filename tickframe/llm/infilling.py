"""Turn documents into fill-in-the-middle examples that models learn to complete.

A text is cut at two of its units' borders, lines by default, and its middle is moved
behind the rest.  One match of the repeated unit keeps every repetition, so the ends
of that group are all the places where the text can be cut.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table

LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, how many are cut, and how many of those have the suffix first.
CUT_SHARE, SUFFIX_FIRST_SHARE = 100, 50
SEED = 7
#: Repetitions that one match can keep; a text that may hold more takes further matches.
MOST_UNITS = 1_000_000


def draws(key: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that a document's key always gets."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


class Units:
    """Places where a text can be cut: the ends of a repeated unit."""

    def __init__(self, unit: str):
        self.all = regex.compile(f"({unit})*+")
        self.some = regex.compile(f"({unit}){{1,{MOST_UNITS}}}+")

    def ends(self, text: str) -> Sequence[int]:
        if len(text) <= MOST_UNITS:
            return self.all.fullmatch(text).ends(1)
        found = array("q")
        while not found or found[-1] < len(text):
            found.extend(self.some.match(text, found[-1] if found else 0).ends(1))
        return found


def rearrange(text: str, h: list[int], units: Units, cut_share: int = CUT_SHARE,
              suffix_first_share: int = SUFFIX_FIRST_SHARE) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the example."""
    ends = units.ends(text)
    n = len(ends)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h[2] % 100 >= cut_share:
        return n, "plain", None, None, text
    first, second = (ends[k - 1] if k else 0 for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    if h[3] % 100 < suffix_first_share:
        return n, "spm", first, second - first, suffix + prefix + middle
    return n, "psm", first, second - first, prefix + suffix + middle


def _examples(unit: str, seed: int, cut_share: int, suffix_first_share: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = Units(unit)
        for batch in batches:
            found = [rearrange(text.as_py() or "", draws(key.as_py(), seed), units, cut_share, suffix_first_share)
                     for key, text in zip(batch.column("doc_id"), batch.column("text"))]
            n, form, prefix, middle, output = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def infilling_examples(docs: DataFrame, unit: str = LINE, seed: int = SEED, cut_share: int = CUT_SHARE,
                       suffix_first_share: int = SUFFIX_FIRST_SHARE) -> DataFrame:
    """One example per document: ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` for a
    text left as it is: an empty one, one that holds a mark, or one that was not drawn.
    The draws depend on ``doc_id`` and ``seed`` alone.  ``unit`` must match every text when
    repeated.  A null text is an empty one; repeated rows and null ids keep their rows,
    and other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _examples(unit, seed, cut_share, suffix_first_share),
        f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text an example was made from.  A text that was cut holds no mark, so the first one of each kind is ours."""
    def between(start: str, end: str | None) -> Column:
        begin = F.locate(start, output) + len(start)
        return F.substring(output, begin, (F.locate(end, output) if end else F.length(output) + 1) - begin)

    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(output))


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of the example and of the restored text of every document in ``documents``."""
    return infilling_examples(read_table(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
