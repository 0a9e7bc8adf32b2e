"""Exact token counts of whole documents without tokenising every document.

A subword vocabulary whose pieces hold white space only at their start never
merges across the gap before a word, so a text's token count is the sum over
its pre-tokens (a word with the spaces before it, or a line break).  Pre-tokens
repeat heavily, so each distinct one is encoded once.  The piece counts go back to
the blocks of documents they came from and meet the pre-token frequencies there,
so every document is summed in one place.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table

TOKEN_LIMIT = 4096
#: A pre-token: spaces and what follows up to the next space or line break, a line break, or trailing spaces.
PRE_TOKEN = re.compile("[ ▁]*[^ ▁\n]+|\n|[ ▁]+")
#: Documents handled together: up to so many characters, the last text whole, and so many rows.
BLOCK_CHARS, BLOCK_ROWS = 1 << 25, 1 << 16


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check_vocabulary(path: str) -> None:
    """Refuse a vocabulary whose pieces could join two pre-tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    joins = re.compile("[^▁]▁|\n")
    if any(joins.search(model.id_to_piece(i)) for i in range(model.get_piece_size())) or \
            model.normalize("a  ﬁ\n") != "▁a▁▁ﬁ\n":
        raise ValueError(f"token counts of {path} are not sums over words")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in blocks of bounded size; the first column names a block by its first row."""
    held, chars = [], 0
    for batch in batches:
        start = 0
        for i, n in enumerate(batch.column("n_chars").to_pylist()):
            if chars > BLOCK_CHARS or sum(map(len, held)) + i - start == BLOCK_ROWS:
                yield pa.Table.from_batches([*held, batch.slice(start, i - start)])
                held, chars, start = [], 0, i
            chars += n
        held.append(batch.slice(start))
    if any(map(len, held)):
        yield pa.Table.from_batches(held)


def _pre_tokens(block: pa.Table) -> Iterator[list[str]]:
    """The pre-tokens of each text in order."""
    return (PRE_TOKEN.findall(" " + text) if (text := x.as_py()) else [] for x in block["text"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pre-tokens of each block, numbered as they first appear."""
    for block in _blocks(batches):
        words = list(dict.fromkeys(chain.from_iterable(_pre_tokens(block))))
        yield pa.RecordBatch.from_arrays([pa.array([block["row"][0].as_py()] * len(words), pa.int64()),
                                          pa.array(range(len(words)), pa.int32()), pa.array(words, pa.string())],
                                         ["block", "at", "word"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its documents, and for each pre-token, as ``_words`` numbers them, who holds it how often.

    ``held`` has the number of entries of each pre-token, ``docs`` the place in the
    block and ``times`` the frequency of each entry; one above 255 takes several.
    """
    for block in _blocks(batches):
        where: dict[str, list[int]] = defaultdict(list)
        for doc, words in enumerate(_pre_tokens(block)):
            counts: dict[str, int] = {}
            for word in words:
                counts[word] = counts.get(word, 0) + 1
            for word, n in counts.items():
                while n > 255:
                    where[word] += (doc, 255)
                    n -= 255
                where[word] += (doc, n)
        held = np.fromiter((len(x) // 2 for x in where.values()), np.uint32, len(where))
        entries = np.fromiter(chain.from_iterable(where.values()), np.uint16, 2 * int(held.sum()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([block["row"][0].as_py()], pa.int64()),
             *(pa.ListArray.from_arrays([0, len(block)], block[c].combine_chunks()) for c in ("doc_id", "n_bytes")),
             *(pa.array([x.tobytes()], pa.binary()) for x in (held, entries[::2], entries[1::2].astype(np.uint8)))],
            ["block", "doc_ids", "n_bytes", "held", "docs", "times"])


def _piece_counts(model: sentencepiece.SentencePieceProcessor, words: list[str]) -> np.ndarray:
    """Number of pieces of each pre-token.

    The tokenizer puts a space before whatever it encodes.  It stands in for a
    pre-token's own first space; other pre-tokens follow a line break, which
    merges with nothing, and the two pieces before them are taken off.
    """
    bare = [w[0] not in " ▁" for w in words]
    found = model.encode(["\n" + w if b else w[1:] for w, b in zip(words, bare)], num_threads=1)
    return np.array([len(x) - 2 * b or 1 for x, b in zip(found, bare)], np.int64)


def _encoded(vocabulary: bytes):
    """Piece counts of pre-tokens sorted by text, each encoded once, packed by the block they go back to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        for batch in batches:
            if not len(batch):
                continue
            words = batch.column("word").dictionary_encode()
            pieces = _piece_counts(model, words.dictionary.to_pylist())[words.indices.to_numpy()].astype(np.uint32)
            block, at = batch.column("block").to_numpy(), batch.column("at").to_numpy()
            order = np.argsort(block, kind="stable")
            blocks, starts = np.unique(block[order], return_index=True)
            packed = ([x.tobytes() for x in np.split(values[order], starts[1:])] for values in (at, pieces))
            yield pa.RecordBatch.from_arrays([pa.array(blocks), *(pa.array(x, pa.binary()) for x in packed)],
                                             ["block", "at", "pieces"])
    return run


def _summed(block: pa.Table, encoded: pa.Table) -> pa.Table:
    """Tokens of a block's documents: frequencies times piece counts."""
    def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    held = unpacked(block, "held", np.uint32)
    pieces = np.zeros(len(held), np.int64)
    pieces[unpacked(encoded, "at", np.int32)] = unpacked(encoded, "pieces", np.uint32)
    doc_ids, n_bytes = (block[c].combine_chunks().flatten() for c in ("doc_ids", "n_bytes"))
    tokens = np.bincount(unpacked(block, "docs", np.uint16), unpacked(block, "times", np.uint8) * np.repeat(pieces, held),
                         len(doc_ids))
    return pa.table({"doc_id": doc_ids, "n_bytes": n_bytes, "n_tokens": tokens.astype(np.int64)})


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    Null and empty texts have no tokens; repeated rows and null ids keep their
    own rows, other columns are ignored.  ``docs`` is read twice and must give
    its rows in the same order both times, as stored tables do.
    """
    path = vocabulary or default_vocabulary()
    check_vocabulary(path)
    with open(path, "rb") as file:
        model = file.read()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text",
                       F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), "doc_id",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = (rows.select("row", "text", "n_chars").mapInArrow(_words, "block long, at int, word string")
               .repartition("word").sortWithinPartitions("word")
               .mapInArrow(_encoded(model), "block long, at binary, pieces binary"))
    blocks = rows.mapInArrow(_frequencies, f"block long, doc_ids array<{id_type}>, n_bytes array<long>, "
                                           "held binary, docs binary, times binary")
    return (blocks.groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(_summed, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(spark, read_table(spark, root, "documents"))
