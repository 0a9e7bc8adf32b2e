"""Pack whole documents into token sequences of one length with next to no padding.

A document's tokens first give as many full sequences as they hold.  What is left
over is dealt into random groups, each packed on its own by first-fit decreasing: the
longest piece first, into the first sequence with room, which a tournament tree over
the free room finds in logarithmic time.  Gaps that stay open are closed by cutting
pieces of the emptiest sequences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm.common import read_table, staged

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Left-over pieces packed together, each shorter than a sequence.
GROUP_PIECES = 4096
#: A gap of fewer tokens is padded: a fragment that short is not worth a cut.
LEAST_CUT = 16
#: Bytes of text encoded at once; a longer text is read in slices that end at white space.
BLOCK_BYTES = 1 << 23
#: Words kept with their ids, and words encoded in one call.
KNOWN_WORDS, JOINED_WORDS = 1 << 20, 100

_SPACE = re.compile(rb"[\t-\r ]")
#: Punctuation that ends a word always has tokens of its own.
_WORD_END = r"([a-z])([,.!?%&$*;:)]+)"
_BAR = " | "

#: Part of a piece: its number, where the part starts in it, and its tokens.
Part = tuple[int, int, int]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_vocabulary(vocabulary: str) -> None:
    """Refuse a vocabulary (the JSON text) that does not encode words apart from their case and surroundings."""
    model = Tokenizer.from_str(vocabulary)
    words = ["it's", "(a", ")", "12", "été", "|", "word", ",.."]
    alone = [model.encode(word, add_special_tokens=False).ids for word in words]
    if model.encode("IT'S \n(A) 12\tété | Word,..\n", add_special_tokens=False).ids != sum(alone, []) or len(alone[5]) != 1:
        raise ValueError("tokens of this vocabulary depend on white space or case")


class WordEncoder:
    """Token ids of texts; each distinct word is encoded once as long as it stays known."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.model = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}
        self.bar = np.array(self.model.encode(_BAR, add_special_tokens=False).ids, np.uint32)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words without bars, many at a time with bars between them."""
        lines = [_BAR.join(words[i:i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        for found in self.model.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(found.ids, np.uint32)
            ends = np.append(np.flatnonzero(ids == self.bar[0]), len(ids)) * 4
            data = ids.tobytes()
            yield from (data[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist()))

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        fresh = [word for word in words if word not in self.known]
        plain = [word for word in fresh if "|" not in word]
        self.known.update(zip(plain, self._encode_words(plain)))
        for word in fresh if len(plain) < len(fresh) else ():
            if "|" in word:
                self.known[word] = np.array(self.model.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        return [self.known[word] for word in words]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text; white space separates words and has no tokens of its own."""
        lower = pc.ascii_lower(pa.array(texts, pa.binary()).cast(pa.string()))
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, _WORD_END, r"\1 \2"))
        words = split.flatten().dictionary_encode()
        ids = self._ids(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        order = words.indices.to_numpy()
        lengths = sizes[order]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        # Each word's ids lie together in the table of distinct words; walk through them word by word.
        first = (np.cumsum(sizes) - sizes)[order]
        flat = np.frombuffer(b"".join(ids), np.uint32)[np.arange(ends[-1]) + np.repeat(first - ends[:-1], lengths)]
        cuts = ends[split.offsets.to_numpy()]
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]


_encoders: list[WordEncoder] = []


def encoder(vocabulary: str) -> WordEncoder:
    """This process's encoder: the words one task has met stay known to the next one."""
    if not _encoders or _encoders[0].vocabulary != vocabulary:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks beside this one have the other cores
        _encoders[:] = [WordEncoder(vocabulary)]
    return _encoders[0]


def _slices(text: bytes) -> Iterator[bytes]:
    at = 0
    while len(text) - at > BLOCK_BYTES:
        space = _SPACE.search(text, at + BLOCK_BYTES)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def _encoded(vocabulary: str, end_id: int, size: int):
    """Documents as pieces of ``size`` tokens, the last one shorter."""
    def pieces(batch: pa.RecordBatch, rows: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
        cut = [(row, start, x[start:start + size].astype("<u4").tobytes(), len(x))
               for row, x in zip(rows, ids) for start in range(0, len(x), size)]
        row, start, parts, tokens = zip(*cut)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(start, pa.int64()), pa.array(parts, pa.binary()),
             pa.array(tokens, pa.int64())], ["doc_id", "start", "ids", "doc_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], np.uint32)
        for batch in batches:
            rows, texts, held = [], [], 0
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or b""
                if len(text) > BLOCK_BYTES:
                    yield pieces(batch, [row], [np.concatenate([*(encode([x])[0] for x in _slices(text)), end])])
                    continue
                rows.append(row)
                texts.append(text)
                held += len(text)
                if held > BLOCK_BYTES:
                    yield pieces(batch, rows, [np.concatenate([x, end]) for x in encode(texts)])
                    rows, texts, held = [], [], 0
            if rows:
                yield pieces(batch, rows, [np.concatenate([x, end]) for x in encode(texts)])
    return run


def first_fit_decreasing(sizes: list[int], room: int) -> list[list[Part]]:
    """Bins of pieces, the largest placed first, each in the first bin that has room for it.

    Every node of the tree holds the most free room of the bins below it.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * leaves)
    bins: list[list[Part]] = [[] for _ in range(leaves)]
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = 1
        while at < leaves:
            at *= 2
            at += free[at] < sizes[piece]
        free[at] -= sizes[piece]
        bins[at - leaves].append((piece, 0, sizes[piece]))
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
    return [x for x in bins if x]


def _taken(source: list[Part], tokens: int) -> list[Part]:
    """Remove ``tokens`` tokens from the end of a bin; at most one piece is cut."""
    taken = []
    while tokens:
        piece, start, length = source.pop()
        part = min(length, tokens)
        if part < length:
            source.append((piece, start, length - part))
        taken.append((piece, start + length - part, part))
        tokens -= part
    return taken


def close_gaps(bins: list[list[Part]], room: int, least: int = LEAST_CUT) -> list[list[Part]]:
    """Fill gaps of ``least`` tokens or more from the emptiest bins.

    The one bin left over is cut into powers of two, which need no padding.
    """
    bins = sorted(bins, key=lambda x: -sum(length for *_, length in x))
    filled = [sum(length for *_, length in x) for x in bins]
    at, last = 0, len(bins) - 1
    while at < last:
        if room - filled[at] < least:
            at += 1
            continue
        moved = min(room - filled[at], filled[last])
        bins[at] += _taken(bins[last], moved)
        filled[at] += moved
        filled[last] -= moved
        last -= not filled[last]
    if room - filled[last] < least:
        return bins[:last + 1]
    return bins[:last] + [_taken(bins[last], 1 << bit) for bit in range(room.bit_length()) if filled[last] >> bit & 1]


def _packed(size: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["ids"].to_pylist()
        bins = close_gaps(first_fit_decreasing([len(x) // 4 for x in ids], size), size)
        out = []
        for number, parts in enumerate(bins):
            offset = 0
            for piece, start, length in parts:
                out.append((piece, start, ids[piece][4 * start:4 * (start + length)], number, offset))
                offset += length
        piece, start, part, number, offset = zip(*out)
        rows = rows.take(pa.array(piece))
        return pa.table({"doc_id": rows["doc_id"], "start": pc.add(rows["start"], pa.array(start, pa.int64())),
                         "ids": pa.array(part, pa.binary()), "doc_tokens": rows["doc_tokens"],
                         "sequence_id": pa.array([(key[0].as_py() << 32) + x for x in number], pa.int64()),
                         "offset": pa.array(offset, pa.int64())})
    return run


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, end_id: int = END_ID,
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's tokens before the piece, ``ids`` holds its token
    ids as little-endian unsigned 32-bit integers, ``doc_tokens`` is the document's
    length with the closing ``end_id``, and ``offset`` is the piece's place in
    ``sequence_id``.  Sequences have ``size`` tokens, up to 15 fewer where a gap was not
    worth a cut, or a power of two.  Null and empty texts are a lone ``end_id``;
    repeated rows are packed each, and other columns are ignored.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        model = file.read()
    check_vocabulary(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = staged(spark, docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _encoded(model, end_id, size), f"doc_id {id_type}, start long, ids binary, doc_tokens long"), "token-pieces")
    full = F.octet_length("ids") == 4 * size
    groups = -(-pieces.where(~full).count() // GROUP_PIECES) or 1
    whole = pieces.where(full).withColumns({"sequence_id": F.monotonically_increasing_id() * 2,
                                            "offset": F.lit(0).cast("long")})
    packed = (pieces.where(~full)
              .groupBy(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group"))
              .applyInArrow(_packed(size), f"doc_id {id_type}, start long, ids binary, doc_tokens long, "
                                           "sequence_id long, offset long")
              .withColumn("sequence_id", F.col("sequence_id") * 2 + 1))
    return whole.union(packed)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of the ``documents`` table lies, with a checksum of each piece's ids."""
    return pack_documents(spark, read_table(spark, root, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
