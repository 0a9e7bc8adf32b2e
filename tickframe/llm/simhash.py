"""Near-duplicate documents by 64-bit similarity fingerprints and Golay-code keys.

A fingerprint takes the majority of the hashes of a text's word shingles, bit by
bit, so texts that share most shingles differ in few bits.  Fingerprints at most
three bits apart must be found without comparing all pairs:

* cut into four 16-bit segments, two such fingerprints agree in one segment;
* the other 48 bits form two halves, and one half differs in at most one bit;
* the perfect binary Golay code puts each 23-bit word within three bits of one
  codeword.  Words one bit apart decode to a common codeword once each word also
  lists the codewords next to its neighbours: one to six keys a word.

So an exact segment plus a codeword index of a half is a key that every pair in
reach shares at least once, over 28 bits of selectivity.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table, staged
from tickframe.llm.components import connected_components

SHINGLE = 3
MAX_BITS = 3

#: Generator polynomial of the (23, 12) Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GENERATOR = 0b110001110101


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned 64-bit fingerprint; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = (words[i:i + shingle] for i in range(max(1, len(words) - shingle + 1)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(texts, shingle: int = SHINGLE):
    """Column of fingerprints as signed longs of a text column."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([text_fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))
    return of(texts)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial; zero for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def golay_patterns() -> np.ndarray:
    """For each of the 2048 syndromes, the flips to the codewords that a word and its
    one-bit neighbours decode to; rows repeat their first flip to fill six places."""
    single = 1 << np.arange(23)
    i, j, k = np.ix_(*[np.r_[0, single]] * 3)
    flips = np.unique(i | j | k)
    nearest = np.zeros(2048, np.int64)
    nearest[_syndrome(flips)] = flips
    around = np.c_[nearest, nearest[np.arange(2048)[:, None] ^ _syndrome(single)] ^ single]
    rows = [np.unique(r) for r in around]
    return np.array([np.r_[r, np.repeat(r[:1], 6 - len(r))] for r in rows])


def link_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, and for each key the position of its fingerprint."""
    patterns, keys, owners = golay_patterns(), [], []
    segments = [(prints >> np.uint64(16 * s) & np.uint64(0xFFFF)).astype(np.int64) for s in range(4)]
    for exact in range(4):
        a, b, c = (segments[s] for s in range(4) if s != exact)
        for half, bits in enumerate((a | (b & 0x7F) << 16, (b >> 8 | c << 8) & 0x7FFFFF)):
            code = (bits[:, None] ^ patterns[_syndrome(bits)]) >> 11
            fresh = np.ones(code.shape, bool)
            fresh[:, 1:] = code[:, 1:] != code[:, :1]
            key = (exact * 2 + half) << 28 | segments[exact][:, None] << 12 | code
            keys.append(key[fresh])
            owners.append(np.nonzero(fresh)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for start in range(0, len(prints), 4096):
            part = prints[start:start + 4096]
            keys, owners = link_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[owners])], ["key", "print"])


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what links of at most ``max_bits`` connect, one fewer than members.

    Each member reached is compared with all not reached yet, so a dense group
    takes one pass and never emits its pairs.
    """
    links, rest = [], prints
    while len(rest) > 1:
        queue, rest = deque(rest[:1]), rest[1:]
        while queue and len(rest):
            at = queue.popleft()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                queue.extend(rest[near])
                rest = rest[~near]
    return links


def _linked(max_bits: int):
    """Links within runs of equal keys, from rows sorted by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            cuts = np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            links = [x for i in np.flatnonzero(np.diff(cuts) > 1)
                     for x in spanning_links(prints[cuts[i]:cuts[i + 1]], max_bits)]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last key's rows may go on in the next batch
        for batch in batches:
            keys, prints = (batch.column(i).to_numpy() for i in range(2))
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])
            if last or held and held[-1][0][-1] != keys[-1]:
                held.append((keys[:last], prints[:last]))
                yield found(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((keys[last:], prints[last:]))
        if held:
            yield found(*(np.concatenate(x) for x in zip(*held)))
    return run


def near_prints(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``node`` and ``root`` of distinct fingerprints (column ``print``) linked at up to three bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints at most three bits apart")
    keyed = prints.select("print").mapInArrow(_keyed, "key long, print long")
    pairs = (keyed.repartition("key").sortWithinPartitions("key", "print")
             .mapInArrow(_linked(max_bits), "a long, b long"))
    return connected_components(spark, pairs)


def _hex(prints):
    return F.lower(F.lpad(F.hex(prints), 16, "0"))


def _grouped(spark: SparkSession, marked: DataFrame, max_bits: int) -> DataFrame:
    """``doc_id``, ``print``, the group's ``root`` fingerprint and its smallest ``doc_id``; ``marked`` is read twice."""
    groups = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = near_prints(spark, groups, max_bits).select(F.col("node").alias("print"), "root")
    groups = groups.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(firsts, "root").select("print", "root", "component_id"), "print")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex), ``component_id``.

    Texts are lower-cased (A-Z), cut at ASCII white space and shingled; a null or
    wordless text has fingerprint zero and links like any other.  ``component_id``
    is the smallest non-null ``doc_id`` reachable over links of at most
    ``max_bits`` bits, null if there is none.  Repeated rows stay repeated, equal
    fingerprints are compared once, and other columns are ignored.
    """
    marked = staged(spark, docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    return _grouped(spark, marked, max_bits).select(
        "doc_id", _hex("print").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark, read_table(spark, root, "documents"))


def keep_first(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One whole row of ``docs`` for each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come last, and of rows that repeat both ``doc_id``
    and fingerprint any one stays.
    """
    key = F.concat_ws("/", F.col("doc_id").cast("string"), _hex("print"))
    marked = staged(spark, docs.select(F.struct("*").alias("row"), "doc_id", fingerprints(F.col("text"), shingle).alias("print")),
                    "marked-documents")  # fingerprinted once; the groups read only ids and fingerprints
    first = (_grouped(spark, marked.select("doc_id", "print"), max_bits).groupBy("root")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key.alias("key"))).alias("first"))
             .select("first.key"))
    return marked.withColumn("key", key).join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
