"""Packing, infilling and whitening against brute force on small rows."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickframe.llm import infilling, packing, whitening

#: Texts made up for these tests.
TEXTS = ["One line\nand (another), It's 12 o'clock.\n\nLast", "", None, "\n\n", "no end", "a <S> mark\nin it\n",
         "ÉTÉ İΣ\t漢字。 <|endoftext|>x | y|z\x85w", "same text\n", "same text\n"]


def rows_of(spark, texts):
    """Documents with a null and a repeated id, and columns whose names the operators use themselves."""
    ids = [None, 5, 5, *range(10, 7 + len(texts))][:len(texts)]
    return spark.createDataFrame([(i, t, "x", 1, [2.0]) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, output string, ids int, vector array<double>")


def test_pieces_hold_every_token_once(spark):
    texts = TEXTS + ["word " * 90, "many Words, of 3 kinds! " * 400_000]
    model = Tokenizer.from_file(packing.default_vocabulary())
    expected = [model.encode(t or "", add_special_tokens=False).ids + [2] for t in texts[:-1]]
    expected.append(model.encode("many Words, of 3 kinds! ", add_special_tokens=False).ids * 400_000 + [2])
    got = packing.pack_documents(spark, rows_of(spark, texts), size=64).toPandas()
    got["ids"] = [np.frombuffer(x, "<u4") for x in got["ids"]]
    got["length"] = got["ids"].map(len)

    rebuilt = {}
    for key, piece in got.sort_values("start").groupby("doc_id", dropna=False):
        rebuilt[key] = (np.concatenate(piece["ids"].tolist()).tolist(), set(piece["doc_tokens"]))
    ids = [r.doc_id for r in rows_of(spark, texts).select("doc_id").collect()]
    for key, tokens in zip(ids[3:], expected[3:]):
        assert rebuilt[key] == (tokens, {len(tokens)})
    assert rebuilt[5] == ([2, 2], {1})  # an empty and a null text share this id

    sequences = got.sort_values("offset").groupby("sequence_id")["length"]
    assert (got["offset"] == sequences.cumsum() - got["length"]).all()
    assert all(64 - packing.LEAST_CUT < size <= 64 or size & (size - 1) == 0 for size in sequences.sum())


def test_first_fit_decreasing_equals_a_plain_scan():
    rng = np.random.default_rng(3)
    for most in (5, 40, 99):
        sizes = rng.integers(1, most + 1, 300).tolist()
        bins = []
        for i in sorted(range(300), key=lambda i: -sizes[i]):
            into = next((x for x in bins if sum(sizes[k] for k in x) + sizes[i] <= 100), None)
            if into is None:
                bins.append(into := [])
            into.append(i)
        assert [[part[0] for part in x] for x in packing.first_fit_decreasing(sizes, 100)] == bins


def test_large_pieces_leave_no_gaps():
    bins = packing.close_gaps(packing.first_fit_decreasing([2500] * 99, 4096), 4096)
    sizes = [sum(length for *_, length in x) for x in bins]
    assert sum(sizes) == 2500 * 99 and all(4096 - x < 16 or x & (x - 1) == 0 for x in sizes)


def test_vocabularies_that_read_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, \
            pytest.raises(ValueError):
        packing.check_vocabulary(file.read())


def test_examples_equal_a_line_by_line_cut(spark):
    docs = rows_of(spark, TEXTS + ["a line\n" * 300_000])
    examples = infilling.infilling_examples(docs)
    restored = examples.withColumn("restored", infilling.original_text(examples.output, examples.form)).collect()
    forms = set()
    for row, doc in zip(restored, docs.collect()):
        text = doc.text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if doc.doc_id is None else doc.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        plain = not text or "<S>" in text
        output = text if plain else f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (row.n, row.output, row.restored) == (len(lines), output, text)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}


def test_cuts_of_more_units_than_one_match_keeps(monkeypatch):
    monkeypatch.setattr(infilling, "MOST_UNITS", 7)
    text = "ab\n\nc\n" * 20 + "end"
    ends = [m.end() for m in re.finditer(r"[^\n]*\n|[^\n]+", text)]
    assert list(infilling.Units(infilling.LINE).ends(text)) == ends


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, x, [0.0]) for i, x in enumerate(rows)],
                                 "vec_id long, vector array<double>, whitened array<double>")


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(300, 6)) * [9, 5, 3, 1, .1, 1e-3] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1e5
    rows = np.hstack([rows, rows[:, :1], np.ones((300, 1))])  # a repeated and a constant dimension
    frame = vectors_of(spark, [*rows.tolist(), rows[0].tolist()])
    model = whitening.fit_whitening(spark, frame, components=20)
    centred = rows - rows.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    got = np.array([r.whitened for r in whitening.whiten(frame, model).orderBy("vec_id").collect()])
    expected = centred @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    assert got.shape == (301, 6) and model.rows == 300 and model.identity_error < 1e-6
    assert np.abs(np.abs(got[:300, :5]) - np.abs(expected[:, :5])).max() < 1e-5
    assert np.allclose(model.explained, values[:1:-1] / values.sum(), rtol=1e-4)


def test_equal_vectors_have_no_component_and_no_vectors_no_model(spark):
    frame = vectors_of(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit_whitening(spark, frame)
    assert [r.whitened for r in whitening.whiten(frame, model).collect()] == [[]] * 3
    assert whitening.fit_whitening(spark, frame.limit(0)) is None


def test_embeddings_that_cannot_be_used_are_left_out(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [1.0]),
            (8, [-0.01, 3.0]), (8, [-0.01, 3.0]), (9, [1e300, 0.0]), (None, [2.0, 2.0])]
    for name, part in (("some", rows), ("none", rows[1:3])):
        spark.createDataFrame(part, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, f"{tmp_path}/some").collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (8, 1), (8, 1), (8, 2), (8, 2)]
    x = np.array([[32, 64], [-1, 192], [128, 128]]) + 1_000_000
    deviation = ((3 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert {(r.vec_id, r.n, r.deviation) for r in got} == {(1, 3, deviation[0]), (8, 3, deviation[1]), (None, 3, deviation[2])}
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0


def test_empty_tables(spark):
    docs = rows_of(spark, TEXTS).limit(0)
    assert packing.pack_documents(spark, docs).count() == infilling.infilling_examples(docs).count() == 0
