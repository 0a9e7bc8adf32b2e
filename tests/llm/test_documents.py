"""Document operators against brute force on small rows: nulls, repeats, clashing columns, empty tables."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
import sentencepiece

import corpus_pipeline
from tickframe.llm import contamination, language, licenses, mixing, simhash, tokens, toxicity

#: Invented texts; extra columns share names with those the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gram string, row int, size string"
WORDS = "the quick brown fox jumps over a lazy dog while nine small birds sing in old green trees near water".split()
PASSAGE = " ".join(f"item{i}" for i in range(20))


def _rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, n)) for n in (1, 2, 3, 12, 60, 200, 3000)]
    texts += [texts[5], texts[6] + " end", "", None, "  \n\n x ", "ÄB ﬁ 漢字 🙂\tcd", "!!! 123 ...",
              f"{texts[3]} {PASSAGE.upper()} tail", PASSAGE[:40], "All rights reserved. CC-BY and cc by",
              "Licensed under the quite new Apache License, Version 2.0"]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], 0, "x", 1, "y") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, "no id here", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower) if w]


def test_token_counts_equal_the_tokenizer(spark, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=tokens.default_vocabulary())
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in tokens.count_tokens(spark, docs).collect())
    assert got == Counter((r[0], len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in _rows())


@pytest.mark.parametrize("limits", [{"BLOCK_CHARS": 100}, {"BLOCK_ROWS": 1}, {"BLOCK_ROWS": 2}])
def test_token_counts_do_not_depend_on_blocks(spark, docs, limits):
    model = sentencepiece.SentencePieceProcessor(model_file=tokens.default_vocabulary())
    rows = [pa.RecordBatch.from_pylist([{"row": i, "text": r[1], "n_chars": len(r[1] or ""), "doc_id": r[0], "n_bytes": 0}
                                        for i, r in part]) for part in (list(enumerate(_rows()))[:7], list(enumerate(_rows()))[7:])]
    with pytest.MonkeyPatch.context() as patch:
        for name, value in limits.items():
            patch.setattr(tokens, name, value)
        words = pa.Table.from_batches(tokens._words(iter(rows))).sort_by("word").combine_chunks().to_batches()
        encoded = pa.Table.from_batches(tokens._encoded(model.serialized_model_proto())(iter(words)))
        blocks = list(tokens._frequencies(iter(rows)))
    assert len(blocks) > 1
    got = [x for b in blocks for x in tokens._summed(
        pa.Table.from_batches([b]), encoded.filter(pa.compute.field("block") == b["block"][0]))["n_tokens"].to_pylist()]
    assert got == [len(model.encode(r[1] or "")) for r in _rows()]


def test_near_duplicate_groups_equal_all_pairs(spark, docs):
    prints = [simhash.text_fingerprint(r[1]) for r in _rows()]
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r[0] for r in _rows()]
    first = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark, docs).collect())
    assert got == Counter((i, f"{p:016x}", first[g]) for i, p, g in zip(ids, prints, group))


def test_keys_meet_for_every_flip_of_up_to_three_bits():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 300, np.uint64)
    flipped = prints.copy()
    for i in range(len(flipped)):
        for bit in rng.choice(64, i % 4, replace=False):
            flipped[i] ^= np.uint64(1 << int(bit))
    keys = [{(k, o) for k, o in zip(*map(np.ndarray.tolist, simhash.link_keys(x)))} for x in (prints, flipped)]
    assert {o for _, o in keys[0] & keys[1]} == set(range(300))


def test_contamination_equals_a_scan_of_all_windows(spark, docs):
    items = [(1, PASSAGE), (2, "lazy dog"), (3, None), (4, "?!"), (5, PASSAGE)]
    got = contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    windows = {tuple(w[k:k + 13]) for _, t in items if (w := _words(t)) for k in range(max(1, len(w) - 12))}
    expected = Counter()
    for r in _rows():
        words, hit = _words(r[1]), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
        expected[r[0], len(words), len(hit), bool(hit) and 20 * len(hit) >= len(words)] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in got.collect()) == expected


@pytest.mark.parametrize("items", [["fox"], ["in", PASSAGE], ["birds sing", "in old green trees near", PASSAGE[:60]]])
def test_items_of_few_words_are_found_beside_long_ones(spark, docs, items):
    frame = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.text_hash is None, r.at, r.size, r.item_id) for r in contamination.hits(docs, frame).collect()}
    expected = set()
    for r in _rows():
        words = _words(r[1])
        for item, text in enumerate(items):
            own = _words(text)
            for window in {tuple(own[k:k + 13]) for k in range(max(1, len(own) - 12))}:
                expected |= {(r[0], False, k, len(window), item) for k in range(len(words)) if tuple(words[k:k + len(window)]) == window}
    assert got == expected and got


def test_license_phrases_and_changed_notices(spark, docs):
    got = {r.doc_id: r for r in licenses.license_labels(spark, docs).collect()}
    assert (got[16].n_base, got[16].first_word, got[16].last_word, got[16].base_labels) == (3, 0, 6, "cc-by,reserved")
    assert (got[17].n_base, got[17].first_word, got[17].labels) == (0, None, "apache")
    assert (got[10].n_words, got[10].labels, got[10].score) == (0, "", 0.0)


def test_repeated_notices_are_found(spark):
    notice = next(n for n in licenses.NOTICES if "mpl was not" in n)
    texts = {("MIT License, " * n): "mit" for n in (1, 6, 100)} | {(notice + " ") * n: "mpl" for n in (1, 2, 9)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in sorted(licenses.license_labels(spark, rows).collect())] == list(texts.values())


def test_stages_keep_columns_whose_names_they_use(spark):
    texts = [f"the {a} and the {b} of a {c} in this text" for a in ("cat", "house") for b in ("river", "sea") for c in ("king", "town")]
    names = ["_id", "_source", "_hash", "_hit", "language", "toxicity", "key", "row", "mix_words"]
    rows = [(i, t, "en", "web", *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int")
    items = spark.createDataFrame([("a", "not in any of them")], "item_id string, text string")
    for kept in (language.keep_known_languages(spark, docs), toxicity.drop_toxic(spark, docs, labels), contamination.remove_contaminated(docs, items)):
        assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())
    assert simhash.keep_first(spark, docs).count() == 8
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.drop("mix_words").columns == [c for c in docs.columns if c != "mix_words"]
    assert mixed.groupBy().sum("mix_words").first()[0] == 16 * 11


def test_license_names_and_long_passages(spark):
    long = " ".join(f"w{i}" for i in range(300))
    changed = " ".join(w + " new" * (i % 20 == 9) for i, w in enumerate(long.split()))
    texts = {"Distributed under the terms of the MIT license": "mit", "Apache License Version 2.0, January 2004": "apache",
             next(n for n in licenses.NOTICES if "procurement" in n).upper(): "bsd", "a license to the apache": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in sorted(licenses.license_labels(spark, docs).collect())] == list(texts.values())
    docs = spark.createDataFrame([(0, f"x {long} y"), (1, changed), (2, long[:len(long) // 2])], "doc_id long, text string")
    for phrases, notices, found in (({long: "own"}, {}, ["own", "", ""]), ({}, {long: "own"}, ["own", "own", ""])):
        assert [r.labels for r in sorted(licenses.license_labels(spark, docs, phrases, notices).collect())] == found


def test_every_source_meets_its_target(spark, docs):
    rows = mixing.take_words(spark, docs).collect()
    assert sorted(r.taken for r in rows) == sorted(r.taken for r in mixing.take_words(spark, docs).collect())
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r.size for r in own)


def test_language_and_toxicity_learn_planted_texts(spark):
    # Made-up words stand for two languages and for insults.
    rng = np.random.default_rng(2)
    lists = {"xx": "lorem dolor ipsum amet tempor magna".split(), "yy": "kivi talo puu joki meri saari".split()}
    rows = [(i, " ".join([*rng.choice(lists[k], 20), *(["zorgblat"] if i % 5 == 0 else [])]), k)
            for i in range(300) for k in [("xx", "yy")[i % 2]]] + [(900, None, "xx"), (901, "12 ½ !", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict_languages(spark, docs).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows[:300]) and got[900].lang_pred == got[901].lang_pred == "und"
    labels = spark.createDataFrame([(i, 0, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark, docs, labels).collect()}
    assert toxic == {i: int(i < 300 and i % 5 == 0) for i, *_ in rows}


def test_long_texts_give_the_same_ngrams_in_parts(monkeypatch):
    text = " ".join(np.random.default_rng(1).choice(WORDS, 500)) + " ½ "
    whole = np.sort(np.concatenate(list(language.gram_hashes(text))))
    for size in (1, 2, 5, 1000):
        monkeypatch.setattr(language, "PART_CHARS", size)
        assert np.array_equal(np.sort(np.concatenate(list(language.gram_hashes(text)))), whole)


def test_rare_languages_are_learnt_among_many(spark):
    # Random letters stand for the words of 70 languages; the first has most of the documents.
    rng = np.random.default_rng(7)
    lists = [["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(6)] for _ in range(70)]
    langs = [0] * 2000 + [k for k in range(1, 70) for _ in range(8)]
    rows = [(i, " ".join(rng.choice(lists[k], 12)), f"x{k:02}") for i, k in enumerate(langs)]
    got = language.predict_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), fit_rows=50)
    assert {r.doc_id: r.lang_pred for r in got.collect()} == {i: lang for i, _, lang in rows}


def test_toxicity_learns_a_rare_label_from_a_small_sample(spark):
    # A made-up word stands for an insult in one document of a hundred.
    rng = np.random.default_rng(6)
    rows = [(i, " ".join([*rng.choice(WORDS, 12), *(["zorgblat"] if i % 100 == 0 else [])])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 100 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, fit_rows=100)
    assert [i for i, text in rows if model.score(text) >= 0.5] == list(range(0, 4000, 100))


def test_ordinary_words_are_learnt_from_whole_texts():
    # Made-up words: one stands for an insult, one comes late in every ordinary text.
    rng = np.random.default_rng(8)
    rows = [(" ".join([*rng.choice(WORDS, 700), *["quorvind"] * 20]), 0) for _ in range(40)]
    model = toxicity.train(rows + [(f"{' '.join(rng.choice(WORDS, 20))} zorgblat", 1) for _ in range(40)])
    assert b"quorvind" in model.ordinary


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (tokens.count_tokens(spark, none), simhash.near_duplicates(spark, none), contamination.contamination(none, items),
               licenses.license_labels(spark, none), mixing.take_words(spark, none), language.predict_languages(spark, none),
               toxicity.score_toxicity(spark, none, labels)):
        assert df.count() == 0


def test_pipeline_stages_keep_whole_rows_and_clean_documents(spark, docs, tmp_path):
    spark.createDataFrame([(i, 0, 0) for i in range(18)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = Counter(r.doc_id for r in docs.collect())
    assert not {10, 9, 13} & set(kept["language"]) and kept["toxicity"] == kept["language"]
    assert kept["near_duplicates"][4] == 1 and 7 not in kept["near_duplicates"]
    assert 14 not in kept["benchmark_passages"] and {3, 4, 5} <= set(kept["benchmark_passages"])
    assert "mix_words" in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).columns
