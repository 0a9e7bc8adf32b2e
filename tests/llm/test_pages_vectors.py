"""Page, URL and vector operators on small rows."""

from __future__ import annotations

import time
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import url_filter, vectors
from tickframe.llm.main_text import extract_text, main_text as extract_one


@pytest.mark.parametrize("html, text", [
    ("<html><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Some <b>bold</b>\n text<br>here</p></article>"
     "<div class='ad'>Buy</div><footer>End</footer></body></html>", "A & B Some bold text here"),
    ("<body><div><p>One<p>Two<ul><li>x<li>y</ul></div><div class=comments><p>Nice!</p></div>", "One Two x y"),
    ("<html class=has-widget><body class='right-sidebar'><main class='content no-sidebar' id=header><article class='post share'><p>All of it</p>"
     "</article></main><div class=sidebar><p>Links</p></div>", "All of it"),
    ("<body><div class=has-sidebar><main><p>All of it</p></main><p>Links</p></div>", "All of it"),
    ("<body><div><a href=/>Home</a> <a href=/b>News</a></div><h1>Title</h1><section><p>A long first part that goes on for a while<p>and then has more of it to read</section>"
     "<section><p>Short</section><div>(c) us</div></body>", "Title A long first part that goes on for a while and then has more of it to read Short"),
    ("<body><div class='page has-sidebar'><article><h2 id=sharing-data>Sharing</h2><p>All of it</p></article><div class=sidebar>Links</div></div>",
     "Sharing All of it"),
    ("<body><form action=/><nav>Menu</nav><div><h1>Title</h1><p>All of the long article</p></div></form><form><p>Your mail</p></form>",
     "Title All of the long article"),
    ("<body><article><p>A piece</p></article><div class=comments><article><p>A comment</p></article></div>", "A piece"),
    ("plain text", "plain text"), ("", ""), (None, ""), ("<script>var a = '<p>no</p>'</script>", ""),
])
def test_main_text_of_a_page(spark, html, text):
    row = extract_text(spark.createDataFrame([(1, "u", html, 5)], "page_id long, url string, html string, n_chars int")).first()
    assert (row.text, row.n_chars) == (text, len(text))


def test_unclosed_tags_take_linear_time():
    started = time.process_time()
    assert extract_one("<p>Text</p>" + "<a " * 350_000).startswith("Text")
    assert extract_one("<a " * 350_000 + ">") == ""
    assert time.process_time() - started < 20


def test_longest_rule_decides_and_the_model_judges_the_rest(spark):
    urls = {"http://WWW.example.org/es/1": ("example.org/es/", "block"), "https://a.org/en/1": ("org/", "allow"),
            "http://example.org/en/12?x": ("example.org/en/1", "block"), "http://x.com/de/": ("com/de/", "block"),
            "http://notorg/": (None, None), "no scheme": (None, None), None: (None, None),
            "http://www.free-bets.example.net/de/345.html": (None, "block"),
            "http://www.library.example.net/de/345.html": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, url_filter.fit_url_model(url_filter.labelled_urls(spark))).collect()
    for row, (rule, verdict) in zip(sorted(got), urls.values()):
        assert row.rule == rule and row.verdict == (verdict or row.verdict)
    assert [(r.host, r.path) for r in sorted(got)][0] == ("www.example.org", "/es/1")
    assert [(r.host, r.path) for r in sorted(got)][5:7] == [("", "")] * 2


def test_model_judges_hosts_it_has_not_seen(spark):
    # Made-up addresses; none is in the training table.
    block = ["https://www.royalcasino24.net/", "http://best-poker-room.co.uk/join", "https://adultcams.tv/live", "http://ads.clicktracker.io/p?id=3",
             "https://getviagra.shop/buy", "http://torrentcrack.to/top", "https://quick-payday-loans.net/apply", "http://lucky-slots.eu/bonus"]
    allow = ["https://www.bbc.co.uk/sport/3", "https://eveningherald.ie/news/12", "http://naturemuseum.ch/", "https://cityuniversity.ac.uk/research/a.html",
             "http://openweather.info/maps", "https://docs.python-guide.dev/en/latest", "https://gardenblog.net/2024/05/roses", "http://railwayhistory.eu/"]
    pages = spark.createDataFrame(list(enumerate(block + allow)), "page_id long, url string")
    got = sorted(url_filter.judge_urls(pages, url_filter.fit_url_model(url_filter.labelled_urls(spark)), rules=()).collect())
    assert [r.verdict for r in got] == ["block"] * len(block) + ["allow"] * len(allow), [(r.host, r.block_score) for r in got]


def test_url_ngrams_are_all_substrings_of_their_sizes(spark):
    row = spark.createDataFrame([("http://ab.c/x",)], "url string").select(url_filter._grams(url_filter.host_of(F.col("url")))).first()
    assert sorted(row[0]) == sorted("^ab.c$"[i:i + n] for n in url_filter.GRAM_SIZES for i in range(7 - n))


@pytest.mark.parametrize("size", [64, 1000, 5000])
def test_code_products_round_only_when_scaled(size):
    rows = np.random.default_rng(9).uniform(0.7, 1, (50, size))
    tile = vectors.Tile(SimpleNamespace(nodes=np.arange(50).tobytes(), sizes=np.ones(50, np.int64).tobytes(), vectors=rows.tobytes()))
    codes = tile.codes.astype(np.int64)
    exact = (codes @ codes.T) * tile.scales[:, None] * tile.scales
    assert np.abs(vectors.code_products(tile, tile, slice(0, 50)) - exact).max() < 2.5e-7


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    near = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, .05, .1, .2, .25, .3)]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(near)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1)]
    unit = np.array(near) / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    for _ in range(6):
        reach = reach @ reach
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.link_vectors(spark, frame, tile_rows=20).collect()}
    expected = {i: (int(linked[i].sum()) - 1, int(reach[i].argmax()), int(reach[i].argmax()) == i) for i in range(len(near))}
    assert linked.sum() > 2 * len(near)
    assert got == expected | {i: (0, i, True) for i in range(200, 204)}
