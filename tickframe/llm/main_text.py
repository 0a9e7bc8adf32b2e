"""Main text of web pages by composite text density.

Menus, adverts and footers have many tags and links for little text.  Each DOM
node's density is its characters outside links per tag; the container whose
children's densities sum highest holds the article, or its largest part: blocks
beside it up to the body belong to it too, unless they are menus or stray lines.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
#: Blocks that hold running text; every other block can be the article's container.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split())
#: Elements that an opening tag of the same group ends.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
#: Elements, roles and class or id words of page parts that are not the article.
ASIDE_TAGS = frozenset("head nav header footer aside form button select menu dialog object".split()) | RAW
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo
    related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Elements that hold the page, its article or a heading: their class and id words tell of the layout or the topic.
PAGE_TAGS = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _is_aside(tag: str, attributes: str) -> int:
    """2 for an aside, 1 for what looks like one, 0 for any other element."""
    if tag in ASIDE_TAGS:
        return 1 if tag == "form" else 2
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        if name.lower() == "role" and value in ASIDE_ROLES or value == "header" and tag not in PAGE_TAGS:
            return 2
        if name.lower() != "role" and tag not in PAGE_TAGS and ASIDE_WORDS.intersection(re.split(r"[^a-z0-9]+", value)):
            return 1
    return 0


class _Page:
    """The nodes of a page in opening order, with parent, own text and position of their text."""

    def __init__(self, source: str):
        self.tags, self.parents, self.aside, self.linked = ["html"], [0], [0], [False]
        self.own, self.linked_chars = [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.open = [0]
        at = 0
        for tag in _TAG.finditer(source, 0, source.rfind(">") + 1):  # what is never closed is no tag
            if tag.start() < at:
                continue  # inside a script or another raw element
            self._text(source[at:tag.start()])
            at = tag.end()
            if name := (tag[2] or "").lower():
                if tag[1]:
                    self._close(name)
                else:
                    self._start(name, tag[3])
                    if name in RAW:
                        end = re.compile(f"</{re.escape(name)}\\b", re.I).search(source, at)
                        at = end.start() if end else len(source)
        self._text(source[at:])
        self._settle_asides()

    def _settle_asides(self) -> None:
        """Decide which blocks are asides, with all they hold, and leave their text uncounted.

        A form, or a block whose words name an aside, is none if it goes round the page: it holds the first
        article (or first heading, where there is none) and most of the text.  Comments come after it.
        """
        n = len(self.tags)
        chars = [own - linked for own, linked in zip(self.own, self.linked_chars)]
        surely = [x == 2 for x in self.aside]
        for i in range(1, n):
            surely[i] |= surely[self.parents[i]]
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += 0 if surely[i] else chars[i]
        at = next((i for name in ("article", "h1") for i in range(n) if self.tags[i] == name and not surely[i]), 0)
        around = {at}
        while at:
            at = self.parents[at]
            around.add(at)
        for i in range(n):
            inside = i and self.aside[self.parents[i]] and self.tags[i] != "main"
            self.aside[i] = bool(inside or self.aside[i] == 2 or self.aside[i] and not (i in around and 2 * chars[i] > chars[0]))
            if self.aside[i]:
                self.own[i] = self.linked_chars[i] = 0

    def _text(self, text: str) -> None:
        node = self.open[-1]
        if text:
            text = html.unescape(text)
            self.texts.append((node, text))
            size = len(text) - text.count(" ")
            self.own[node] += size
            self.linked_chars[node] += size * self.linked[node]

    def _start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self._end_before(SIBLINGS.get(name, () if name in VOID - {"hr"} else ("p",)))
            self.texts.append((self.open[-1], " "))
        if name in VOID:
            return
        parent = self.open[-1]
        self.tags.append(name)
        self.parents.append(parent)
        self.aside.append(_is_aside(name, attributes))
        self.linked.append(self.linked[parent] or name == "a")
        self.own.append(0)
        self.linked_chars.append(0)
        self.open.append(len(self.tags) - 1)

    def _end_before(self, names: tuple[str, ...]) -> None:
        """Close the nearest open element of ``names`` unless another container lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag in names:
                del self.open[i:]
            elif tag in INLINE or tag in TEXT_BLOCKS and "p" not in names:
                continue
            return

    def _close(self, name: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag == name:
                if name not in INLINE:
                    self.texts.append((self.open[i], " "))
                del self.open[i:]
                return
            if name in INLINE and tag not in INLINE:
                return

    def beside_article(self) -> set[int]:
        """The blocks that are not part of the article, apart from asides.

        The container with the largest sum of child densities is widened while its surroundings are as dense as
        the whole body.  Of the blocks around it, those with more text outside links than inside stay if they hold
        paragraphs or the like, or are as dense as the body.
        """
        n = len(self.tags)
        chars, links, count = self.own[:], self.linked_chars[:], [1] * n
        running = [tag in TEXT_BLOCKS for tag in self.tags]
        for i in range(n - 1, 0, -1):
            for total in (chars, links, count):
                total[self.parents[i]] += total[i]
            running[self.parents[i]] |= running[i] and not self.aside[i]
        density = [(c - k) / t for c, k, t in zip(chars, links, count)]
        sums = [float(x) for x in self.own]
        for i in range(1, n):
            sums[self.parents[i]] += density[i]
        holders = [i for i in range(n) if not self.aside[i] and self.tags[i] not in INLINE | TEXT_BLOCKS]
        best = max(holders, key=lambda i: (sums[i], -i))
        body = next((i for i in holders if self.tags[i] == "body"), 0)
        while best not in (body, 0) and self.parents[best] not in (body, 0) and density[self.parents[best]] >= density[body]:
            best = self.parents[best]
        article, around = best, set()
        while best:
            best = self.parents[best]
            around.add(best)
        return {i for i in range(1, n) if self.parents[i] in around and i not in around and i != article and not (
            chars[i] > 2 * links[i] and (running[i] or self.tags[i] in INLINE or density[i] >= density[body]))}

    def text(self) -> str:
        left_out = self.beside_article()
        inside = [True] * len(self.tags)
        for i in range(1, len(self.tags)):
            inside[i] = inside[self.parents[i]] and i not in left_out
        return " ".join("".join(text for node, text in self.texts if inside[node] and not self.aside[node]).split())


def main_text(source: str | None) -> str:
    """The article of one page; empty for a null, empty or text-free page."""
    return _Page(source or "").text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row.

    References are decoded, white space becomes single spaces and blocks are
    joined in page order.  Null and empty pages have an empty text; unclosed and
    stray tags are read as browsers do; other columns are ignored.
    """
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return (pages.select("page_id", "url", text(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_text(read_table(spark, root, "pages"))
