"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a variable: does it hold main text or not? Its
tag, its class names and its text speak for or against it, and a potential
connects it with its parent. On a tree, sum-product messages up to the root and
down again give each element's exact probability. The weights are fitted to the
labelled pages below by maximum likelihood, with the same messages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .grouped import small_batches
from .wordhash import slices

#: Elements that start a block of text of their own, by what they say about it.
GROUPS = {
    "main": "article main",
    "text": "p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd dt",
    "list": "ul ol li dl",
    "table": "table thead tbody tfoot tr td th caption",
    "wrapper": "html body div section center details summary figure hr",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer address",
    "side": "aside dialog",
    "form": "form fieldset select textarea button label option",
}
BLOCKS = {tag: group for group, tags in GROUPS.items() for tag in tags.split()}
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "svg", "iframe", "object", "canvas"}
#: What may stand in a head. It may lack its end, and then ends before anything else.
IN_HEAD = {"head", "title", "script", "style", "template", "noscript", "base", "link", "meta"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes, unless one of the elements after the bar is in between.
CLOSES = {"li": ("li", "ul ol menu"), "dd": ("dd dt", "dl"), "dt": ("dd dt", "dl"), "tr": ("tr", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
#: Words in class names, ids and roles, and what they say about an element.
NAMES = {
    "boilerplate": "nav navigation menu sidebar side aside footer foot header masthead topbar breadcrumb breadcrumbs share "
                   "social related recommended more widget pagination pager tags tools toolbar skip copyright legal",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner teaser affiliate outbrain taboola",
    "notice": "cookie cookies consent notice alert popup modal overlay newsletter subscribe signup login paywall gdpr",
    "comment": "comment comments reply replies respond discussion disqus feedback reviews",
    "content": "article content post entry story body text main prose page",
}
_NAMED = {word: group for group, words in NAMES.items() for word in words.split()}
_WORDS = re.compile(r"[a-z]+")
FEATURES = ["bias", *GROUPS, *NAMES, "no text", "short text", "long text", "sentence", "links"]
_AT = {name: i for i, name in enumerate(FEATURES)}

#: Made-up pages in common layouts. "keep" marks elements whose text is main text.
LABELLED_PAGES = [
    """<body><nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><div class=ad>Buy two lamps, pay for one.</div>
    <article keep><h1 keep>A walk by the river</h1><p keep>The river was high after the rain, and nobody was out so early.
    <p keep>We went as far as the old mill, where the path ends at a gate.</article><footer>&copy; River post. All rights reserved.</footer>""",
    """<body><header><h1>The Daily</h1><p>All the news you need, every day.</p></header><div id=wrapper keep><div class="post entry" keep>
    <h2 keep>Bread</h2><p keep>Mix the flour with water and wait. The dough doubles in an hour or two.</p><ul keep><li keep>Flour, 500 g<li keep>Salt</ul>
    <div class="share tools">Share this on all your networks.</div></div><div class="sidebar"><h3>Most read</h3><ul><li><a href=c>Ten soups</a></ul></div>
    </div><div class=footer>Contact us. We answer soon.</div>""",
    """<body><div class=cookie-notice><p>We use cookies. By going on you agree to that, as our terms say.</p><button>Fine</button></div>
    <main keep><section keep><h1 keep>Two cities</h1><p keep>Short.</p><blockquote keep><p keep>It takes a day to go from one to the other on foot.</p></blockquote>
    <aside><p>Read our guide to walking boots. It has all sizes.</p></aside><table keep><tr keep><td keep>North<td keep>12 km</table></section>
    <section class=comments><h2>Comments</h2><div class=comment><p>I did this walk last year, and it was lovely. Thank you for writing.</p></div>
    <form><label>Your comment</label><textarea></textarea><button>Send</button></form></section></main><footer><p>Imprint. Privacy.</p></footer>""",
    """<body keep><h1 keep>Notes</h1><p keep>This page has no frame at all. It only has text, and a good deal of it too.</p><p keep>More.</p><pre keep>a = 1</pre>""",
    """<body><div class=topbar><a href=d>Sign in</a></div><div class=content keep><div keep>Text may stand in a plain element, without a paragraph around it. That is common.</div>
    <div class="ad banner">Sponsored: the best shoes of the year. Order them now.</div><div keep>It goes on here after the advert, and then ends.</div></div>
    <div class=related><a href=e>Next story</a> <a href=f>Last story</a></div>""",
    """<body><nav><a href=g>Start</a></nav><article keep><header keep><h1 keep>On clocks</h1></header><p keep>A clock needs winding once a week. Some need less.</p>
    <nav><a href=h>Part 2</a></nav><div class=newsletter><p>Get our letter every week. It costs nothing.</p><form><button>Join</button></form></div>
    <p keep>Tower clocks are the oldest.</p><div id=comments><ul><li><p>First! I have such a clock at home, and it never stops.</p></ul></div></article>
    <aside class=sidebar><p>About the author: he lives near a tower. He writes about it.</p></aside>""",
    """<body keep><div keep><div keep><div keep><div keep><p keep>The pool is shut today.</p></div></div></div></div>""",
    """<body><nav><a href=i>Start</a></nav><main keep><p keep>No hits</p></main><footer>Imprint</footer>""",
    """<body keep><div keep><section keep><div keep><p keep>We moved to the second floor. The bell is on the left.</p><p keep>Come in.</p></div></section></div>""",
    """<body keep><p keep>Closed""",
]


@dataclass
class Page:
    """Block elements in page order, parents first, and the pieces of text in them."""

    parents: list[int] = field(default_factory=list)
    levels: list[int] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    kept: list[bool] = field(default_factory=list)
    texts: list[tuple[int, str, bool]] = field(default_factory=list)  # element, text, in a link


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open: list[tuple[str, int]] = []  # tags, each with the block that it is in
        self.unseen = self.links = 0
        self.in_head = False
        self._block("html", [])

    def _block(self, tag: str, attributes: list) -> None:
        page, parent = self.page, self.open[-1][1] if self.open else -1
        names = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role")).lower()
        # A header inside an article is the article's own.
        own_header = tag == "header" and any(BLOCKS.get(around) == "main" for around, _ in self.open)
        page.features.append([0, _AT["wrapper" if own_header else BLOCKS[tag]], *{_AT[_NAMED[w]] for w in _WORDS.findall(names) if w in _NAMED}])
        page.parents.append(parent)
        page.levels.append(page.levels[parent] + 1 if parent >= 0 else 0)
        page.kept.append(any(k == "keep" for k, _ in attributes))
        self.open.append((tag, len(page.parents) - 1))

    def _close(self, tags: str, barriers: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags.split():
                self.links -= sum(tag == "a" for tag, _ in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in barriers.split():
                return

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "body" or (self.unseen == 1 and self.in_head and tag not in IN_HEAD):
            self.unseen, self.in_head = 0, False
        if tag in UNSEEN:
            self.in_head |= tag == "head"
            self.unseen += 1
        if self.unseen or tag == "html":
            return
        if tag in BLOCKS:
            self._close("p", "td th table button")
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in VOID:
            self.page.texts.append((self.open[-1][1], " ", False))
        elif tag in BLOCKS:
            self._block(tag, attributes)
        else:
            self.links += tag == "a"
            self.open.append((tag, self.open[-1][1]))

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attributes)
        elif tag not in UNSEEN:
            self.handle_starttag(tag, attributes)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            self.unseen = max(0, self.unseen - 1)
            self.in_head &= tag != "head"
        elif not self.unseen and tag not in ("html", "body"):
            self._close(tag, "" if tag in BLOCKS else "td th table p div article section")

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.page.texts.append((self.open[-1][1], data, self.links > 0))


def read_page(html: str) -> Page:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    page = reader.page
    length, linked, sentence = [0] * len(page.parents), [0] * len(page.parents), [False] * len(page.parents)
    for block, text, in_link in page.texts:
        size = len(text.strip())
        length[block] += size
        linked[block] += size * in_link
        sentence[block] |= ". " in text or text.rstrip()[-1:] in (".", "!", "?")
    for own, size, links, ends in zip(page.features, length, linked, sentence):
        if not size and own == [_AT["bias"], _AT["wrapper"]]:
            own.clear()  # A bare wrapper says nothing; it only passes messages on.
            continue
        own.append(_AT["no text" if not size else "short text" if size < 60 else "long text"])
        own += [_AT["sentence"]] * ends + [_AT["links"]] * (2 * links > size)
    return page


@dataclass
class PageModel:
    weights: np.ndarray  # of the features, for main text
    tie: np.ndarray  # of parent (row) and child (column) being other or main text


@dataclass
class Forest:
    """The elements of several pages, put together for one pass of messages."""

    parents: np.ndarray
    levels: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    starts: np.ndarray


def _forest(pages: list[Page]) -> Forest:
    starts = np.cumsum([0, *(len(p.parents) for p in pages)])
    parents = np.concatenate([np.array(p.parents) + (start if start else 0) for p, start in zip(pages, starts)])
    levels = np.concatenate([p.levels for p in pages])
    own = [f for p in pages for f in p.features]
    return Forest(np.where(levels == 0, -1, parents), levels, np.repeat(np.arange(len(own)), [len(f) for f in own]),
                  np.array([f for features in own for f in features], np.int64), starts)


def marginals(forest: Forest, model: PageModel) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each element is main text, and the expected number of
    parent-child pairs of each kind."""
    n = len(forest.parents)
    own = np.zeros((n, 2))
    own[:, 1] = np.bincount(forest.rows, model.weights[forest.columns], minlength=n)
    below, up = own.copy(), np.zeros((n, 2))
    by_level = [np.flatnonzero(forest.levels == level) for level in range(forest.levels.max() + 1)]
    for nodes in by_level[:0:-1]:
        up[nodes] = np.logaddexp(below[nodes, :1] + model.tie[:, 0], below[nodes, 1:] + model.tie[:, 1])
        np.add.at(below, forest.parents[nodes], up[nodes])
    belief, pairs = below.copy(), np.zeros((2, 2))
    for nodes in by_level[1:]:
        rest = belief[forest.parents[nodes]] - up[nodes]
        joint = rest[:, :, None] + model.tie + below[nodes][:, None, :]
        belief[nodes] = np.logaddexp(joint[:, 0], joint[:, 1])
        joint = np.exp(joint - np.logaddexp(belief[nodes, 0], belief[nodes, 1])[:, None, None])
        pairs += joint.sum(0)
    return np.exp(belief[:, 1] - np.logaddexp(belief[:, 0], belief[:, 1])), pairs


def fit_pages(pages: list[str], rounds: int = 300, penalty: float = 0.02) -> PageModel:
    """Maximum likelihood of which elements have the attribute ``keep``. Elements
    around a kept one count as main text too."""
    read = [read_page(html) for html in pages]
    for page in read:
        for block in range(len(page.parents) - 1, 0, -1):
            page.kept[page.parents[block]] |= page.kept[block]
    forest, truth = _forest(read), np.concatenate([p.kept for p in read]).astype(float)
    inner = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parents[inner]].astype(int), truth[inner].astype(int)), 1)
    model = PageModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    for _ in range(rounds):
        likely, pairs = marginals(forest, model)
        slope = np.bincount(forest.columns, (truth - likely)[forest.rows], minlength=len(FEATURES))
        model.weights += 0.05 * (slope - penalty * model.weights)
        model.tie += 0.05 * (seen - pairs - penalty * model.tie)
    return model


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return fit_pages(LABELLED_PAGES)


def main_texts(pages: list[str], model: PageModel) -> list[str]:
    """The main text of each page: one line per block, white space made single."""
    read = [read_page(html) for html in pages]
    if not read:
        return []
    forest = _forest(read)
    likely = marginals(forest, model)[0]
    found = []
    for page, start in zip(read, forest.starts):
        blocks, last = [], -1
        for block, text, _ in page.texts:
            if likely[start + block] < 0.5:
                last = last if not text.strip() else -1
                continue
            if block != last:
                blocks.append([])
                last = block
            blocks[-1].append(text)
        lines = (" ".join("".join(pieces).split()) for pieces in blocks)
        found.append("\n".join(line for line in lines if line))
    return found


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``.

    A page that is null, empty or has no main text gives an empty text. A column
    ``text`` that ``pages`` may have is replaced.
    """
    fitted = model or default_model()

    def extract(html: pa.Array) -> pa.Array:
        found = []
        for begin, end in slices(html):
            found += main_texts([h or "" for h in html.slice(begin, end - begin).to_pylist()], fitted)
        return pa.array(found, pa.string())
    small_batches(pages.sparkSession)
    return pages.withColumn("text", F.arrow_udf(extract, "string")("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
